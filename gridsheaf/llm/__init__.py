"""Operators that prepare a document corpus for language model training.

Nothing else in the library depends on this package. It provides two kinds of operator.

Row-wise operators preserve all rows and columns and add their result columns, overwriting any with
the same names. Duplicate rows produce duplicate results.

Cross-document operators require an integer id, ignore all columns except id and text, and return
one row per document. Rows with the same id are merged into one document using ``max(text)``. Rows
with a null id are excluded from comparison, and each is reported and retained individually.

Both kinds treat null text as empty, process texts of any length without truncation, and return an
empty result for empty input.
"""

from gridsheaf.llm.byte_bpe import decode_tokens, encode_tokens, read_ranks
from gridsheaf.llm.exact_dedup import drop_exact_copies, exact_copies
from gridsheaf.llm.fingerprints import EditEmbedding, edit_groups, with_fingerprint
from gridsheaf.llm.html_extraction import extract_main_text
from gridsheaf.llm.near_dedup import Similarity, drop_near_copies, near_copies
from gridsheaf.llm.packing import assemble_sequences, pack_documents
from gridsheaf.llm.personal_data import find_personal_data, redact_personal_data
from gridsheaf.llm.secret_scan import (
    find_secrets,
    samples_from_corpus,
    train_randomness_model,
)
from gridsheaf.llm.substring_dedup import remove_repeated_passages, repeated_passages
from gridsheaf.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_tagger,
    train_toxicity_model,
)

__all__ = [
    "EditEmbedding",
    "Similarity",
    "assemble_sequences",
    "decode_tokens",
    "drop_exact_copies",
    "drop_near_copies",
    "drop_toxic",
    "edit_groups",
    "encode_tokens",
    "exact_copies",
    "extract_main_text",
    "find_personal_data",
    "find_secrets",
    "near_copies",
    "pack_documents",
    "read_ranks",
    "redact_personal_data",
    "remove_repeated_passages",
    "repeated_passages",
    "samples_from_corpus",
    "score_toxicity",
    "train_randomness_model",
    "train_tagger",
    "train_toxicity_model",
    "with_fingerprint",
]
