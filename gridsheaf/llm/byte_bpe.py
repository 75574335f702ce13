"""Byte-level BPE encoding and decoding that matches the output of the ``tiktoken`` library.

Texts are pre-tokenized by scanning character classes instead of using a regular expression, and
BPE merges run once per distinct pre-token in each task. No shuffle is needed. Token ids are packed
as little-endian unsigned 32-bit integers; read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.llm.frames import sanitize_text, with_kernel_columns
from gridsheaf.llm.kernels.merges import Vocabulary, decode_batches, encode_batches


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Only the driver needs the file."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_tokens(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_column: str = "text",
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text into an ``ids`` column. Special tokens are encoded as ordinary text.

    With ``offsets``, also add ``char_offsets`` and ``token_offsets``: the start of each pre-token
    in the text and in the ids. The ids between two offsets decode to the corresponding text span.
    With ``round_trip``, also add the :func:`decode_tokens` output without a second Python worker.

    Null or empty text produces no ids. Long texts and words are never truncated. All rows are
    preserved, including duplicates, and existing columns with the output names are replaced. Empty
    input produces an empty result.
    """
    schema = "ids binary"
    if offsets:
        schema += ", char_offsets array<int>, token_offsets array<int>"
    if round_trip:
        schema += ", decoded binary"
    kernel = partial(
        encode_batches,
        vocabulary=Vocabulary(ranks),
        with_offsets=offsets,
        with_decoded=round_trip,
    )
    return with_kernel_columns(docs, sanitize_text(text_column), kernel, schema)


def decode_tokens(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from each row's token ids.

    The output is binary because an id sequence may end mid-character. Null and out-of-vocabulary
    ids (such as those of special tokens) produce no bytes. All rows are preserved.
    """
    kernel = partial(decode_batches, tokens=Vocabulary(ranks).tokens)
    return with_kernel_columns(
        df, F.coalesce(ids_column, F.lit(b"")), kernel, "decoded binary"
    )
