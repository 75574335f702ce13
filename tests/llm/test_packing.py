"""Tests that sequence packing preserves the reference tokenizer's output with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridsheaf.llm import assemble_sequences, pack_documents, queries
from gridsheaf.llm.frames import resolve_tokenizer_path
from gridsheaf.llm.kernels.harmonic import Piece, split_by_size_class, pack_bins
from gridsheaf.llm.kernels.word_tokens import DocumentEncoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, load_sample_texts
from tests.support.plans import get_physical_plan
from tests.support.session import get_data_folder

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = DocumentEncoder(TOKENIZER_PATH.read_text("utf-8"))


def encode_text(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aE 's\t\n\x01\x1c\x85\xa0.=\u03381é\u0301ΣİΑ😀") | st.text()))
def test_per_word_encoding_matches_full_text_encoding(texts):
    texts = [*texts, "x<|endoftext|> <|ENDOFTEXT|>"]
    assert ENCODER.encode(pa.array(texts)) == [
        ids_to_bytes(encode_text(text)) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    encoded = DocumentEncoder(path.read_text("utf-8")).encode(pa.array([text]))
    assert encoded == [ids_to_bytes(encode_text(text, Tokenizer.from_file(str(path))))]


def test_bins_have_fixed_slot_count_per_size_class():
    lengths = [60, 50, 34, 33, 26, 30, 100, 7]
    pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    bins = [[piece.length for piece in pieces] for pieces in pack_bins(pieces, 100)]
    assert bins == [[60], [50, 34], [33, 26, 30], [100], [7]]


@pytest.mark.parametrize("most_padding", [0, 0.03, 1])
def test_split_pieces_respect_padding_limit(most_padding):
    for length in range(1, 700):
        pieces = list(
            split_by_size_class(
                Piece(0, length, 0, bytes(4 * length)), 256, most_padding
            )
        )
        assert sum(piece.length for piece in pieces) == length
        assert all(
            p.length >= (1 - most_padding) * (256 // (256 // p.length)) for p in pieces
        )
        assert most_padding < 1 or len(pieces) == -(-length // 256)


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark):
    pieces = queries.packed_sequences(spark, get_data_folder("sf0.01")).collect()
    tokens_by_doc = {
        doc_id: [*encode_text(text), 2]
        for doc_id, text in load_sample_texts("sf0.01").items()
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(token_ids[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.96 * 4096


def test_packs_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1, 99)),
        (20, prose(1, 99)),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, end_id=2, capacity=48
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode_text(text), 2])
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 48).collect()
    }
    assert len(sequences) == len(sequence_lengths(pieces, 48))
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == ids_to_bytes([7] * n_padding)


def test_packing_handles_empty_input_and_does_not_shuffle(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, 2).collect() == []
    docs_df = spark.read.parquet(f"{get_data_folder('sf0.001')}/documents.parquet")
    assert "Exchange" not in get_physical_plan(
        pack_documents(docs_df, TOKENIZER_PATH, 2)
    )
