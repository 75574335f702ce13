"""Tests that byte-level BPE matches tiktoken's token IDs and decodes losslessly."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsheaf.llm import decode_tokens, encode_tokens, queries, read_ranks
from gridsheaf.llm.frames import resolve_tokenizer_path
from gridsheaf.llm.kernels.merges import Vocabulary
from gridsheaf.llm.kernels.piece_cache import PieceCache
from gridsheaf.llm.kernels.pretokenize import Pretokenizer
from gridsheaf.llm.kernels.text import (
    BLANK,
    LETTER,
    NUMBER,
    character_classes,
    code_points,
)
from gridsheaf.plans.projections import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
)
from tests.support.plans import get_physical_plan
from tests.support.session import get_data_folder

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))
REFERENCE_ENCODING = tiktoken.Encoding(
    "own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
PRETOKENIZER = Pretokenizer()
VOCABULARY = Vocabulary(RANKS)


def library_ids(text):
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.text("'stlredvmS  \n\x1c\xa01½.é😀", max_size=12), min_size=1, max_size=5
    )
)
def test_pretokenizer_splits_match_regex(texts):
    codepoints, text_offsets = code_points(pa.array(texts))
    piece_offsets = [
        *PRETOKENIZER.piece_starts(codepoints, text_offsets),
        len(codepoints),
    ]
    joined = "".join(texts)
    expected = [piece for text in texts for piece in regex.findall(PATTERN, text)]
    assert [joined[start:end] for start, end in pairwise(piece_offsets)] == expected


def test_character_classes_match_tiktoken_for_all_code_points():
    classes = character_classes()
    all_chars = "".join(chr(p) for p in range(len(classes)) if not 0xD800 <= p < 0xE000)
    ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        encoding = tiktoken.Encoding(
            "c", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched = bytes(encoding.encode_ordinary(all_chars)).decode()
        assert list(map(ord, matched)) == np.flatnonzero(classes == char_class).tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("aaethnsé文", min_size=1, max_size=90) | st.text("=-.", min_size=1)
    )
)
def test_bpe_merges_match_tiktoken_for_short_and_long_pieces(pieces):
    encoded = VOCABULARY.encode_pieces(pa.array(pieces, pa.binary()))
    assert encoded.to_pylist() == list(map(library_ids, pieces))


def test_cache_encodes_each_piece_once_until_full():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces.to_pylist()) or pieces, most_bytes=25
    )
    for pieces in ([b"a", b"b", b"a"], [b"b", b"c"], [b"a"]):
        assert cache.encode(pa.array(pieces)).to_pylist() == pieces
    assert cache_misses == [b"a", b"b", b"c", b"a"]


@given(
    st.lists(st.lists(st.binary(max_size=2), max_size=20), max_size=8),
    st.integers(0, 300),
)
@settings(deadline=None)
def test_encoding_is_independent_of_cache_state(batches, max_bytes):
    def double_pieces(pieces):
        return pa.array([piece * 2 for piece in pieces.to_pylist()], pa.binary())

    cache = PieceCache(double_pieces, max_bytes)
    for pieces in (pa.array(batch, pa.binary()) for batch in batches):
        assert cache.encode(pieces) == double_pieces(pieces)


def test_sample_corpus_matches_tiktoken_and_is_encoded_once(spark):
    result_df = queries.token_round_trip(spark, get_data_folder("sf0.01"))
    assert collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: (
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in load_sample_texts("sf0.01").items()
        for ids in [library_ids(text)]
    }
    assert get_physical_plan(result_df).count("compute(") == 1


def test_edge_case_rows_round_trip_with_aligned_offsets(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "we'll  <|endoftext|>")] * 2,
        (None, "no id"),
    ]
    encoded_df = encode_tokens(documents(spark, rows), RANKS, offsets=True)
    decoded_rows = decode_tokens(encoded_df, RANKS).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        text, ids = row.text or "", np.frombuffer(row.ids, "<u4").tolist()
        assert (row.ids, row.decoded, row.score) == (
            library_ids(text),
            text.encode(),
            "extra",
        )
        pieces = [text[a:b] for a, b in pairwise([*row.char_offsets, None])]
        assert pieces == [
            REFERENCE_ENCODING.decode(ids[a:b])
            for a, b in pairwise([*row.token_offsets, None])
        ]


def test_null_and_unknown_ids_decode_to_empty_bytes(spark):
    rows = [(1, None), (2, np.array([RANKS[b"a"], 50256, 2**32 - 1], "<u4").tobytes())]
    decoded_df = decode_tokens(
        create_local_df(spark, rows, "doc_id long, ids binary"), RANKS
    )
    assert collect_by_doc_id(decoded_df, "decoded") == {1: b"", 2: b"a"}
    assert (
        decode_tokens(encode_tokens(documents(spark, []), RANKS), RANKS).collect() == []
    )
