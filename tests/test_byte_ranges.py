"""Test task-level indexing and fetching of byte ranges on synthetic files, without Spark."""

from itertools import pairwise
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsheaf.sources import byte_ranges
from tests.support import by_hand

BYTE_FRAGMENTS = [
    b"\r",
    b"\n",
    b"\r\n",
    b"D,",
    b"I,",
    b"C,",
    b'"',
    b"x",
    b"\xc3\xa9",
    b"\xff",
    b"\x0b",
]


@settings(database=None, deadline=None, derandomize=True, max_examples=1000)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40),
    st.integers(1, 30),
    st.integers(1, 30),
)
def test_reads_each_line_once_for_any_split_and_piece_size(
    fragments, split_bytes, piece_bytes
):
    content = b"".join(fragments)
    size = len(content)
    lines = [line.decode(errors="replace") for line in content.splitlines()]
    filesystem = SimpleNamespace(open_input_file=lambda path: pa.BufferReader(content))
    store = byte_ranges.Store(filesystem, "", "", meter=set())
    with patch.object(byte_ranges, "PIECE_BYTES", piece_bytes):
        splits = pairwise(range(0, size + split_bytes, split_bytes))
        outlines = [byte_ranges.outline(store, "f", size, *bounds) for bounds in splits]
    pieces = [piece for outline in outlines for piece in outline["pieces"]]

    fields = {
        "path": pa.string(),
        **dict.fromkeys(["size", "first_byte", "n_bytes"], pa.int64()),
    }
    ranges = pa.array([("f", size, *piece[:2]) for piece in pieces], pa.struct(fields))
    texts = [
        text
        for batch in byte_ranges.fetch_texts(store, [ranges])
        for text in batch.to_pylist()
    ]
    assert [line for text in texts for line in text.split("\n")] == lines
    for (_, _, n_lines, n_rows, record), text in zip(pieces, texts):
        piece_lines = text.split("\n")
        records = list(filter(by_hand.is_record, piece_lines))
        assert (n_lines, n_rows) == (
            len(piece_lines),
            sum(line[0] == "D" for line in records),
        )
        assert [line for line in records if line[0] != "D"] == (
            [piece_lines[0]] if record else []
        )
