"""Tests for executor-side archive extraction, run without Spark. All corrupt archives are synthetic."""

import logging

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsheaf.sources import unpack
from tests.support import by_hand
from tests.support.files import (
    HEADER,
    archive,
    encode_lines,
    make_report_lines,
    make_zip_archive,
)

LINES = make_report_lines(
    "I,T,S,1,X", *(f"D,T,S,1,{number**3}" for number in range(2000))
)
TEXT = encode_lines(LINES)
INTACT_ARCHIVE = archive(("a.CSV", TEXT))
LINE_STRATEGY = st.sampled_from(
    [HEADER, "C,END", "I,T,S,1,X", "D,T,S,1,é\x0b ", 'C,"', 'D,"', ""]
)
DETERMINISTIC_SETTINGS = settings(
    database=None, deadline=None, derandomize=True, max_examples=300
)


def extract_lines(rows):
    return [line for row in rows if "text" in row for line in row["text"].split("\n")]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(LINE_STRATEGY),
    st.sampled_from(["\r\n", "\n", "\r"]),
    st.sampled_from([1, 9, 70, None]),
)
def test_unpack_preserves_all_lines_and_section_assignments(
    lines, line_ending, block_chars
):
    content = make_zip_archive("a.zip", lines, line_ending)
    *blocks, summary = unpack.unpack("a.zip", content, block_chars)
    assert extract_lines(blocks) == lines
    assert summary["n_lines"] == len(lines)
    assert [
        (block["section_line"], line_no)
        for block in blocks
        for line_no, line in enumerate(block["text"].split("\n"), block["first_line"])
        if "section_line" in block and line.startswith("D,") and by_hand.is_record(line)
    ] == [row[:2] for row in by_hand.parse_data_rows(lines)]
    headers = unpack.peek_headers(pa.array(["a.zip"]), pa.array([content]))
    assert headers.to_pylist() == [summary["header"]]


@DETERMINISTIC_SETTINGS
@given(
    st.integers(-120, 120) | st.integers(0, len(INTACT_ARCHIVE) - 1),
    st.integers(1, 255),
)
def test_corrupt_archive_yields_all_lines_or_none(offset, bit_mask):
    corrupted = bytearray(INTACT_ARCHIVE)
    corrupted[offset] ^= bit_mask
    assert extract_lines(unpack.unpack("a.zip", bytes(corrupted))) in ([], LINES)
    unpack.peek_headers(pa.array(["a.zip"]), pa.array([bytes(corrupted)]))


@pytest.mark.parametrize(
    ("content", "status", "n_entries"),
    [
        (INTACT_ARCHIVE, "read", 1),
        (archive(("a.CSV", TEXT), sized=False), "read", 1),
        (archive(("docs/", b""), ("b.CSV", b"other"), ("a.CSV", TEXT)), "read", 3),
        (
            archive(("a.csv", TEXT), ("d/a.CSV", TEXT), ("a.zip", INTACT_ARCHIVE)),
            "no_entry",
            3,
        ),
        (archive(), "no_entry", 0),
        (archive(("a.CSV", b"")), "empty", 1),
        (INTACT_ARCHIVE[:-30], "unreadable", None),
        (b"", "unreadable", None),
    ],
    ids=[
        "whole",
        "piped",
        "extra",
        "misnamed",
        "no entries",
        "empty",
        "cut off",
        "no bytes",
    ],
)
def test_unpack_reads_only_entry_matching_archive_name(content, status, n_entries):
    *blocks, summary = unpack.unpack("d/a.zip", content)
    assert (summary["status"], summary.get("n_entries")) == (status, n_entries)
    assert extract_lines(blocks) == (LINES if status == "read" else [])


def test_large_entry_is_validated_then_streamed():
    lines = ["I,T,S,1,X", *["D,T,S,1," + "x" * 1000] * 20_000]
    content = make_zip_archive("a.zip", lines)
    blocks = list(unpack.unpack("a.zip", content))
    assert extract_lines(blocks) == lines
    assert max(len(block.get("text", "")) for block in blocks) < 2 * unpack.PIECE_CHARS
    assert (
        extract_lines(
            unpack.unpack("a.zip", content[:-300] + bytes(9) + content[-291:])
        )
        == []
    )


def test_invalid_bytes_are_replaced_and_trailing_newline_is_optional():
    assert extract_lines(unpack.unpack("a.CSV", b"D,\xff\r\nlast")) == ["D,�", "last"]


def test_skipped_and_missing_entries_are_logged(caplog):
    with caplog.at_level(logging.WARNING):
        list(unpack.unpack("a.zip", archive(("b.CSV", TEXT))))
    assert caplog.messages == [
        "a.zip: skipping entries b.CSV",
        "a.zip gives no lines: it has no entry a.CSV",
    ]
