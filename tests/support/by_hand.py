"""A naive, pure-Python reference parser for the file format, used to verify the library."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple


class DataRow(NamedTuple):
    """A parsed data row and its section metadata."""

    section_line: int
    line_no: int
    report_id: str | None
    report_type: str | None
    report_subtype: str | None
    report_version: int | None
    column_headers: list[str]
    datarow: list[str]


def is_record(line: str) -> bool:
    return line[:2] in ("C,", "I,", "D,") and line.count('"') % 2 == 0


def fields(record: str) -> list[str]:
    values, in_quotes = [""], False
    for char in record:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            values.append("")
        else:
            values[-1] += char
    while values and not values[-1]:
        values.pop()
    return values


def parse_data_rows(lines: Sequence[str]) -> Iterator[DataRow]:
    records = [
        (line_no, fields(line))
        for line_no, line in enumerate(lines, 1)
        if is_record(line)
    ]
    file_header = records.pop(0)[1] if records and records[0][1][0] == "C" else []
    section_line, section_header = None, []
    for line_no, values in records:
        if values[0] == "C":
            return
        if values[0] == "I":
            section_line, section_header = line_no, values
        elif section_line is not None:
            version = _get_or_none(section_header, 3) or ""
            yield DataRow(
                section_line,
                line_no,
                _get_or_none(file_header, 2),
                _get_or_none(section_header, 1),
                _get_or_none(section_header, 2),
                int(version) if re.fullmatch("[0-9]{1,9}", version) else None,
                section_header[4:],
                values[4:],
            )


def chunks(rows: Sequence[DataRow], max_rows: int | None) -> list[list[DataRow]]:
    """Split rows into chunks at section boundaries and, if set, every ``max_rows`` rows."""

    def get_chunk_key(indexed_row: tuple[int, DataRow]) -> tuple[int, int]:
        return indexed_row[1].section_line, (
            indexed_row[0] // max_rows if max_rows else 0
        )

    return [
        [row for _, row in chunk]
        for _, chunk in groupby(enumerate(rows), get_chunk_key)
    ]


def typed(raw: str | None, value_type: str) -> str | float | int | datetime | None:
    text = raw or ""
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1].replace('""', '"')
    if value_type == "number":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if value_type == "integer":
        return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text) else None
    if value_type == "time":
        match = re.fullmatch(
            r"(\d{4})/(\d\d)/(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII
        )
        try:
            return match and datetime(*map(int, match.groups()))
        except ValueError:
            return None
    return text or None


def _get_or_none(values: Sequence[str], index: int) -> str | None:
    return values[index] if index < len(values) else None
