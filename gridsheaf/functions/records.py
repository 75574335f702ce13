"""SQL expressions for parsing the records of a multi-report CSV file.

::

    C,system,report_id,report_from,report_to,date,time,id1,id2,id3     file header
    I,report_type,report_subtype,report_version,name,name,...          section header
    D,report_type,report_subtype,report_version,value,value,...        data row in that section
    C,"END OF REPORT",total line count                                 file footer

A record is a line that starts with ``C,``, ``I,`` or ``D,`` and has balanced double quotes.
Any other line is skipped.
"""

from gridsheaf.functions.values import as_unquoted_time

_FIELD_AND_COMMA = r'([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'
_NO_QUOTED_COMMA = r'^[^"]*+(?:"[^",]*+"[^"]*+)*+\z'
_MAX_SLICE_LENGTH = 1 << 30
# Most rows quote only a few timestamps. Rows with more quoted values use the slower regex parser.
_TYPICAL_QUOTED_VALUES = 4


def has_record_prefix(line: str) -> str:
    """Check whether a line starts with one of the three record type prefixes."""
    return f"(left({line}, 2) IN ('D,', 'I,', 'C,'))"


def has_data_prefix(line: str) -> str:
    """Check whether a line has the D record prefix. Supports Parquet predicate pushdown."""
    return f"startswith({line}, 'D,')"


def has_balanced_quotes(line: str) -> str:
    """Check whether a line contains an even number of double quotes."""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 0)"""


def record_kind(line: str) -> str:
    """Return the record type (``C``, ``I`` or ``D``), or null if the line is not a record."""
    return f"IF({has_record_prefix(line)} AND {has_balanced_quotes(line)}, left({line}, 1), NULL)"


def fields(record: str) -> str:
    """Split a record on unquoted commas in linear time.

    Quotes, whitespace and interior empty fields are preserved. Trailing empty fields are dropped.
    """
    return f"regexp_extract_all({_trim_trailing_commas(record)} || ',', r'{_FIELD_AND_COMMA}', 1)"


def record_label(record_fields: str) -> str:
    """Extract the raw report type, subtype and version from an I or D record."""
    return f"slice({record_fields}, 2, 3)"


def record_payload(record_fields: str) -> str:
    """Extract the column names of an I record or the values of a D record."""
    return f"slice({record_fields}, 5, {_MAX_SLICE_LENGTH})"


def split_on_quotes(line: str) -> str:
    """Split a line on double quotes, so that odd-indexed elements hold the quoted text."""
    return f"""split({line}, '"')"""


def row_values(line: str, parts_col: str | None = None) -> str:
    """Parse the values of a line with the D prefix, or return null if its quotes are unbalanced.

    Most records have no quoted commas and use a plain split, which is several times faster than
    :func:`fields`. Pass a :func:`split_on_quotes` column as ``parts_col`` to detect them faster.
    """
    if parts_col is None:
        use_fast_path = f"{line} RLIKE r'{_NO_QUOTED_COMMA}'"
    else:
        quoted_parts = (
            f"get({parts_col}, {2 * index + 1})"
            for index in range(_TYPICAL_QUOTED_VALUES)
        )
        use_fast_path = (
            f"size({parts_col}) % 2 = 1 AND size({parts_col}) <= {2 * _TYPICAL_QUOTED_VALUES + 1}"
            f" AND NOT contains(concat_ws('', {', '.join(quoted_parts)}), ',')"
        )
    return record_payload(
        f"CASE WHEN {use_fast_path} THEN split({_trim_trailing_commas_fast(line)}, ',')"
        f" WHEN {has_balanced_quotes(line)} THEN {fields(line)} END"
    )


def header_columns(header_fields: str) -> list[str]:
    """Build select expressions for the eight file header columns."""
    publish_time = f"get({header_fields}, 5) || ' ' || get({header_fields}, 6)"
    return [
        f"get({header_fields}, 1) AS system",
        f"get({header_fields}, 2) AS report_id",
        f"get({header_fields}, 3) AS report_from",
        f"get({header_fields}, 4) AS report_to",
        f"{as_unquoted_time(publish_time)} AS publish_datetime",
        f"get({header_fields}, 7) AS id1",
        f"get({header_fields}, 8) AS id2",
        f"get({header_fields}, 9) AS id3",
    ]


def section_columns(section_fields: str) -> list[str]:
    """Build select expressions for the report key and column names of an I record."""
    return [
        f"get({section_fields}, 1) AS report_type",
        f"get({section_fields}, 2) AS report_subtype",
        f"{_parse_digits(f'get({section_fields}, 3)', 9, 'INT')} AS report_version",
        f"{record_payload(section_fields)} AS column_headers",
    ]


def declared_count(footer_fields: str) -> str:
    """Extract the line count from a footer record, or return null if it is not numeric."""
    return _parse_digits(f"get({footer_fields}, 2)", 18, "BIGINT")


def column_index(name: str, column_headers: str = "column_headers") -> str:
    """Return the zero-based index of a column's last occurrence in a section, or null if absent."""
    reverse_position = f"nullif(array_position(reverse({column_headers}), {name}), 0)"
    return f"CAST(size({column_headers}) - {reverse_position} AS INT)"


def _trim_trailing_commas(record: str) -> str:
    return f"trim(TRAILING ',' FROM {record})"


def _trim_trailing_commas_fast(record: str) -> str:
    """Strip trailing commas, avoiding ``trim``'s full scan in the common case of zero or one."""
    without_last_byte = (
        f"string(substring(binary({record}), 1, octet_length({record}) - 1))"
    )
    return (
        f"CASE WHEN NOT endswith({record}, ',') THEN {record}"
        f" WHEN NOT endswith({record}, ',,') THEN {without_last_byte} ELSE {_trim_trailing_commas(record)} END"
    )


def _parse_digits(field: str, max_digits: int, sql_type: str) -> str:
    return rf"CAST(regexp_substr({field}, r'^\d{{1,{max_digits}}}\z') AS {sql_type})"
