"""SQL expressions for casting raw field values.

Values of any type may be enclosed in double quotes. Casts are strict and must match the whole
value: padding, exponents, thousands separators and invalid dates all produce null.
"""

import re

_NUMBER = r"-?\d+(?:\.\d+)?"
_INTEGER = r"-?\d{1,18}"
_TIME = r"(?!0000)\d\d\d\d/\d\d/\d\d \d\d:\d\d:\d\d"
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])/(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])/(?:29|30)|(?:0[13578]|1[02])/31"
_VALID_TIME = (
    rf"[1-9]\d\d\d/(?:{_NON_LEAP_MONTH_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

# Patterns for the common formats of each type. A match guarantees that the value is valid.
FAST_PATH_PATTERNS = {
    "text": r'[^,"]++|"[^"]++"',
    "number": _NUMBER,
    "integer": _INTEGER,
    "time": f'"{_VALID_TIME}"',
}


def is_quoted(raw: str) -> str:
    """Check whether a value is enclosed in double quotes."""
    return f"""(startswith({raw}, '"') AND endswith({raw}, '"') AND octet_length({raw}) > 1)"""


def as_text(raw: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes within them. Empty values become null."""
    unquoted = f"""replace(substring({raw}, 2, length({raw}) - 2), '""', '"')"""
    return (
        f"""CASE WHEN {raw} IN ('', '""') THEN NULL """
        f"WHEN {is_quoted(raw)} THEN {unquoted} ELSE {raw} END"
    )


def as_number(raw: str) -> str:
    """Cast a plain decimal number to double."""
    return f"IF({_matches_pattern(raw, _NUMBER)}, CAST({_strip_quotes(raw)} AS DOUBLE), NULL)"


def as_integer(raw: str) -> str:
    """Cast an integer of up to 18 digits to bigint."""
    return f"IF({_matches_pattern(raw, _INTEGER)}, CAST({_strip_quotes(raw)} AS BIGINT), NULL)"


def as_time(raw: str) -> str:
    """Parse a zero-padded ``yyyy/MM/dd HH:mm:ss`` as UTC, regardless of the session time zone."""
    return f"IF({_matches_pattern(raw, _TIME)}, {_utc_timestamp(_strip_quotes(raw))}, NULL)"


def as_unquoted_time(text: str) -> str:
    """Parse a timestamp like :func:`as_time`, but return null for quoted values."""
    return rf"IF(({text}) RLIKE r'^{_TIME}\z', {_utc_timestamp(text)}, NULL)"


CONVERSIONS = {
    "text": as_text,
    "number": as_number,
    "integer": as_integer,
    "time": as_time,
}
# Types for which a cast can fail.
STRICT_TYPES = ("integer", "number", "time")


def string_literal(text: str) -> str:
    """Escape arbitrary text, such as a column name read from a file, as a SQL string literal."""
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match.group()):04x}", text)
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote an arbitrary name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _matches_pattern(raw: str, pattern: str) -> str:
    return rf"""{raw} RLIKE r'^("?){pattern}\1\z'"""


def _strip_quotes(raw: str) -> str:
    return f"""replace({raw}, '"')"""


def _utc_timestamp(text: str) -> str:
    return f"try_cast(replace({text}, '/', '-') || 'Z' AS TIMESTAMP)"
