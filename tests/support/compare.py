"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    table = _to_normalized_table(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates. Doubles are compared with a tolerance."""
    found, expected = sorted(collect_rows(result), key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    if len(found) == len(expected) and all(map(_rows_equal, found, expected)):
        return
    found, expected = Counter(map(repr, found)), Counter(map(repr, expected))
    raise AssertionError(
        f"found {found.total()} rows and expected {expected.total()}\n"
        f"unexpected: {[row[:400] for row in found - expected][:5]}\n"
        f"missing: {[row[:400] for row in expected - found][:5]}"
    )


def assert_frames_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match."""
    result = _to_normalized_table(result)
    expected = _to_normalized_table(expected)
    assert result.schema.names == expected.schema.names
    assert list(map(_kind, result.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert_rows_equal(
        _except_all(result, expected), collect_rows(_except_all(expected, result))
    )


def _except_all(left: pa.Table, right: pa.Table) -> pa.Table:
    """Drop exact matches with EXCEPT ALL so that few rows need a row-by-row comparison."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.register("left_rows", left)
        connection.register("right_rows", right)
        return connection.sql(
            "FROM left_rows EXCEPT ALL FROM right_rows"
        ).to_arrow_table()


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _kind(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_kind(arrow_type.value_type)}"
    return str(arrow_type)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _rows_equal(found: tuple, expected: tuple) -> bool:
    return found == expected or (
        len(found) == len(expected) and all(map(_values_equal, found, expected))
    )


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
    return found == expected
