"""Helpers for SQL-string projections and aggregations, and for small metadata DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def measure(df: DataFrame, **aggregates: str) -> Row:
    """Compute global SQL aggregates and return them as one row, aliased by keyword."""
    return df.selectExpr(
        *(f"{sql} AS `{name}`" for name, sql in aggregates.items())
    ).first()


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has rows. Unlike ``isEmpty``, this launches few tasks if it does."""
    return bool(df.selectExpr("1").take(1))


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect schema metadata, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers a list-backed one needs."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def select_with_pushdown_barrier(
    df: DataFrame, keep: Sequence[str], **expressions: str
) -> DataFrame:
    """Select ``keep`` plus expensive expressions that downstream filters must not re-evaluate.

    Spark pushes a filter through a regular projection by inlining the projected expressions, so a
    predicate on three parsed values would parse each line four times. Filters are not pushed below
    the generator that produces their columns, and a single-row generator is cheap.
    """
    struct_fields = ", ".join(f"{sql} AS `{name}`" for name, sql in expressions.items())
    return df.selectExpr(*keep, f"inline(array(struct({struct_fields})))")
