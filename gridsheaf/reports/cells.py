"""Reports in long format, one row per cell, for schema-agnostic jobs."""

from pyspark.sql import DataFrame

from gridsheaf.functions.records import column_index
from gridsheaf.reports.schemas import report_columns
from gridsheaf.sources.base import REPORT_KEY, ReportSource


def explode_cells(source: ReportSource, *columns: str) -> DataFrame:
    """Unpivot data rows into one ``column_no``, ``column_name``, ``raw_value`` row per header.

    Duplicate column names each keep their position. Values beyond the last header are dropped.
    """
    return (
        source.rows(*columns, "column_headers")
        .selectExpr("*", "posexplode(column_headers) AS (offset, column_name)")
        .selectExpr(
            "* EXCEPT (column_headers, datarow, offset)",
            "offset + 1 AS column_no",
            "get(datarow, offset) AS raw_value",
        )
    )


def column_values(source: ReportSource) -> DataFrame:
    """Return every non-null ``raw_value`` of every report column, keyed by ``column_id``.

    Cells far outnumber rows, so each carries a numeric surrogate key instead of its column's
    four-part name. Join with :func:`column_ids` to recover the names.
    """
    is_resolved_position = f"{column_index('name')} = offset"
    ids_expr = f"transform(column_headers, (name, offset) -> IF({is_resolved_position}, {_column_id_expr('name')}, NULL))"
    return (
        source.identified()
        .rows(f"{ids_expr} AS ids")
        .selectExpr("ids", "posexplode(datarow) AS (offset, raw_value)")
        .selectExpr("get(ids, offset) AS column_id", "raw_value")
        .where("column_id IS NOT NULL AND raw_value IS NOT NULL")
    )


def column_ids(source: ReportSource) -> DataFrame:
    """Return the report key, ``column_name`` and ``column_id`` of every report column."""
    columns_df = report_columns(source.identified().sections())
    return columns_df.selectExpr("*", f"{_column_id_expr('column_name')} AS column_id")


def _column_id_expr(name_expr: str) -> str:
    return f"xxhash64({', '.join(REPORT_KEY)}, {name_expr})"
