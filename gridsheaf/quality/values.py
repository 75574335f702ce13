"""Column profiling for reports: value formats, type inference and cardinality."""

from pyspark.sql import DataFrame

from gridsheaf.functions.values import CONVERSIONS, STRICT_TYPES, as_text, is_quoted
from gridsheaf.plans.projections import named
from gridsheaf.reports.cells import column_ids, column_values
from gridsheaf.sources.base import REPORT_FAMILY, REPORT_KEY, FileSource, ReportSource

# 2**14 HLL registers give a standard error of 0.8 percent, and small counts are nearly exact.
SKETCH_BITS = 14
# Minimum percentage of a column's values that must parse as a type for it to be inferred.
MIN_TYPE_MATCH_PERCENT = 95

_TYPE_TESTS = {
    f"n_{value_type}": f"{CONVERSIONS[value_type]('raw_value')} IS NOT NULL"
    for value_type in STRICT_TYPES
}


def profile_columns(source: FileSource) -> DataFrame:
    """Profile the columns of non-empty reports: nulls, empties, quoting, type matches and length."""
    source = source.identified().reusable()
    conditions = {
        "n_empty": "raw_value = ''",
        "n_quoted": is_quoted("raw_value"),
        **_TYPE_TESTS,
    }
    profiles_df = _count_values(column_values(source), conditions)
    row_counts_df = (
        source.data_lines(*REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(*named(n_rows="count(*)"))
    )
    return (
        column_ids(source)
        .join(row_counts_df, list(REPORT_KEY))
        .join(profiles_df, "column_id", "left")
        .selectExpr(
            *REPORT_KEY,
            "column_name",
            "n_rows",
            "n_rows - coalesce(n_values, 0) AS n_null",
            *(f"coalesce({name}, 0) AS {name}" for name in conditions),
            "max_length",
        )
    )


def infer_types(
    source: ReportSource,
    model_df: DataFrame,
    min_match_percent: int = MIN_TYPE_MATCH_PERCENT,
) -> DataFrame:
    """Return the ``inferred_type`` of each non-empty report column, and its ``model_type`` if any.

    The inferred type is the narrowest that matches at least ``min_match_percent`` of the values,
    so a few malformed values do not widen a column to text.
    """
    source = source.identified().reusable()
    non_empty_df = column_values(source).where(f"{as_text('raw_value')} IS NOT NULL")
    inferred_type_expr = f"""CASE
        WHEN 100 * n_time >= {min_match_percent:d} * n_values THEN 'time'
        WHEN 100 * n_number < {min_match_percent:d} * n_values THEN 'text'
        WHEN 100 * n_integer >= {min_match_percent:d} * n_values THEN 'integer'
        ELSE 'number' END"""
    return (
        column_ids(source)
        .join(_count_values(non_empty_df, _TYPE_TESTS), "column_id")
        .join(model_df, [*REPORT_FAMILY, "column_name"], "left")
        .selectExpr(
            *REPORT_KEY,
            "column_name",
            "n_values",
            f"{inferred_type_expr} AS inferred_type",
            "value_type AS model_type",
        )
    )


def estimate_cardinality(source: ReportSource) -> DataFrame:
    """Return the exact count and approximate distinct count of each report column with values.

    Each task emits one HyperLogLog sketch per column, so no values are shuffled. Values are hashed
    first because the sketch ignores empty strings.
    """
    source = source.identified().reusable()
    sketch_expr = f"hll_sketch_agg(xxhash64(raw_value), {SKETCH_BITS})"
    estimates_df = (
        column_values(source)
        .groupBy("column_id")
        .agg(
            *named(
                n_values="count(*)",
                approx_distinct=f"hll_sketch_estimate({sketch_expr})",
            )
        )
    )
    return column_ids(source).join(estimates_df, "column_id").drop("column_id")


def _count_values(values_df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Compute ``n_values``, ``max_length`` and each condition's match count per ``column_id``.

    Values are highly repetitive, so they are pre-aggregated to check each distinct value once.
    """
    match_count_exprs = {
        name: f"sum(IF({condition}, n, 0))" for name, condition in conditions.items()
    }
    return (
        values_df.groupBy("column_id", "raw_value")
        .agg(*named(n="count(*)"))
        .groupBy("column_id")
        .agg(
            *named(
                n_values="sum(n)",
                max_length="max(length(raw_value))",
                **match_count_exprs,
            )
        )
    )
