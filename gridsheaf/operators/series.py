"""Time series operators: consecutive runs, lagged values and trailing totals.

Each operator partitions by key and time bucket, so a long or dense series is spread across many
tasks. Keys and timestamps must not be null, and a key must have at most one row per timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import DAY_SECONDS, plus_seconds, time_bucket
from gridsheaf.operators.groups import check_mergeable
from gridsheaf.operators.ordered import over_clause
from gridsheaf.plans.projections import named


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    merge_condition: str,
    **aggregations: str,
) -> DataFrame:
    """Group each key's rows, in time order, into maximal runs (gaps and islands).

    A row extends the current run if it satisfies ``merge_condition``, a SQL predicate on ``step``,
    the seconds since the key's previous row. Each keyword maps a column to ``sum``, ``min`` or
    ``max``. Returns one row per run: the keys, ``first_time``, ``last_time`` and the aggregates.
    """
    runs_df = df.selectExpr(
        *keys, *aggregations, f"{time_col} AS first_time", f"{time_col} AS last_time"
    )
    return merge_runs_across_days(
        merge_runs_within_days(runs_df, keys, merge_condition, **aggregations),
        keys,
        merge_condition,
        **aggregations,
    )


def merge_runs_within_days(
    runs_df: DataFrame, keys: Sequence[str], merge_condition: str, **aggregations: str
) -> DataFrame:
    """Merge partial runs, each spanning ``first_time`` to ``last_time``, within each calendar day.

    ``at_edge`` flags a key's first and last run of the day.
    """
    bucketed_df = runs_df.selectExpr(
        "*", f"{time_bucket('first_time', DAY_SECONDS)} AS _group"
    )
    day_window = over_clause([*keys, "_group"], ["first_time"])
    is_boundary = (
        f"lag(first_time) {day_window} IS NULL OR lead(first_time) {day_window} IS NULL"
    )
    flagged_df = bucketed_df.selectExpr("*", f"{is_boundary} AS at_edge")
    return _merge_adjacent_runs(
        flagged_df, keys, merge_condition, {**aggregations, "at_edge": "max"}
    )


def merge_runs_across_days(
    runs_df: DataFrame, keys: Sequence[str], merge_condition: str, **aggregations: str
) -> DataFrame:
    """Merge the output of :func:`merge_runs_within_days` across midnight.

    Only the first and last run per key and day enter the cross-day window.
    """
    day_bucket = time_bucket("first_time", DAY_SECONDS)
    cross_day_condition = f"({merge_condition}) AND {time_bucket('_time_before', DAY_SECONDS)} < {day_bucket}"
    bucketed_df = runs_df.selectExpr("*", f"IF(at_edge, NULL, {day_bucket}) AS _group")
    return _merge_adjacent_runs(bucketed_df, keys, cross_day_condition, aggregations)


def _merge_adjacent_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    merge_condition: str,
    aggregations: dict[str, str],
) -> DataFrame:
    check_mergeable(*aggregations.values())
    group_window = over_clause([*keys, "_group"], ["first_time"])
    run_aggregations = {"first_time": "min", "last_time": "max", **aggregations}
    return (
        runs_df.selectExpr("*", f"lag(last_time) {group_window} AS _time_before")
        .selectExpr(
            "*", "(unix_micros(first_time) - unix_micros(_time_before)) / 1e6 AS step"
        )
        .selectExpr("*", f"sum(IF({merge_condition}, 0, 1)) {group_window} AS _run")
        .groupBy(*keys, "_group", "_run")
        .agg(
            *named(
                **{
                    column: f"{func}({column})"
                    for column, func in run_aggregations.items()
                }
            )
        )
        .drop("_group", "_run")
    )


def with_lagged_values(
    df: DataFrame, keys: Sequence[str], time_col: str, **lags: tuple[str, int]
) -> DataFrame:
    """Add values lagged by an exact time offset, or null if the key has no row at that time.

    Each keyword maps an output column to a SQL expression and a lag in seconds. Rows near the end
    of a day are replicated into the next day's bucket, which avoids a self-join.
    """
    max_lag_seconds = max(seconds for _, seconds in lags.values())
    bucket_seconds = max(DAY_SECONDS, max_lag_seconds)
    row_bucket = time_bucket(time_col, bucket_seconds)
    last_bucket = time_bucket(plus_seconds(time_col, max_lag_seconds), bucket_seconds)

    def build_lag_expr(value_expr: str, seconds: int) -> str:
        frame_bound = f"{seconds * 1_000_000}L PRECEDING"
        window = over_clause(
            [*keys, "_bucket"],
            ["_micros"],
            f"RANGE BETWEEN {frame_bound} AND {frame_bound}",
        )
        return f"first({value_expr}) {window}"

    return (
        df.selectExpr(
            "*",
            f"unix_micros({time_col}) AS _micros",
            f"explode(sequence({row_bucket}, {last_bucket})) AS _bucket",
        )
        .selectExpr(
            "*",
            *(
                f"{build_lag_expr(*lag_spec)} AS {name}"
                for name, lag_spec in lags.items()
            ),
        )
        .where(f"_bucket = {row_bucket}")
        .drop("_micros", "_bucket")
    )


def with_trailing_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_expr: str,
    window_seconds: int,
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_sum`` of the non-null values in a rolling window.

    The window is ``(time_col - window_seconds, time_col]``. Time is split into buckets of the same
    length, so each window is a prefix of the row's bucket plus a suffix of the previous one,
    computed as two running sums in opposite directions. The cost per row is independent of the
    window length, and there is no subtraction that could lose precision.
    """
    bucket_keys = [*keys, "_bucket"]
    prefix_window = over_clause(bucket_keys, ["_offset"])
    suffix_window = over_clause(
        bucket_keys,
        ["_offset DESC"],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    original_value = f"IF(_lent = 0, {value_expr}, NULL)"
    replica_value = f"IF(_lent = 1, {value_expr}, NULL)"
    return (
        df.selectExpr("*", "explode(array(0, 1)) AS _lent")
        .selectExpr(
            "*",
            f"{time_bucket(time_col, window_seconds)} + _lent AS _bucket",
            f"pmod(unix_micros({time_col}), {window_seconds * 1_000_000}L) AS _offset",
        )
        .selectExpr(
            "*",
            f"count({original_value}) {prefix_window} + count({replica_value}) {suffix_window} AS trailing_count",
            f"sum({original_value}) {prefix_window} AS _head",
            f"sum({replica_value}) {suffix_window} AS _tail",
        )
        .where("_lent = 0")
        .selectExpr(
            *df.columns,
            "trailing_count",
            "coalesce(_head + _tail, _head, _tail) AS trailing_sum",
        )
    )
