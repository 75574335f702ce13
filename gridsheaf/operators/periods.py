"""Point-in-time joins that match each event to the period in effect for its key and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.operators.ordered import RUNNING_FRAME, top_n_per_key, over_clause
from gridsheaf.plans.joins import hint_hash_join, row_size_expr, estimate_size_bytes
from gridsheaf.plans.partitioning import estimate_task_count
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint, write_scratch_table

MAX_COLLECTED_PERIODS = 128

# Cells of 2**0 to 2**39 seconds cover the years 1 to 9999.
_LEVELS = "explode(sequence(0, 39)) AS _level"
_OPEN_END_SECONDS = 1 << 39
# Each key's events are forward-filled in time buckets of 2**20 seconds, about twelve days.
_TIME_BUCKET_BITS = 20


def with_effective_period(
    events_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    max_collected_periods: int = MAX_COLLECTED_PERIODS,
) -> DataFrame:
    """Left join each event to its key's period where ``start_col < time_col <= end_col``.

    A null end means the period is open-ended. Periods may overlap, nest or leave gaps. If several
    match, the one with the latest start is used; if none match, the period columns are null. Events
    are therefore never dropped or duplicated. Starts must be unique within a key, and all times
    must be timestamps in whole seconds.

    Most keys have few periods, which are split into non-overlapping segments and joined to the
    events. Keys with more than ``max_collected_periods`` periods use a forward fill in time order
    instead, which avoids comparing every event of the key with every period.
    """
    period_cols = [
        start_col,
        *(name for name in periods_df.columns if name not in (key, start_col)),
    ]
    latest_df = top_n_per_key(
        periods_df, [key], [f"{start_col} DESC"], max_collected_periods + 1, "_place"
    )
    sorted_periods_expr = (
        f"sort_array(collect_list(struct({', '.join(period_cols)})), false)"
    )
    period_lists_df = checkpoint(
        latest_df.groupBy(key).agg(
            *named(
                _periods=sorted_periods_expr, _bytes=f"sum({row_size_expr(periods_df)})"
            )
        )
    )
    is_hot_key = f"size(_periods) > {max_collected_periods:d}"
    stats = measure(
        period_lists_df,
        n_bytes="coalesce(sum(_bytes), 0)",
        any_crowded=f"any({is_hot_key})",
    )
    # Each period produces at most two segment rows, each slightly larger than the period row.
    segments_df = hint_hash_join(
        _build_segments(period_lists_df, key, start_col, end_col),
        3 * stats.n_bytes,
        "_key",
    )
    if not stats.any_crowded:
        return _join_segments(events_df, segments_df, key, time_col)

    events_df = write_scratch_table(events_df, "events")
    hot_keys_df = period_lists_df.where(is_hot_key).select(key)
    hot_key_lookup_df = hint_hash_join(
        hot_keys_df, estimate_size_bytes(hot_keys_df), key
    )
    regular_events_df = events_df.join(hot_key_lookup_df, key, "left_anti")
    hot_events_df = events_df.join(hot_key_lookup_df, key, "left_semi")
    hot_periods_df = checkpoint(periods_df.join(hot_key_lookup_df, key, "left_semi"))
    return _join_segments(regular_events_df, segments_df, key, time_col).unionByName(
        _join_by_forward_fill(
            hot_events_df, hot_periods_df, key, time_col, start_col, end_col
        )
    )


def _build_segments(
    period_lists_df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Split each key's periods into non-overlapping segments, each with its effective period."""
    bounds_expr = f"sort_array(array_compact(array_union(_periods.{start_col}, _periods.{end_col})))"
    covers_segment = (
        f"p.{start_col} <= _after AND (p.{end_col} IS NULL OR _after < p.{end_col})"
    )
    return (
        period_lists_df.selectExpr("*", f"{bounds_expr} AS _bounds")
        .selectExpr("*", "posexplode(_bounds) AS (_bound_no, _after)")
        .selectExpr(
            f"{key} AS _key",
            "_after",
            "get(_bounds, _bound_no + 1) AS _until",
            f"inline(slice(filter(_periods, p -> {covers_segment}), 1, 1))",
        )
    )


def _join_segments(
    events_df: DataFrame, segments_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    join_condition = f"{key} = _key AND _after < {time_col} AND (_until IS NULL OR {time_col} <= _until)"
    return events_df.join(segments_df, F.expr(join_condition), "left").drop(
        "_key", "_after", "_until"
    )


def _join_by_forward_fill(
    events_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Resolve the effective period at each change point and forward-fill it onto the events.

    Change points fall just after a period starts or ends. The period is also resolved at the start
    of each time bucket that contains events, so buckets can be filled independently.
    """
    timed_events_df = events_df.selectExpr("*", f"unix_seconds({time_col}) AS _second")
    bucket_starts_df = timed_events_df.selectExpr(
        key, f"_second & {-1 << _TIME_BUCKET_BITS}L AS _second"
    )
    change_points_df = periods_df.selectExpr(
        key,
        f"explode(array(unix_seconds({start_col}) + 1, unix_seconds({end_col}) + 1))",
    )
    lookup_times_df = bucket_starts_df.union(change_points_df).dropna().distinct()
    markers_df = _find_latest_starts(
        lookup_times_df, periods_df, key, start_col, end_col
    ).selectExpr(key, "_second", f"struct({start_col}) AS _mark")
    bucket_keys = [key, "_stretch"]
    period_bytes = estimate_size_bytes(periods_df)
    n_tasks = estimate_task_count(
        events_df.sparkSession, estimate_size_bytes(timed_events_df) + 2 * period_bytes
    )
    fill_expr = f"last(_mark) IGNORE NULLS {over_clause(bucket_keys, ['_second', '_mark IS NULL'], RUNNING_FRAME)}"
    return (
        timed_events_df.unionByName(markers_df, allowMissingColumns=True)
        .selectExpr("*", f"shiftright(_second, {_TIME_BUCKET_BITS}) AS _stretch")
        .repartition(n_tasks, *bucket_keys)
        .selectExpr("*", f"({fill_expr}).{start_col} AS {start_col}")
        .where("_mark IS NULL")
        .drop("_second", "_stretch", "_mark")
        .join(
            hint_hash_join(periods_df, period_bytes, key, start_col),
            [key, start_col],
            "left",
        )
    )


def _find_latest_starts(
    lookup_times_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Find the latest start among the periods covering each key and ``_second``, or null if none.

    Uses an equi-join on dyadic intervals: aligned time cells whose lengths are powers of two. At
    each level, a period contributes at most two cells and a timestamp falls in exactly one. Each
    cell keeps only its latest start, so the cost is linear no matter how many periods overlap.
    """
    cell_keys = [key, "_level", "_cell"]
    start_inclusive = f"unix_seconds({start_col}) + 1"
    end_exclusive = f"coalesce(unix_seconds({end_col}) + 1, {_OPEN_END_SECONDS}L)"
    cells_df = (
        periods_df.selectExpr(key, start_col, end_col, _LEVELS)
        .selectExpr(
            "*",
            f"-shiftright(-({start_inclusive}), _level) AS _first",
            f"shiftright({end_exclusive}, _level) AS _until",
        )
        .where("_first < _until")
        .selectExpr(
            "*",
            "explode(array(IF(_first & 1 = 1, _first, NULL), IF(_until & 1 = 1, _until - 1, NULL)))"
            " AS _cell",
        )
        .where("_cell IS NOT NULL")
        .groupBy(*cell_keys)
        .agg(*named(**{start_col: f"max({start_col})"}))
    )
    return (
        lookup_times_df.selectExpr("*", _LEVELS)
        .selectExpr("*", "shiftright(_second, _level) AS _cell")
        .join(cells_df.hint("merge"), cell_keys, "left")
        .groupBy(key, "_second")
        .agg(*named(**{start_col: f"max({start_col})"}))
    )
