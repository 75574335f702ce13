"""Skew-tolerant window operators: top-N, lag/lead, running totals, ranks and medians.

A window partitioned by key sorts all rows of a hot key in one task. These operators also take a
*bucket*: a SQL expression that is monotonic in the sort order and splits each key's rows into
ranges of bounded size, such as the date of a timestamp. Rows are sorted only within their bucket,
and only one or two rows per bucket enter the cross-bucket step. Keys and buckets must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridsheaf.plans.joins import (
    broadcast_if_small,
    row_size_expr,
    prepare_for_skew_join,
    estimate_size_bytes,
)
from gridsheaf.plans.partitioning import (
    estimate_task_count,
    input_size_exceeds,
    task_bytes,
)
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint, write_scratch_table

RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ROWS_PER_PROBE = 256
_SALTS_PER_TASK = 8


def over_clause(
    keys: Sequence[str], order_by: Sequence[str], window_frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {window_frame})"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    No bucket is needed: for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1,000), each task applies the per-key limit locally before the shuffle.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() {over_clause(keys, order_by)} AS {rank_col}"
    )
    return ranked_df.where(f"{rank_col} <= {limit:d}")


def last_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key in ascending order, with nulls sorted first."""
    descending_order = [f"{column} DESC NULLS LAST" for column in order_by]
    return top_n_per_key(df, keys, descending_order, 1, "_place").drop("_place")


def last_row_high_cardinality(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`last_row` with bounded task sizes, for inputs where most keys have few rows.

    On such inputs, sorting a whole split before the shuffle uses a lot of memory and removes few
    rows. Large tables are instead repartitioned by key, with a task count based on their size, and
    sorted once. A salted deduplication pass runs first only if a key is too large for one task.

    ``id_cols`` uniquely identify a row. Sizes are estimated from a sample selected by hashing
    these columns, which affects partitioning but never the result.
    """
    spark = df.sparkSession
    threshold_bytes = task_bytes(spark) // 4
    if df.isStreaming or not input_size_exceeds(df, threshold_bytes):
        return last_row(df, keys, order_by)
    row_hash = f"xxhash64({', '.join(id_cols)})"
    sample_df = df.where(f"pmod({row_hash}, {_ROWS_PER_PROBE}) = 0")
    key_sizes_df = sample_df.groupBy(*keys).agg(
        *named(n=f"{_ROWS_PER_PROBE} * sum({row_size_expr(df)})")
    )
    size_stats = measure(
        key_sizes_df, of_all="coalesce(sum(n), 0)", of_largest="coalesce(max(n), 0)"
    )
    n_tasks = estimate_task_count(spark, size_stats.of_all)
    if size_stats.of_largest > threshold_bytes:
        salted_keys = [*keys, "_salt"]
        salted_df = df.selectExpr(
            "*", f"pmod({row_hash}, {_SALTS_PER_TASK * n_tasks}) AS _salt"
        )
        df = last_row(
            salted_df.repartition(n_tasks, *salted_keys), salted_keys, order_by
        ).drop("_salt")
    return last_row(df.repartition(n_tasks, *keys), keys, order_by)


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a bucket column from sampled equal-size ranges, for orderings with no natural bucket.

    Every read of the result resamples the ranges, so materialize it before reading it twice.
    """
    partitioned_df = checkpoint(df).repartitionByRange(*keys, *order_by)
    return partitioned_df.selectExpr("*", f"spark_partition_id() AS {output_col}")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    columns: Sequence[str],
    keep: str = "true",
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row, or null if none.

    ``keep`` is a SQL predicate that filters the result. It is applied as early as possible, so a
    selective predicate leaves the second of the two shuffles nearly empty.
    """
    return _with_adjacent_row(df, keys, order_by, bucket, columns, "previous", keep)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, or null if none."""
    descending_order = [f"{column} DESC" for column in order_by]
    return _with_adjacent_row(
        df, keys, descending_order, bucket, columns, "next", "true"
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    columns: Sequence[str],
    output_col: str,
    keep: str,
) -> DataFrame:
    """Apply ``lag`` within each bucket, then across the first and last rows of all buckets."""
    struct_expr = f"struct({', '.join(columns)})"
    bucket_window = over_clause([*keys, "_bucket"], order_by)
    boundary_window = over_clause([*keys, "IF(_edge, NULL, _bucket)"], order_by)
    return (
        df.selectExpr("*", f"{bucket} AS _bucket")
        .selectExpr(
            "*",
            f"lag({struct_expr}) {bucket_window} AS {output_col}",
            f"lag(_bucket) {bucket_window} IS NULL OR lead(_bucket) {bucket_window} IS NULL AS _edge",
        )
        .where(f"_edge OR ({keep})")
        .selectExpr(
            f"* EXCEPT (_bucket, _edge, {output_col})",
            f"coalesce({output_col}, lag({struct_expr}) {boundary_window}) AS {output_col}",
        )
        .where(keep)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    **totals: str,
) -> DataFrame:
    """Add one running sum of non-null values per keyword, up to and including the current row.

    The input is read twice, once for the bucket totals, so it should be materialized or cheap to
    recompute.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = df.selectExpr("*", f"{bucket} AS _bucket")
    preceding_window = over_clause(keys, ["_bucket"], _PRECEDING_FRAME)
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*named(**{name: f"sum({expr})" for name, expr in totals.items()}))
        .selectExpr(
            *bucket_keys,
            *(f"sum({name}) {preceding_window} AS _before_{name}" for name in totals),
        )
        .dropna()
    )
    running_window = over_clause(bucket_keys, order_by, RUNNING_FRAME)
    return bucketed_df.join(
        offsets_df.hint("shuffle_hash"), bucket_keys, "left"
    ).selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"coalesce(_before_{name}, 0) + sum({expr}) {running_window} AS {name}"
            for name, expr in totals.items()
        ),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], position: str, output_col: str
) -> DataFrame:
    """Rank each key's rows from 1 by ``position``, an integer that is unique within the key.

    Input rows are not sorted. Occupied positions are packed into 64-bit bitmap words, and a row's
    rank is the cumulative row count through its word minus the set bits above its own.
    The input is read twice, so it should be materialized or cheap to recompute.
    """
    word_keys = [*keys, "_word"]
    bit_index = f"int({position} & 63)"
    indexed_df = df.selectExpr("*", f"shiftright({position}, 6) AS _word")
    bitmap_aggs = named(_bits=f"bit_or(shiftleft(1L, {bit_index}))", _n="count(*)")
    bitmap_df = write_scratch_table(
        indexed_df.groupBy(*word_keys).agg(*bitmap_aggs), "ranks"
    )
    cumulative_df = with_running_total(
        bitmap_df, keys, ["_word"], "shiftright(_word, 12)", _up_to="_n"
    )
    lookup_df = broadcast_if_small(
        cumulative_df.drop("_n"), estimate_size_bytes(bitmap_df), "shuffle_hash"
    )
    return indexed_df.join(lookup_df, word_keys).selectExpr(
        *(f"`{column}`" for column in df.columns),
        f"_up_to + 1 - bit_count(shiftrightunsigned(_bits, {bit_index})) AS {output_col}",
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: str
) -> DataFrame:
    """Compute the exact ``median`` of non-null values per key, omitting keys that have none.

    Uses ranks because Spark's built-in ``median`` holds all of a key's values in one task's memory.
    The input is read several times, so it should be materialized or cheap to recompute.
    """
    value_counts_df = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named(_n="count(*)"))
    )
    key_counts_df = value_counts_df.groupBy(*keys).agg(*named(_size="sum(_n)"))
    return (
        with_running_total(value_counts_df, keys, [value_col], bucket, _up_to="_n")
        .join(prepare_for_skew_join(key_counts_df), list(keys))
        .where("2 * _up_to >= _size AND 2 * (_up_to - _n) <= _size")
        .groupBy(*keys)
        .agg(*named(median=f"avg({value_col})"))
    )
