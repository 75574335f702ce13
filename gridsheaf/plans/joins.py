"""Size-based join strategy selection. All broadcast hints in the library are set here."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from gridsheaf.plans.partitioning import (
    n_shuffle_partitions,
    estimate_task_count,
    task_bytes,
)
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.gridsheaf.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

# Memory overhead per value: a slot, a length and padding.
_SLOT_BYTES = 16


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    """Return whether a DataFrame of the given size is within the broadcast limit."""
    return n_bytes <= _get_broadcast_limit(df)


def broadcast_if_small(
    df: DataFrame, n_bytes: int, fallback_hint: str = "merge"
) -> DataFrame:
    """Hint a broadcast join if ``n_bytes`` is within the limit, otherwise a shuffle join."""
    return df.hint("broadcast" if fits_broadcast(df, n_bytes) else fallback_hint)


def hint_hash_join(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Hint ``df`` as the build side of a hash join, so the other side is streamed without a sort.

    A hash table cannot spill, so a build side too large for the session's shuffle partition count
    is repartitioned into more partitions.
    """
    spark = df.sparkSession
    if not fits_broadcast(df, n_bytes) and n_bytes > n_shuffle_partitions(
        spark
    ) * task_bytes(spark):
        df = df.repartition(estimate_task_count(spark, n_bytes), *keys)
    return broadcast_if_small(df, n_bytes, "shuffle_hash")


def row_size_expr(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of each row in bytes."""
    size_exprs = [
        _column_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    variable_size_exprs = [f"coalesce({expr}, 0)" for expr in size_exprs if expr]
    return (
        f"({' + '.join([f'{_SLOT_BYTES * len(size_exprs)}L', *variable_size_exprs])})"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. This scans it, so it should be cheap to read."""
    return measure(df, n_bytes=f"coalesce(sum({row_size_expr(df)}), 0)").n_bytes


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a typically small lookup DataFrame and add a join hint based on its size."""
    return hint_join_by_size(checkpoint(df))


def hint_join_by_size(df: DataFrame) -> DataFrame:
    """Add a join hint based on the estimated size of ``df``, which should be cheap to read."""
    return broadcast_if_small(df, estimate_size_bytes(df))


def join_with_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join a large DataFrame to a materialized lookup that matches only some of its rows.

    Unmatched rows are filtered out in the scan stage, whether or not the lookup can be broadcast.
    """
    n_bytes = estimate_size_bytes(lookup_df)
    if not fits_broadcast(lookup_df, n_bytes):
        df = prefilter_by_bitmap(df, lookup_df, key)
    return df.join(broadcast_if_small(lookup_df, n_bytes), key)


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a lookup with one row per key before joining it to a DataFrame with a hot key.

    Spark splits a skewed join only if both sides are shuffled for it. A side that was just grouped
    by the join key is not reshuffled, so all rows of the hot key would end up in a single task.
    """
    return lookup_df.hint("rebalance")


def prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop, without a shuffle, most rows whose key is not in a lookup too large to broadcast.

    Lookup keys are hashed into a bitmap sized from the broadcast limit. As with a Bloom filter,
    there are no false negatives, and the subsequent exact join removes the few false positives.
    """
    n_words = max(1, _get_broadcast_limit(df) // (4 * _SLOT_BYTES))
    word_expr = f"pmod(shiftright(xxhash64({key}), 6), {n_words}) AS _word"
    bit_expr = f"shiftleft(1L, int(xxhash64({key}) & 63)) AS _bit"
    bitmap_df = (
        lookup_df.selectExpr(word_expr, bit_expr)
        .groupBy("_word")
        .agg(*named(_bits="bit_or(_bit)"))
    )
    return (
        df.selectExpr("*", word_expr, bit_expr)
        .join(bitmap_df.hint("broadcast"), "_word")
        .where("(_bits & _bit) != 0")
        .drop("_word", "_bit", "_bits")
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _column_size_expr(column: str, data_type: DataType) -> str | None:
    nested_types = (ArrayType, MapType, StructType)
    if isinstance(data_type, StringType):
        return f"octet_length({column})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"{_SLOT_BYTES} * array_size({column}) + octet_length(concat_ws('', {column}))"
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, nested_types
    ):
        return f"{_SLOT_BYTES} * array_size({column})"
    return (
        f"2 * octet_length(to_json({column}))"
        if isinstance(data_type, nested_types)
        else None
    )
