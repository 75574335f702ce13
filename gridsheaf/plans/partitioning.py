"""Partition sizing for scans and shuffles.

Spark sizes tasks by bytes on disk. Report text compresses about tenfold and is expensive to parse,
so small inputs get too few tasks, often of uneven size.
"""

import uuid
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.filesystem import Folder

BYTES_PER_BATCH = 4 << 30
TASK_BYTES_SETTING = "spark.gridsheaf.taskBytes"
DEFAULT_TASK_BYTES = 64 << 20
TYPICAL_COMPRESSION_RATIO = 16

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_TASK_GROWTH_FACTOR = 8


def n_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs in parallel."""
    return spark.sparkContext.defaultParallelism


def task_bytes(spark: SparkSession) -> int:
    """Return the target number of bytes for one task to sort."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the tasks needed to sort ``n_bytes`` of in-memory rows, rounded up to full waves.

    Up to the bypass merge threshold, Spark streams rows straight to shuffle partitions. Above it,
    each map task first buffers its whole split. Tasks are therefore allowed to grow to several
    times their target size before the count exceeds that threshold.
    """
    cores = n_cores(spark)
    target_bytes = task_bytes(spark)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_tasks = cores * max(1, -(-n_bytes // (cores * target_bytes)))
    return max(
        min(target_tasks, bypass_threshold),
        -(-n_bytes // (_MAX_TASK_GROWTH_FACTOR * target_bytes)),
        1,
    )


def n_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def with_sized_shuffles(df: DataFrame, n_bytes: int) -> DataFrame:
    """Return the same lazy DataFrame with enough shuffle partitions for ``n_bytes`` in memory.

    Intended for plans that cannot be repartitioned internally, such as user-supplied SQL. Spark
    reads their partition count from the session, so a large DataFrame is moved to a new session
    with a copy of the caller's configuration. The caller's configuration is left unchanged.
    """
    spark = df.sparkSession
    if n_bytes <= task_bytes(spark) * min(n_shuffle_partitions(spark), n_cores(spark)):
        return df
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    new_session.conf.set(
        _PARTITIONS_SETTING,
        max(n_shuffle_partitions(spark), estimate_task_count(spark, n_bytes)),
    )
    # Report text compresses so well that AQE would coalesce the partitions back into a few tasks.
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    view_name = f"gridsheaf_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def file_sizes(df: DataFrame) -> Iterator[int]:
    """Return the sizes of a DataFrame's input files without opening them."""
    get_folder = cache(partial(Folder, df.sparkSession))
    split_paths = (unquote(path).rpartition("/") for path in df.inputFiles())
    return (get_folder(parent).size_of(name) or 0 for parent, _, name in split_paths)


def input_size_exceeds(df: DataFrame, n_bytes: int) -> bool:
    """Return whether the total size of a DataFrame's input files exceeds ``n_bytes``."""
    return any(total > n_bytes for total in accumulate(file_sizes(df)))


def keeps_cores_busy(scan_df: DataFrame) -> bool:
    """Return whether a scan has more than two partitions per core."""
    return scan_df.rdd.getNumPartitions() > 2 * n_cores(scan_df.sparkSession)


def with_bounded_batches(options: Mapping[str, str]) -> dict[str, str]:
    """Return file stream options with a per-trigger limit, so a backlog is read in batches."""
    has_trigger_limit = any(name.lower().endswith("pertrigger") for name in options)
    return {
        **({} if has_trigger_limit else {"maxBytesPerTrigger": str(BYTES_PER_BATCH)}),
        **options,
    }
