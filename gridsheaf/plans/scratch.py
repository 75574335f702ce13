"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

None of them is kept on an executor alone, so jobs survive the loss of executors.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridsheaf import globs
from gridsheaf.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads started by a job inherit it.
_SCOPE_PROPERTY = "gridsheaf.scratchScope"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# The setting is session-wide, so threads must hold this lock while overriding it.
_OPEN_FILES_LOCK = threading.Lock()

# Spark reads Parquet in batches of thousands of rows, up to a whole row group. For rows that can
# be megabytes in size, small row groups bound memory use and let many tasks split a file.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gridsheaf-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that lasts until the current scope or application ends."""
    return _create_temp_dir(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator["Scope"]:
    """Delete the scratch directories and tables created inside the block when it exits.

    DataFrames built inside the block must not be used afterwards, except those returned by
    :meth:`Scope.keep`. Scopes may be nested.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = _create_temp_dir(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
    try:
        yield Scope(outer_scope_dir or get_checkpoint_dir(spark))
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        scope_dir.remove()


class Scope:
    """Handle for persisting results beyond the end of a :func:`scratch_scope`."""

    def __init__(self, parent_dir: str):
        self._outside = parent_dir

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Write a DataFrame to a scratch table that outlives this scope."""
        return _store(df, TemporaryFolder(df.sparkSession, self._outside, label).path)


def checkpoint(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage.

    ``free_shuffles`` deletes the upstream shuffle files immediately. Otherwise they stay on disk
    until the next garbage collection, which may be several loop iterations away.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if free_shuffles:
        df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def write_scratch_table(
    df: DataFrame, label: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so later scans get pruning and data skipping."""
    return _store(
        df, create_scratch_dir(df.sparkSession, label), *partition_by, **options
    )


def write_partitioned_scratch_table(
    df: DataFrame, label: str, partition_col: str, n_files: int, **options: str
) -> DataFrame:
    """Run :func:`write_scratch_table` with concurrent writers for up to ``n_files`` partitions.

    This avoids the default sort of all the text a task has read, about ten times its split size.
    """
    conf = df.sparkSession.conf
    with _OPEN_FILES_LOCK:
        previous_limit = conf.get(_OPEN_FILES_SETTING, None)
        # Spark falls back to sorting as soon as the limit is reached, so set it one higher.
        conf.set(_OPEN_FILES_SETTING, n_files + 1)
        try:
            return write_scratch_table(df, label, partition_col, **options)
        finally:
            if previous_limit is None:
                conf.unset(_OPEN_FILES_SETTING)
            else:
                conf.set(_OPEN_FILES_SETTING, previous_limit)


def _create_temp_dir(spark: SparkSession, label: str) -> TemporaryFolder:
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or get_checkpoint_dir(spark)
    return TemporaryFolder(spark, parent_dir, label)


def _store(df: DataFrame, folder: str, *partition_by: str, **options: str) -> DataFrame:
    path = f"{folder}/table"
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(globs.escape(path))
