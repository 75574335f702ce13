"""Stream all files in a directory, including those whose names Spark's file source ignores.

One job lists the directory and appends new paths to a *ledger*, a small Parquet file manifest.
Streams read the ledger instead of the directory, and their tasks open the files by path.
"""

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridsheaf import globs
from gridsheaf.filesystem import Folder
from gridsheaf.plans.partitioning import BYTES_PER_BATCH, n_cores
from gridsheaf.plans.projections import measure
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.binary import BinarySource
from gridsheaf.sources.byte_ranges import UnreadableFileError
from gridsheaf.sources.listing import list_files_as_df, open_store

_LEDGER_SCHEMA = "path string, size bigint"
_TASKS_PER_CORE = 2
# Overhead added to each file's size, so that batches of tiny or empty files are also bounded.
_FILE_OPEN_COST_BYTES = 16 << 10


def announce_files(
    spark: SparkSession,
    source_dir: str,
    ledger_path: str,
    pattern: str = "**",
    batch_bytes: int = BYTES_PER_BATCH,
) -> int:
    """Append new matching files under ``source_dir`` to the ledger and return the number added.

    Hidden and temporary names are not skipped, so files must arrive atomically. The call is
    idempotent: retrying after an interruption never records a file twice. The ledger supports
    one writer at a time and must be outside ``source_dir``.

    Args:
        batch_bytes: approximate total size of the files in one micro-batch.
    """
    ledger_folder = Folder(spark, ledger_path)
    if ledger_folder.child("").startswith(Folder(spark, source_dir).child("")):
        raise ValueError(
            f"the ledger {ledger_folder.path} must lie outside the folder that it lists"
        )
    new_files_df = list_files_as_df(spark, pattern, source_dir)
    if ledger_exists := ledger_folder.exists():
        ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(
            globs.escape(ledger_folder.path)
        )
        new_files_df = checkpoint(new_files_df.join(ledger_df, "path", "left_anti"))
    n_files, n_bytes = measure(
        new_files_df, n_files="count(*)", n_bytes="coalesce(sum(size), 0)"
    )
    if n_files or not ledger_exists:
        cost_bytes = n_bytes + n_files * _FILE_OPEN_COST_BYTES
        n_batches = max(1, min(n_files, math.ceil(cost_bytes / batch_bytes)))
        # Large files tend to have adjacent names, so sort by path hash to balance the batches.
        hash_sorted_df = new_files_df.coalesce(n_batches).sortWithinPartitions(
            F.xxhash64("path")
        )
        writer = hash_sorted_df.write.option(
            "maxRecordsPerFile", math.ceil(n_files / n_batches)
        )
        writer.parquet(ledger_folder.path, mode="append")
    return n_files


def watch_announced(
    spark: SparkSession, source_dir: str, ledger_path: str
) -> BinarySource:
    """Return a streaming source of existing and future files recorded by :func:`announce_files`."""
    root = Folder(spark, source_dir)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root.path}")
    if (store := open_store(spark, root)) is None:
        raise UnreadableFileError(f"cannot read {root.path}: Arrow cannot reach it")
    reader = spark.readStream.schema(_LEDGER_SCHEMA).option("maxFilesPerTrigger", 1)
    files_df = reader.parquet(globs.escape(ledger_path)).selectExpr(
        "path", "size AS content"
    )
    repartitioned_df = files_df.repartition(_TASKS_PER_CORE * n_cores(spark), "path")
    return BinarySource(repartitioned_df, opener=store.open)
