"""DataFrame helpers shared by the document operators."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsheaf import globs
from gridsheaf.plans.joins import hint_join_by_size
from gridsheaf.plans.partitioning import n_cores
from gridsheaf.plans.projections import has_rows
from gridsheaf.plans.scratch import checkpoint

# Maps a task's batches of one column to result batches, preserving row count and order.
Kernel = Callable[[Iterable[pa.Array]], Iterator[pa.RecordBatch]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{globs.escape(str(folder).rstrip('/'))}/{name}.parquet")


def repartition_if_skewed(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repartition a table scan across all cores if it would leave at least half of them idle.

    The split count is unreliable because a whole Parquet row group goes to one task. When there are
    fewer files than cores, count the non-empty partitions instead, which reads no columns.
    """
    cores = n_cores(df.sparkSession)
    if len(df.inputFiles()) >= cores:
        return df
    n_nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if 2 * n_nonempty_partitions > cores else df.repartition(cores, id_column)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text_column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_column), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column, **names: str) -> DataFrame:
    """Add or replace columns from an expensive struct; ``names`` maps fields to column names.

    The struct passes through a generator so that later filters and projections never recompute it.
    """
    temp_column = temp_column_name()
    with_struct = df.withColumn(temp_column, F.explode(F.array(struct)))
    fields = {name: with_struct[temp_column][field] for field, name in names.items()}
    return with_struct.withColumns(fields).drop(temp_column)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 6 MB unless the session already configures a size.

    A task holds several off-heap copies of each batch, so Spark's 64 MB default uses hundreds of
    megabytes. The setting must remain in place because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6m")


def with_kernel_columns(
    df: DataFrame, source: Column, kernel: Kernel, schema: str, **aliases: str
) -> DataFrame:
    """Add or replace a kernel's output columns. Only its input, ``source``, is sent to Python."""

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result_batch in kernel(batches):
            yield result_batch.to_struct_array()
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    names = {name: aliases.get(name, name) for name in return_type.names}
    return with_struct_fields(df, F.arrow_udf(run_kernel, return_type)(source), **names)


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Keep the row whose text sorts last for each id. All rows with a null id are preserved.

    Only the ids are shuffled, followed by the full rows for duplicate ids.
    """
    temp_column = temp_column_name()
    id_counts = docs.groupBy(F.col(id_column).alias(temp_column)).count()
    duplicate_ids = checkpoint(
        id_counts.where(f"count > 1 AND {temp_column} IS NOT NULL").select(temp_column)
    )
    if not has_rows(duplicate_ids):
        return docs
    duplicate_ids = hint_join_by_size(duplicate_ids)
    join_cond = F.col(id_column) == F.col(temp_column)
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(text_column, F.to_json(row)))
    deduped = (
        docs.join(duplicate_ids, join_cond, "left_semi")
        .groupBy(id_column)
        .agg(max_row.alias(temp_column))
    )
    return docs.join(duplicate_ids, join_cond, "left_anti").union(
        deduped.select(f"{temp_column}.*")
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project the documents to ``id`` and ``text``, deduplicated by id."""
    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF("id", "text")
    return deduplicate_by_id(texts, "id", "text")


def exclude_ids(docs: DataFrame, id_column: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join against ``excluded_ids``, a one-column DataFrame that should be cheap to read."""
    join_key = temp_column_name()
    return docs.join(
        hint_join_by_size(excluded_ids.toDF(join_key)),
        F.col(id_column) == F.col(join_key),
        "left_anti",
    )
