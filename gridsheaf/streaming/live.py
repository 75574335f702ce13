"""Helpers for running a streaming query and reading its output table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridsheaf import globs
from gridsheaf.loading.tables import Table
from gridsheaf.plans.projections import create_local_df

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class LiveTable:
    """A streaming ``query`` and a ``read`` function returning its table as of the last batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for a query started without a trigger interval to terminate and return its table."""
        self.query.awaitTermination()
        return self.read()


def start(writer: DataStreamWriter, target: str, every: str | None) -> StreamingQuery:
    """Start a checkpointed query with the trigger interval ``every``, such as "1 minute".

    If ``every`` is None, process all available data and stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is set."""
    is_unset = spark.conf.get(_STATE_PROVIDER, None) is None
    if is_unset:
        spark.conf.set(_STATE_PROVIDER, _ROCKS_DB)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_PROVIDER)


def append_to_files(
    df: DataFrame, target: str, table_name: str, every: str | None
) -> LiveTable:
    """Append a stream to Parquet files. The sink's metadata log provides exactly-once semantics."""
    path = f"{target}/{table_name}"
    query = start(df.writeStream.format("parquet").option("path", path), target, every)
    reader = df.sparkSession.read.schema(df.schema)
    return LiveTable(query, lambda: reader.parquet(globs.escape(path)))


def read_or_empty(spark: SparkSession, table: Table, schema: str) -> DataFrame:
    """Read the ``schema`` columns, or return an empty DataFrame if the table does not exist yet."""
    empty_df = create_local_df(spark, [], schema)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df
