"""Predefined streaming queries. Each takes a Spark session and a landing folder.

A query processes the data that has landed since its last run for ``target``, then stops and returns
its output table. Without a target, it reprocesses all data into a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.plans.scratch import create_scratch_dir
from gridsheaf.sources.base import REPORT_KEY
from gridsheaf.sources.binary import BinarySource
from gridsheaf.sources.chunks import ChunkSource
from gridsheaf.sources.landing import Landing
from gridsheaf.streaming import ingest, trading


def stream_zip_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the data rows of each incoming archive into one table, exactly once."""
    archives_df = Landing(spark, folder).stream("report_zips")
    live_table = ingest.ingest_archives(
        archives_df, target or create_scratch_dir(spark, "ingest")
    )
    return live_table.finish().selectExpr(
        "path", "line_no", "publish_datetime", *REPORT_KEY, "datarow"
    )


def stream_price_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert current prices as trading files and late revisions arrive."""
    source = BinarySource(Landing(spark, folder).stream("report_zips"))
    live_table = trading.maintain_prices(
        source, target or create_scratch_dir(spark, "prices")
    )
    return live_table.finish().withColumnRenamed("path", "source_path")


def stream_daily_demand(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update daily regional demand totals and peaks as scanned chunks arrive."""
    source = ChunkSource(Landing(spark, folder).stream("report_chunks"))
    return trading.maintain_daily_demand(
        source, target or create_scratch_dir(spark, "demand")
    ).finish()


def stream_spike_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each price spike, with its interval's demand, as chunks arrive."""
    source = ChunkSource(Landing(spark, folder).stream("report_chunks"))
    return trading.emit_spike_alerts(
        source, target or create_scratch_dir(spark, "alerts")
    ).finish()


def stream_file_completion(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track file completeness as lines arrive, possibly out of order."""
    lines_df = Landing(spark, folder).stream("report_lines")
    return ingest.track_completion(
        lines_df, target or create_scratch_dir(spark, "completion")
    ).finish()


def stream_feed_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Sessionize file arrivals into bursts per feed folder to expose delivery gaps."""
    arrivals_df = Landing(spark, folder).stream("file_arrivals")
    return ingest.track_bursts(
        arrivals_df, target or create_scratch_dir(spark, "bursts")
    ).finish()
