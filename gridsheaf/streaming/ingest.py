"""Streaming ingestion of landed files, with file completeness and arrival burst tracking."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.market_time import time_bucket, utc_date
from gridsheaf.functions.records import declared_count, fields, record_kind
from gridsheaf.loading.tables import Table
from gridsheaf.operators.ordered import last_row
from gridsheaf.operators.series import merge_runs_within_days, merge_runs_across_days
from gridsheaf.plans.projections import named
from gridsheaf.quality.deliveries import FEED
from gridsheaf.quality.files import COMPLETENESS_STATUS_EXPR
from gridsheaf.sources.announced import announce_files, watch_announced
from gridsheaf.sources.binary import BinarySource
from gridsheaf.sources.rows import ROW_METADATA_EXPRS
from gridsheaf.streaming.live import (
    LiveTable,
    append_to_files,
    read_or_empty,
    start,
    state_off_heap,
)

BURST_GAP_SECONDS = 15 * 60
BATCHES_PER_COMPACTION = 100

_STATUS_SCHEMA = "path string, n_lines bigint, declared_lines bigint, status string"
_DAILY_BURST_SCHEMA = "feed string, first_time timestamp, last_time timestamp, n_arrivals bigint, at_edge boolean"


def ingest_archives(
    archives: DataFrame | BinarySource, target: str, every: str | None = None
) -> LiveTable:
    """Append data rows from ``watch_files`` or a streaming DataFrame of archives to one table.

    Each row includes its section's column names, so new reports and versions need no restart.
    """
    source = archives if isinstance(archives, BinarySource) else BinarySource(archives)
    return append_to_files(source.rows(*ROW_METADATA_EXPRS), target, "rows", every)


def ingest_new_files(
    spark: SparkSession, folder: str, target: str, pattern: str = "**"
) -> DataFrame:
    """Ingest files that have landed since the last call for ``target`` and return the full table.

    Plain and zipped files of any name and size are each ingested once. A backlog is processed in
    bounded micro-batches, and an interrupted run resumes after the last completed batch.
    """
    ledger_path = f"{target}/ledger"
    announce_files(spark, folder, ledger_path, pattern)
    return ingest_archives(watch_announced(spark, folder, ledger_path), target).finish()


def track_completion(
    lines_df: DataFrame, target: str, every: str | None = None
) -> LiveTable:
    """Track each file's ``status`` as its lines arrive, in any order and across micro-batches.

    State is stored off-heap and keyed by path. It holds the file's line count, the line number of
    its first record and its first C records. Each batch writes statuses only for the files it
    contains, and the latest status takes precedence. Periodic compaction removes superseded rows.
    """
    spark = lines_df.sparkSession
    table = Table(spark, f"{target}/file_status", partition_by="batch_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_no_expr = f"{batch_id:d}L AS batch_no"
        batch_df = batch_df.selectExpr("*", batch_no_expr)
        if batch_id % BATCHES_PER_COMPACTION or not table.exists():
            table.replace_partitions(batch_df, batch_id)
        else:
            latest_df = _get_latest_statuses(table.read().unionByName(batch_df))
            table.replace(latest_df.selectExpr("*", batch_no_expr), batch_id)

    def read_statuses() -> DataFrame:
        return _get_latest_statuses(
            read_or_empty(spark, table, f"{_STATUS_SCHEMA}, batch_no bigint")
        )

    agg_exprs = named(
        n_lines="sum(n_lines)",
        first_record="min(first_record)",
        comments="collect_set(comment)",
    )
    statuses_df = (
        _summarize_line_batches(lines_df)
        .groupBy("path")
        .agg(*agg_exprs)
        .selectExpr("* EXCEPT (comments)", "sort_array(comments) AS comments")
        .selectExpr(
            "*",
            "coalesce(get(comments, 0).line_no = first_record, false) AS has_header",
        )
        .selectExpr("*", "get(comments, IF(has_header, 1, 0)) AS footer")
        .selectExpr(
            "*", "footer IS NOT NULL AS has_footer", "footer.declared AS declared_lines"
        )
        .selectExpr(
            "path", "n_lines", "declared_lines", f"{COMPLETENESS_STATUS_EXPR} AS status"
        )
    )
    with state_off_heap(spark):
        query = start(
            statuses_df.writeStream.outputMode("update").foreachBatch(process_batch),
            target,
            every,
        )
    return LiveTable(query, read_statuses)


def _get_latest_statuses(statuses_df: DataFrame) -> DataFrame:
    return last_row(statuses_df, ["path"], ["batch_no"]).drop("batch_no")


def _summarize_line_batches(lines_df: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch of lines to each file's totals and first two C records.

    This keeps the streaming state small, even for a file that contains only C records.
    """

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            totals = table.group_by("path").aggregate(
                [("n_lines", "sum"), ("first_record", "min")]
            )
            comments = table.select(["path", "comment"]).drop_null()
            comments = comments.sort_by(
                [("path", "ascending"), ("comment", "ascending")]
            )
            paths = comments["path"].to_pylist()
            first_two_indices = [
                i for i, path in enumerate(paths) if i < 2 or path != paths[i - 2]
            ]
            summaries = [
                totals.rename_columns(["path", "n_lines", "first_record"]),
                comments.take(pa.array(first_two_indices, pa.int64())),
            ]
            yield from pa.concat_tables(
                summaries, promote_options="default"
            ).to_batches()

    declared_count_expr = declared_count(fields("line"))
    line_stats_df = lines_df.selectExpr(
        "*", f"{record_kind('line')} AS kind"
    ).selectExpr(
        "path",
        "1L AS n_lines",
        "IF(kind IS NULL, NULL, line_no) AS first_record",
        f"IF(kind = 'C', struct(line_no, {declared_count_expr} AS declared), NULL) AS comment",
    )
    return line_stats_df.mapInArrow(
        summarize_batches, line_stats_df.schema.toNullable()
    )


def track_bursts(
    arrivals: DataFrame,
    target: str,
    every: str | None = None,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> LiveTable:
    """Sessionize file arrivals into bursts per feed folder, splitting on gaps over ``gap_seconds``.

    Each batch recomputes bursts for the affected days, so a late arrival can merge two bursts.
    Bursts that span midnight are merged on read.
    """
    spark = arrivals.sparkSession
    arrivals_table = Table(spark, f"{target}/arrivals", partition_by="arrival_day")
    bursts_table = Table(spark, f"{target}/daily_bursts", partition_by="arrival_day")
    same_burst_condition = f"step <= {gap_seconds:d}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Arrivals in the same gap-sized time bucket always share a burst, so pre-aggregate
        # by bucket to avoid sorting a large number of individual arrivals.
        buckets_df = (
            arrivals_table.merge(batch_df, _deduplicate_arrivals, batch_id)
            .groupBy(
                "arrival_day",
                *named(feed=FEED, stretch=time_bucket("arrived_at", gap_seconds)),
            )
            .agg(
                *named(
                    first_time="min(arrived_at)",
                    last_time="max(arrived_at)",
                    n_arrivals="count(*)",
                )
            )
        )
        bursts_df = merge_runs_within_days(
            buckets_df, ["feed"], same_burst_condition, n_arrivals="sum"
        )
        bursts_table.replace_partitions(
            bursts_df.selectExpr("*", f"{utc_date('first_time')} AS arrival_day"),
            batch_id,
        )

    def read_bursts() -> DataFrame:
        bursts_df = read_or_empty(spark, bursts_table, _DAILY_BURST_SCHEMA)
        return merge_runs_across_days(
            bursts_df, ["feed"], same_burst_condition, n_arrivals="sum"
        ).toDF("feed", "first_arrival", "last_arrival", "n_arrivals")

    timestamped_df = arrivals.where("arrived_at IS NOT NULL").selectExpr(
        "arrival_id", "path", "arrived_at", f"{utc_date('arrived_at')} AS arrival_day"
    )
    return LiveTable(
        start(timestamped_df.writeStream.foreachBatch(process_batch), target, every),
        read_bursts,
    )


def _deduplicate_arrivals(stored: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Deduplicate arrival events. Duplicates are exact copies, so they share a day partition."""
    return (arrivals if stored is None else stored.unionByName(arrivals)).distinct()
