"""Streaming queries for market data: current prices, daily demand and price spike alerts.

Each takes a ``BinarySource`` or ``ChunkSource`` backed by a streaming DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import trading_day
from gridsheaf.loading.tables import Table
from gridsheaf.market.prices import REGION_INTERVAL, SPIKE_PRICE, daily_demand
from gridsheaf.plans.projections import named
from gridsheaf.reports.model import (
    PRICE,
    REGION_SUMMARY,
    ReportModel,
    get_latest_revisions,
    read_revisions,
)
from gridsheaf.sources.base import ReportSource
from gridsheaf.streaming.live import LiveTable, read_or_empty, start

_DAY_INTERVAL = ("trading_day", *REGION_INTERVAL)
_ALERT_SCHEMA = (
    "regionid string, settlementdate timestamp, rrp double, demand_mw double"
)
_PRICE_SCHEMA = "regionid string, settlementdate timestamp, rrp double, lastchanged timestamp, path string"
_DAILY_DEMAND_SCHEMA = (
    "regionid string, trading_day date, n_intervals bigint, demand_mwh double, peak_mw double, "
    "peak_interval timestamp"
)


def maintain_prices(
    source: ReportSource, target: str, every: str | None = None
) -> LiveTable:
    """Upsert the latest price and its source ``path`` for each region and interval."""
    prices_df = _read_revisions_with_trading_day(source, PRICE, "rrp")
    spark = prices_df.sparkSession
    table = Table(spark, f"{target}/prices", partition_by="trading_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, partial(_upsert_revisions, PRICE), batch_id)

    query = start(prices_df.writeStream.foreachBatch(process_batch), target, every)
    return LiveTable(query, lambda: read_or_empty(spark, table, _PRICE_SCHEMA))


def maintain_daily_demand(
    source: ReportSource, target: str, every: str | None = None
) -> LiveTable:
    """Maintain each region's daily total and peak demand, with revised values replacing old ones.

    A peak cannot be retracted incrementally, so the latest interval values are also stored and
    used to recompute the days affected by each batch.
    """
    demand_df = _read_revisions_with_trading_day(source, REGION_SUMMARY, "totaldemand")
    spark = demand_df.sparkSession
    intervals_table = Table(spark, f"{target}/intervals", partition_by="trading_day")
    daily_table = Table(spark, f"{target}/daily_demand", partition_by="trading_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_intervals_df = intervals_table.merge(
            batch_df, partial(_upsert_revisions, REGION_SUMMARY), batch_id
        )
        daily_table.replace_partitions(daily_demand(affected_intervals_df), batch_id)

    query = start(demand_df.writeStream.foreachBatch(process_batch), target, every)
    return LiveTable(
        query,
        lambda: read_or_empty(spark, daily_table, _DAILY_DEMAND_SCHEMA).where(
            "n_intervals > 0"
        ),
    )


def emit_spike_alerts(
    source: ReportSource,
    target: str,
    every: str | None = None,
    threshold: float = SPIKE_PRICE,
) -> LiveTable:
    """Append an alert for each distinct pair of spike price and demand in a region and interval.

    Both sides of the join are buffered in a table partitioned by trading day, so executors hold no
    state. Each batch reads only the affected partitions. Revised values trigger a new alert, but
    duplicates do not. Alerts are never retracted.
    """

    def read_measure(model: ReportModel, measure: str, condition: str) -> DataFrame:
        df = _read_revisions_with_trading_day(source, model, measure).where(
            f"{measure} {condition}"
        )
        return df.selectExpr(
            *_DAY_INTERVAL, f"'{measure}' AS measure", f"{measure} AS value"
        )

    spikes_df = read_measure(PRICE, "rrp", f">= {threshold}")
    readings_df = spikes_df.union(
        read_measure(REGION_SUMMARY, "totaldemand", "IS NOT NULL")
    )
    spark = readings_df.sparkSession
    readings_table = Table(spark, f"{target}/readings", partition_by="trading_day")
    alerts_table = Table(spark, f"{target}/alerts", partition_by="batch_no")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.distinct().selectExpr("*", f"{batch_id:d}L AS batch_no")
        alerts_df = _join_spikes_with_demand(
            readings_table.merge(incoming_df, _deduplicate_readings, batch_id)
        )
        # An alert belongs to the batch that delivered its second reading, even after a replay.
        alerts_table.replace_partitions(
            alerts_df.where(f"batch_no = {batch_id:d}"), batch_id
        )

    query = start(readings_df.writeStream.foreachBatch(process_batch), target, every)
    return LiveTable(query, lambda: read_or_empty(spark, alerts_table, _ALERT_SCHEMA))


def _deduplicate_readings(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    if stored is None:
        return incoming
    grouped_readings = stored.unionByName(incoming).groupBy(
        *_DAY_INTERVAL, "measure", "value"
    )
    return grouped_readings.agg(*named(batch_no="min(batch_no)"))


def _join_spikes_with_demand(readings_df: DataFrame) -> DataFrame:
    spikes_df, demand_df = (
        readings_df.where(f"measure = '{measure}'").selectExpr(
            *REGION_INTERVAL, f"value AS {alias}", f"batch_no AS {alias}_batch"
        )
        for measure, alias in (("rrp", "rrp"), ("totaldemand", "demand_mw"))
    )
    return spikes_df.join(demand_df, list(REGION_INTERVAL)).selectExpr(
        *REGION_INTERVAL,
        "rrp",
        "demand_mw",
        "greatest(rrp_batch, demand_mw_batch) AS batch_no",
    )


def _read_revisions_with_trading_day(
    source: ReportSource, model: ReportModel, measure: str
) -> DataFrame:
    return read_revisions(source, model, measure).selectExpr(
        "*", f"{trading_day()} AS trading_day"
    )


def _upsert_revisions(
    model: ReportModel, stored: DataFrame | None, incoming: DataFrame
) -> DataFrame:
    """Return the latest revision per key across the stored and incoming rows.

    Stored rows retain their revision order, so late or replayed batches cannot replace newer data.
    """
    return get_latest_revisions(
        incoming if stored is None else stored.unionByName(incoming), model
    )
