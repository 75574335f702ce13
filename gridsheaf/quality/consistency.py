"""Internal consistency checks on typed market data: restatements, gaps and reconciliation."""

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import (
    DAY_SECONDS,
    INTERVAL_SECONDS,
    time_bucket,
    trading_day,
)
from gridsheaf.operators.ordered import (
    with_previous,
    with_range_bucket,
    with_running_total,
)
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.reports.model import REVISION_ORDER

# 1 MW, plus half a unit in the last published decimal place.
BALANCE_TOLERANCE_MW = 1.005

_REGION_INTERVAL = ["regionid", "settlementdate"]


def find_price_restatements(price_revisions_df: DataFrame) -> DataFrame:
    """Return the revisions whose ``rrp`` differs from the previous one, numbered per interval."""
    bucketed_df = with_range_bucket(
        price_revisions_df, _REGION_INTERVAL, REVISION_ORDER, "stretch"
    )
    changes_df = with_previous(
        bucketed_df,
        _REGION_INTERVAL,
        REVISION_ORDER,
        "stretch",
        ["rrp"],
        keep="previous IS NOT NULL AND NOT previous.rrp <=> rrp",
    )
    numbered_df = with_running_total(
        checkpoint(changes_df),
        _REGION_INTERVAL,
        REVISION_ORDER,
        "stretch",
        change_no="1",
    )
    return numbered_df.selectExpr(
        *_REGION_INTERVAL,
        "CAST(change_no AS INT) AS change_no",
        "previous.rrp AS old_rrp",
        "rrp AS new_rrp",
        "lastchanged",
        "path",
    )


def find_interval_gaps(unit_rows_df: DataFrame) -> DataFrame:
    """Return the gaps in each unit's half-hourly series, with the number of missing intervals."""
    gap_seconds_expr = (
        "unix_seconds(settlementdate) - unix_seconds(previous.settlementdate)"
    )
    return with_previous(
        unit_rows_df.select("duid", "settlementdate").distinct(),
        ["duid"],
        ["settlementdate"],
        time_bucket("settlementdate", DAY_SECONDS),
        ["settlementdate"],
        keep=f"{gap_seconds_expr} > {INTERVAL_SECONDS}",
    ).selectExpr(
        "duid",
        "previous.settlementdate AS gap_after",
        "settlementdate AS gap_before",
        f"ceil(({gap_seconds_expr}) / {INTERVAL_SECONDS}) - 1 AS n_missing",
    )


def reconcile_output(archive_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compare two sets of current unit rows, counting intervals by result per unit and trading day."""
    join_keys = ["duid", "settlementdate"]
    archive_df = archive_df.selectExpr(*join_keys, "struct(totalcleared) AS archive")
    daily_df = daily_df.selectExpr(*join_keys, "struct(totalcleared) AS daily")
    is_matched = "archive IS NOT NULL AND daily IS NOT NULL"
    is_equal = "archive.totalcleared <=> daily.totalcleared"
    return (
        archive_df.join(daily_df, join_keys, "full")
        .groupBy("duid", *named(trading_day=trading_day()))
        .agg(
            *named(
                n_same=f"count_if({is_matched} AND {is_equal})",
                n_different=f"count_if({is_matched} AND NOT {is_equal})",
                n_archive_only="count_if(daily IS NULL)",
                n_daily_only="count_if(archive IS NULL)",
            )
        )
    )


def check_generation_balance(
    region_summaries_df: DataFrame,
    registered_output_df: DataFrame,
    tolerance_mw: float = BALANCE_TOLERANCE_MW,
) -> DataFrame:
    """Compare each region's published generation with the total output of its generators."""
    generator_totals_df = (
        registered_output_df.where("dispatchtype = 'GENERATOR'")
        .groupBy(*_REGION_INTERVAL)
        .agg(
            *named(
                units_mw="sum(totalcleared)",
                n_units="count(*)",
                n_unknown="count_if(totalcleared IS NULL)",
            )
        )
    )
    return region_summaries_df.join(
        generator_totals_df, _REGION_INTERVAL, "left"
    ).selectExpr(
        *_REGION_INTERVAL,
        "dispatchablegeneration AS reported_mw",
        "units_mw",
        "coalesce(n_units, 0) AS n_units",
        "coalesce(n_unknown, 0) AS n_unknown",
        f"abs(units_mw - dispatchablegeneration) < {tolerance_mw} AS balanced",
    )
