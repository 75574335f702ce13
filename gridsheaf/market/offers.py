"""Offer analysis: final price bands, supply curves and rebids.

A unit's daily offer spans two reports: ten prices for the day, and the volume at each price for
each half hour. A rebid resubmits both with a higher version number.
"""

from pyspark.sql import DataFrame

from gridsheaf.functions.arithmetic import denoised
from gridsheaf.functions.market_time import (
    INTERVAL_SECONDS,
    INTERVALS_PER_DAY,
    plus_seconds,
    utc_date,
)
from gridsheaf.functions.values import as_number
from gridsheaf.market.prices import REGION_INTERVAL
from gridsheaf.market.register import read_registrations, with_registration
from gridsheaf.operators.ordered import last_row, over_clause
from gridsheaf.plans.projections import select_with_pushdown_barrier, named
from gridsheaf.reports.model import (
    BANDS,
    DAY_OFFER,
    PERIOD_OFFER,
    REVISION_ORDER,
    get_latest_revisions,
    read_revisions,
)
from gridsheaf.sources.base import ReportSource

_PRICE_COLUMNS = [f"priceband{band}" for band in BANDS]
_VOLUME_COLUMNS = [f"bandavail{band}" for band in BANDS]


def final_offers(source: ReportSource) -> DataFrame:
    """Return the final ``prices`` and raw ``volumes`` per unit, day and period.

    Uses the day's highest version, with no fallback to earlier versions if it has no volumes.
    """
    day_offers_df = read_revisions(source, DAY_OFFER, *_PRICE_COLUMNS)
    latest_df = last_row(
        day_offers_df, ["duid", "settlementdate"], ["versionno", *REVISION_ORDER]
    )
    prices_df = latest_df.selectExpr(
        *DAY_OFFER.key, f"array({', '.join(_PRICE_COLUMNS)}) AS prices"
    )
    periods_df = read_revisions(source, PERIOD_OFFER, raw=_VOLUME_COLUMNS)
    return (
        get_latest_revisions(
            periods_df.where(f"periodid BETWEEN 1 AND {INTERVALS_PER_DAY}"),
            PERIOD_OFFER,
        )
        .join(prices_df.hint("shuffle_hash"), list(DAY_OFFER.key))
        .selectExpr(
            "duid",
            "settlementdate AS offer_day",
            "CAST(periodid AS INT) AS periodid",
            f"{plus_seconds('settlementdate', f'periodid * {INTERVAL_SECONDS}')} AS interval_end",
            "versionno",
            "prices",
            f"array({', '.join(_VOLUME_COLUMNS)}) AS volumes",
        )
    )


def explode_bands(offers_df: DataFrame) -> DataFrame:
    """Explode offers to one row per ``band`` with positive volume, adding ``price`` and ``mw``."""
    bands_df = offers_df.selectExpr(
        "* EXCEPT (volumes)", "posexplode(volumes) AS (offset, volume)"
    )
    # Most bands are empty, so filter them out before casting.
    typed_df = select_with_pushdown_barrier(
        bands_df.where("volume != '0'"), ["*"], mw=as_number("volume")
    )
    return typed_df.where("mw > 0").selectExpr(
        "* EXCEPT (prices, offset, volume)",
        "offset + 1 AS band",
        "prices[offset] AS price",
    )


def regional_bands(source: ReportSource) -> DataFrame:
    """Return final bands with a non-null price for units registered in a region at interval end."""
    offers_df = with_registration(
        final_offers(source), read_registrations(source), "interval_end"
    )
    regional_offers_df = offers_df.where("regionid IS NOT NULL").selectExpr(
        "regionid", "interval_end", "duid", "prices", "volumes"
    )
    return explode_bands(regional_offers_df).where("price IS NOT NULL")


def supply_curves(bands_df: DataFrame) -> DataFrame:
    """Return offered ``mw``, ``n_units`` and ``cumulative_mw`` per region, interval and price."""
    return _build_offer_stack(bands_df, n_units="count(DISTINCT duid)")


def marginal_prices(
    bands_df: DataFrame, demand_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Return the marginal offer that meets demand, and the published price, per region/interval."""
    join_keys = list(REGION_INTERVAL)
    stacks_df = _build_offer_stack(bands_df, duid="min(duid)").withColumnRenamed(
        "interval_end", "settlementdate"
    )
    meets_demand = f"{denoised('cumulative_mw')} >= demand_mw"
    return (
        demand_df.where("totaldemand IS NOT NULL")
        .selectExpr(*join_keys, "totaldemand AS demand_mw")
        .join(prices_df.selectExpr(*join_keys, "rrp").hint("merge"), join_keys, "left")
        .join(stacks_df.hint("merge"), join_keys, "left")
        .groupBy(*join_keys, "demand_mw", "rrp")
        .agg(
            *named(
                offered_mw="coalesce(sum(mw), 0)",
                marginal=f"min(struct(price, duid)) FILTER (WHERE {meets_demand})",
            )
        )
        .selectExpr(
            *join_keys,
            "demand_mw",
            "offered_mw",
            "marginal.price AS marginal_price",
            "marginal.duid AS marginal_duid",
            "rrp",
        )
    )


def _build_offer_stack(bands_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate bands by price and compute cumulative volume per region and half-hour interval.

    Each window partition holds only the distinct prices of one interval, at most ten per unit, so
    it does not grow with history, rebids or duplicate files.
    """
    price_window = over_clause(["regionid", "interval_end"], ["price"])
    return (
        bands_df.groupBy("regionid", "interval_end", "price")
        .agg(*named(mw="sum(mw)", **extra_aggs))
        .selectExpr("*", f"sum(mw) {price_window} AS cumulative_mw")
    )


def summarise_rebids(day_offers_df: DataFrame) -> DataFrame:
    """Return offer and rebid counts and the most frequent rebid reason per participant and day."""
    group_keys = ["participantid", "offer_day"]
    offers_df = day_offers_df.where("participantid IS NOT NULL").selectExpr(
        "participantid",
        f"{utc_date('settlementdate')} AS offer_day",
        "duid",
        "versionno > 1 AS is_rebid",
        "rebidexplanation AS reason",
    )
    top_reasons_df = (
        offers_df.where("is_rebid AND reason IS NOT NULL")
        .groupBy(*group_keys, "reason")
        .agg(*named(n="count(*)"))
        .groupBy(*group_keys)
        .agg(*named(top_reason="min(struct(-n, reason)).reason"))
    )
    return (
        offers_df.groupBy(*group_keys)
        .agg(
            *named(
                n_offers="count(*)",
                n_units="count(DISTINCT duid)",
                n_rebids="count_if(is_rebid)",
                n_unexplained="count_if(is_rebid AND reason IS NULL)",
            )
        )
        .join(top_reasons_df, group_keys, "left")
    )
