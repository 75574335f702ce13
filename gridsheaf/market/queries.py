"""Predefined market queries. Each takes a Spark session and the path of a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.market import notices, offers, register
from gridsheaf.reports.model import (
    DAY_OFFER,
    NOTICE,
    NOTICE_TYPE,
    PERIOD_OFFER,
    PRICE,
    REGION_SUMMARY,
    REGISTRATION,
    UNIT_SOLUTION,
    current_rows,
    prepare_source,
)
from gridsheaf.sources.landing import Landing


def unit_output_with_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Return unit output per interval with the effective region, station, owner and loss factor."""
    return register.get_output_with_registration(
        Landing(spark, folder).plain_files()
    ).selectExpr(
        "duid",
        "settlementdate",
        "totalcleared",
        "start_date",
        *register.REGISTRATION_DETAILS
    )


def portfolio_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group units connected by shared stations or owners across the full registration history."""
    return register.group_units_into_portfolios(
        register.read_registrations(Landing(spark, folder).plain_files())
    )


def final_offer_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final offers after all rebids, one row per unit, interval and price band."""
    archives = prepare_source(
        Landing(spark, folder).archives(), DAY_OFFER, PERIOD_OFFER
    )
    return offers.explode_bands(offers.final_offers(archives)).selectExpr(
        "duid",
        "offer_day",
        "periodid",
        "band",
        "interval_end",
        "versionno",
        "price",
        "mw",
    )


def region_supply_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supply curve (offer stack) for each region and interval."""
    required_tables = (DAY_OFFER, PERIOD_OFFER, REGISTRATION)
    archives = prepare_source(Landing(spark, folder).archives(), *required_tables)
    return offers.supply_curves(offers.regional_bands(archives))


def merit_order_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offer price at which supply meets demand, alongside the published price."""
    required_tables = (DAY_OFFER, PERIOD_OFFER, REGISTRATION, REGION_SUMMARY, PRICE)
    archives = prepare_source(Landing(spark, folder).archives(), *required_tables)
    return offers.marginal_prices(
        offers.regional_bands(archives),
        current_rows(archives, REGION_SUMMARY, "totaldemand"),
        current_rows(archives, PRICE, "rrp"),
    )


def rebid_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise rebid frequency and reasons per participant from the stored chunks."""
    chunks = Landing(spark, folder).stored_chunks()
    return offers.summarise_rebids(
        current_rows(chunks, DAY_OFFER, "participantid", "rebidexplanation")
    )


def notices_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join each market notice to its type and the next two hours of prices in its region."""
    files = Landing(spark, folder).plain_files()
    return notices.join_post_notice_prices(
        current_rows(files, NOTICE, "effectivedate", "typeid", "regionid"),
        current_rows(files, NOTICE_TYPE, "description"),
        current_rows(files, PRICE, "rrp"),
    )


def notice_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each market notice to the root notice of its update chain."""
    return notices.threads(
        current_rows(Landing(spark, folder).plain_files(), NOTICE, "refersto")
    )
