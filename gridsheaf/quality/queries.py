"""Predefined data quality queries. Each takes a Spark session and a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.market.register import get_output_with_registration
from gridsheaf.quality import consistency, data_model, deliveries, values
from gridsheaf.quality.files import check_archives, check_files
from gridsheaf.reports.model import (
    PRICE,
    REGION_SUMMARY,
    UNIT_SOLUTION,
    current_rows,
    read_revisions,
)
from gridsheaf.sources.landing import Landing


def validate_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check every plain file against its footer count and the record grammar."""
    return check_files(Landing(spark, landing_dir).plain_files())


def validate_zip_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check that every archive is readable, has the expected entry and holds a complete file."""
    return check_archives(Landing(spark, landing_dir).archives())


def column_value_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile every report column in the plain files to help choose its type."""
    return values.profile_columns(Landing(spark, landing_dir).plain_files())


def infer_column_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Infer a type for every report column, to extend or correct the data model."""
    landing = Landing(spark, landing_dir)
    return values.infer_types(landing.plain_files(), landing.table("model_columns"))


def approx_column_cardinality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate the cardinality of every report column, to find keys and partition columns."""
    return values.estimate_cardinality(Landing(spark, landing_dir).plain_files())


def check_values_against_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the missing keys and type mismatches in the plain files."""
    landing = Landing(spark, landing_dir)
    return data_model.find_model_violations(
        landing.plain_files(), landing.table("model_columns")
    )


def repeated_report_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count duplicate primary keys in the archives for each modelled report."""
    landing = Landing(spark, landing_dir)
    return data_model.count_duplicate_keys(
        landing.archives(), landing.table("model_columns")
    )


def duplicate_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find files that were downloaded more than once, to prevent double counting."""
    return deliveries.find_duplicate_files(Landing(spark, landing_dir).all_files())


def feed_delivery_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure how long published files take to land, per feed and day."""
    landing = Landing(spark, landing_dir)
    return deliveries.compute_delivery_lag(
        landing.all_files(), landing.table("file_arrivals")
    )


def reconcile_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the files that were announced but never landed, or not announced exactly once."""
    landing = Landing(spark, landing_dir)
    return deliveries.find_arrival_discrepancies(
        landing.all_files(), landing.table("file_arrivals")
    )


def restated_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return an audit trail of the price restatements in the archives."""
    archives = Landing(spark, landing_dir).archives()
    return consistency.find_price_restatements(read_revisions(archives, PRICE, "rrp"))


def reconcile_archive_with_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare unit output in the bulk archive with the daily feed, by unit and day."""
    source = Landing(spark, landing_dir).plain_files()
    archive_df, daily_df = (
        current_rows(source.having(report_id=feed), UNIT_SOLUTION, "totalcleared")
        for feed in ("UNIT_ARCHIVE", "UNIT_DAILY")
    )
    return consistency.reconcile_output(archive_df, daily_df)


def unit_interval_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find gaps in each unit's time series that need to be backfilled."""
    source = Landing(spark, landing_dir).plain_files()
    return consistency.find_interval_gaps(read_revisions(source, UNIT_SOLUTION))


def region_generation_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cross-check each region's published generation with the output of its units."""
    source = Landing(spark, landing_dir).plain_files()
    return consistency.check_generation_balance(
        current_rows(source, REGION_SUMMARY, "dispatchablegeneration"),
        get_output_with_registration(source),
    )
