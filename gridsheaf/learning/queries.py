"""Built-in estimation and model queries. Each takes a SparkSession and a landing area path."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.market_time import INTERVALS_PER_DAY
from gridsheaf.learning import behaviour
from gridsheaf.learning.demand import backtest
from gridsheaf.learning.spikes import predict_spike_risk
from gridsheaf.plans.partitioning import with_sized_shuffles
from gridsheaf.reports.model import (
    PRICE,
    REGION_SUMMARY,
    UNIT_SOLUTION,
    current_rows,
    prepare_source,
)
from gridsheaf.sources.landing import Landing

# By default, models train on intervals up to this timestamp and predict later ones.
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

# Each task sees few rows per unit, so partial aggregation does little to shrink the shuffle. The
# partial aggregates take at most the input text size divided by this ratio.
_TEXT_PER_PARTIAL = 2


def approx_output_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles of each unit's output duration curve over its full history."""
    files = Landing(spark, folder).plain_files()
    curves = behaviour.duration_curves(
        current_rows(files, UNIT_SOLUTION, "totalcleared")
    )
    return with_sized_shuffles(curves, files.text_bytes() // _TEXT_PER_PARTIAL)


def unit_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster units by average daily output profile, such as baseload, peaking or solar."""
    files = Landing(spark, folder).plain_files()
    profiles = behaviour.daily_profiles(
        current_rows(files, UNIT_SOLUTION, "totalcleared")
    )
    profiles = with_sized_shuffles(profiles, files.text_bytes() // _TEXT_PER_PARTIAL)
    return behaviour.cluster_profiles(profiles).drop("profile")


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual demand per region for the two days after the cutoff."""
    archives = prepare_source(Landing(spark, folder).archives(), REGION_SUMMARY)
    demand = current_rows(archives, REGION_SUMMARY, "totaldemand")
    return backtest(demand, cutoff, 2 * INTERVALS_PER_DAY)


def price_spike_classifier(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the spike probability, one interval ahead, for every price after the cutoff."""
    archives = prepare_source(Landing(spark, folder).archives(), PRICE, REGION_SUMMARY)
    prices = current_rows(archives, PRICE, "rrp")
    return predict_spike_risk(
        prices, current_rows(archives, REGION_SUMMARY, "totaldemand"), cutoff
    )
