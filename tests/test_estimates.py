"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from gridsheaf.definitions import load_sql_definition
from gridsheaf.learning import behaviour, queries
from gridsheaf.learning.demand import backtest
from gridsheaf.learning.spikes import predict_spike_risk
from gridsheaf.quality.queries import approx_column_cardinality
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.database import run_sql
from tests.support.files import make_dataframe
from tests.support.session import get_data_folder

CUTOFF = datetime(2025, 4, 1)
HALF_HOUR = timedelta(minutes=30)
INTERVAL_KEY = ["regionid", "settlementdate"]
SCALE_FACTORS = ["sf0.001", "sf0.01"]


def to_pandas(result):
    return pd.DataFrame(collect_rows(result), columns=result.schema.names)


def run_sql_definition(folder, name, package="learning"):
    return to_pandas(run_sql(folder, load_sql_definition(f"gridsheaf.{package}", name)))


def make_series_df(spark, value_col, values):
    """Build a regional time series from values keyed by (region, half hours after the cutoff)."""
    rows = [
        (region, CUTOFF + step * HALF_HOUR, value)
        for (region, step), value in values.items()
    ]
    return make_dataframe(
        spark, rows, f"regionid string, settlementdate timestamp, {value_col} double"
    )


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_landing):
    return messy_landing if request.param == "messy" else get_data_folder("sf0.01")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql_definition(folder, "exact_column_cardinality", "quality")
    estimates = to_pandas(approx_column_cardinality(spark, folder))
    merged = estimates.merge(exact)
    assert len(merged) == len(exact) == len(estimates)
    errors = abs(merged.approx_distinct - merged.n_distinct)
    assert (errors <= np.maximum(0.05 * merged.n_distinct, 2)).all()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    output_by_unit = (
        run_sql_definition(folder, "known_unit_output").groupby("duid").totalcleared
    )
    quantiles = to_pandas(queries.approx_output_quantiles(spark, folder))
    assert len(quantiles) == len(behaviour.PERCENTILES) * output_by_unit.ngroups
    for unit, percentile, n_values, estimate in quantiles.itertuples(index=False):
        values = output_by_unit.get_group(unit)
        ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
        assert n_values == len(values)
        assert abs(ranks - n_values * percentile / 100).min() <= n_values / 100 + 1


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_forecast_error_is_at_most_half_of_mean_baseline_error(spark, size):
    demand = run_sql_definition(get_data_folder(size), "known_demand")
    history = demand[demand.settlementdate <= CUTOFF].groupby("regionid").totaldemand
    means = history.mean()[history.count() >= 48]
    forecasts = to_pandas(queries.demand_forecast(spark, get_data_folder(size)))
    assert (
        len(forecasts) == 96 * len(means) and np.isfinite(forecasts.forecast_mw).all()
    )
    scored = forecasts.merge(demand, on=INTERVAL_KEY)
    assert (
        len(scored) == forecasts.actual_mw.count()
        and (scored.actual_mw == scored.totaldemand).all()
    )
    baseline_error = abs(scored.regionid.map(means) - scored.actual_mw).sum()
    assert abs(scored.forecast_mw - scored.actual_mw).sum() <= baseline_error / 2


def test_forecast_requires_48_observations_and_ignores_future_data(spark):
    history = {("ONE SLOT", -48 * day): 7.0 for day in range(48)}
    history |= {("TOO SHORT", -step): None if step == 47 else 1.0 for step in range(48)}
    demand_df = make_series_df(spark, "totaldemand", history | {("ONE SLOT", 1): 1e9})
    forecast_df = backtest(demand_df, CUTOFF, 96).select(
        "regionid", "forecast_mw", "actual_mw"
    )
    assert_rows_equal(
        forecast_df, [("ONE SLOT", 7.0, 1e9), *[("ONE SLOT", 7.0, None)] * 95]
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_spike_classifier_meets_roc_auc_threshold(spark, size):
    prices = run_sql_definition(get_data_folder(size), "known_prices")
    predictions = to_pandas(
        queries.price_spike_classifier(spark, get_data_folder(size))
    )
    scored = predictions.merge(prices, on=INTERVAL_KEY)
    assert len(predictions) == len(scored) == (prices.settlementdate > CUTOFF).sum()
    assert (scored.is_spike == (scored.rrp >= 300)).all()
    assert scored.spike_probability.between(0, 1).all()
    positives, negatives = (
        scored.spike_probability[scored.is_spike == label] for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positives.values, negatives.values)).mean() + 1
    ) / 2
    assert roc_auc >= 0.85


def test_spike_probability_has_no_leakage_from_current_or_future_intervals(spark):
    def predict_with_future_value(future_value):
        prices = {
            ("R", step): 900.0 if step % 10 < 3 else 40.0 for step in range(-200, 5)
        }
        prices |= {
            ("R", 5): future_value,
            ("R", 6): future_value,
            ("NEW", 3): future_value,
        }
        demand_df = make_series_df(spark, "totaldemand", prices)
        risk_df = predict_spike_risk(
            make_series_df(spark, "rrp", prices), demand_df, CUTOFF
        ).drop("is_spike")
        return risk_df.where("settlementdate <= TIMESTAMP '2025-04-01 02:30:00Z'")

    baseline_rows = collect_rows(predict_with_future_value(1.0))
    assert len(baseline_rows) == 6
    assert_rows_equal(predict_with_future_value(9000.0), baseline_rows)


def test_history_without_spikes_falls_back_to_smoothed_base_rate(spark):
    prices_df = make_series_df(
        spark, "rrp", {("R", step): 40.0 for step in range(-7, 2)}
    )
    risk_df = predict_spike_risk(
        prices_df, make_series_df(spark, "totaldemand", {}), CUTOFF
    )
    assert_rows_equal(risk_df, [("R", CUTOFF + HALF_HOUR, False, 0.1)])


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_clusters_explain_at_least_80_percent_of_variance(spark, size):
    output = run_sql_definition(get_data_folder(size), "known_unit_output")
    output["slot"] = (
        output.settlementdate.dt.hour * 2 + output.settlementdate.dt.minute // 30
    )
    means = output.pivot_table("totalcleared", "duid", "slot").dropna()
    peaks = means.max(axis=1)[lambda peak: peak > 0]
    profiles = means.loc[peaks.index].div(peaks, axis=0)
    clusters = to_pandas(
        queries.unit_profile_clusters(spark, get_data_folder(size))
    ).set_index("duid")
    assert clusters.peak_mean_mw.to_dict() == pytest.approx(peaks.to_dict())
    assert set(clusters.cluster_id) <= set(range(6))
    residuals = profiles - profiles.groupby(clusters.cluster_id).transform("mean")
    assert (residuals**2).sum().sum() <= 0.2 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_clustering_groups_equal_profiles_and_excludes_idle_or_incomplete_units(spark):
    profiles = {
        "flat": [5.0] * 48,
        "flat and large": [500.0] * 48,
        "solar": [0.0] * 24 + [9.0] * 24,
        "idle": [0.0] * 48,
        "lacks a slot": [1.0] * 47 + [None],
    }
    values = {
        (unit, step): mw
        for unit, profile in profiles.items()
        for step, mw in enumerate(profile)
    }
    output_df = make_series_df(spark, "totalcleared", values).withColumnRenamed(
        "regionid", "duid"
    )
    clustered_df = behaviour.cluster_profiles(behaviour.daily_profiles(output_df))
    cluster_by_unit = dict(collect_rows(clustered_df.select("duid", "cluster_id")))
    assert sorted(cluster_by_unit) == ["flat", "flat and large", "solar"]
    assert (
        cluster_by_unit["flat"]
        == cluster_by_unit["flat and large"]
        != cluster_by_unit["solar"]
    )
