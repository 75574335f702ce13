"""Predict regional price spikes one interval ahead.

Spikes tend to occur in consecutive intervals, when regional demand is high, and at certain times
of day. A logistic regression uses these features, all of which are known before the interval.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.functions.market_time import (
    INTERVAL_SECONDS,
    INTERVALS_PER_DAY,
    is_weekend,
    slot_of_day,
    time_literal,
)
from gridsheaf.market.prices import REGION_INTERVAL, SPIKE_PRICE
from gridsheaf.operators.series import with_lagged_values
from gridsheaf.plans.joins import prepare_for_skew_join
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint

REGULARISATION = 0.01


def predict_spike_risk(
    prices: DataFrame,
    demand: DataFrame,
    cutoff: datetime,
    threshold: float = SPIKE_PRICE,
) -> DataFrame:
    """Train on prices up to ``cutoff`` and predict ``spike_probability`` for each later price.

    If the training data lacks either class, no classifier can be fitted, so every interval gets
    the Laplace-smoothed base rate.
    """
    train_filter = f"settlementdate <= {time_literal(cutoff)}"
    examples = checkpoint(_build_examples(prices, demand, train_filter, threshold))
    counts = measure(
        examples,
        n_history=f"count_if({train_filter})",
        n_spikes=f"count_if({train_filter} AND is_spike)",
    )
    examples = examples.withColumn("features", array_to_vector(F.col("signs")))
    test_df = examples.where(f"NOT {train_filter}")
    if 0 < counts["n_spikes"] < counts["n_history"]:
        train_df = examples.where(train_filter).selectExpr(
            "features", "double(is_spike) AS label"
        )
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(train_df)
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((counts["n_spikes"] + 1) / (counts["n_history"] + 2))
    return test_df.select(
        *REGION_INTERVAL, "is_spike", probability.alias("spike_probability")
    )


def _build_examples(
    prices: DataFrame, demand: DataFrame, train_filter: str, threshold: float
) -> DataFrame:
    """Build the ``is_spike`` label and zero-imputed ``signs`` features for each non-null price."""
    join_keys = list(REGION_INTERVAL)
    demand_stats = (
        demand.where(train_filter)
        .groupBy("regionid")
        .agg(*named(usual_mw="avg(totaldemand)", spread_mw="stddev(totaldemand)"))
    )
    series = prices.select(*join_keys, "rrp").join(
        demand.select(*join_keys, "totaldemand"), join_keys, "full"
    )
    lagged_df = with_lagged_values(
        series,
        ["regionid"],
        "settlementdate",
        last_rrp=("rrp", INTERVAL_SECONDS),
        older_rrp=("rrp", 2 * INTERVAL_SECONDS),
        last_mw=("totaldemand", INTERVAL_SECONDS),
        older_mw=("totaldemand", 2 * INTERVAL_SECONDS),
    )
    daily_phase = f"2 * pi() * {slot_of_day('settlementdate')} / {INTERVALS_PER_DAY}"
    feature_exprs = [
        f"nvl(last_rrp, older_rrp) >= {threshold}",
        f"older_rrp >= {threshold}",
        f"tanh(nvl(last_rrp, older_rrp) / {threshold})",
        "tanh(try_divide(nvl(last_mw, older_mw) - usual_mw, 4 * spread_mw))",
        "tanh(try_divide(last_mw - older_mw, spread_mw))",
        is_weekend(),
        *(
            f"{func}({harmonic} * {daily_phase})"
            for harmonic in (1, 2)
            for func in ("sin", "cos")
        ),
    ]
    features_sql = ", ".join(
        f"nanvl(nvl(double({expr}), 0), 0)" for expr in feature_exprs
    )
    return (
        lagged_df.where("rrp IS NOT NULL")
        .join(prepare_for_skew_join(demand_stats), "regionid", "left")
        .selectExpr(
            *join_keys,
            f"rrp >= {threshold} AS is_spike",
            f"array({features_sql}) AS signs",
        )
    )
