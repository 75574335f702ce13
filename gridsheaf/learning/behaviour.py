"""Unit behaviour analysis: output duration curves, average daily profiles and clustering."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsheaf.functions.arithmetic import denoised
from gridsheaf.functions.market_time import INTERVALS_PER_DAY, slot_of_day
from gridsheaf.plans.concurrency import run_concurrently
from gridsheaf.plans.joins import row_size_expr
from gridsheaf.plans.partitioning import estimate_task_count
from gridsheaf.plans.projections import measure, named
from gridsheaf.plans.scratch import checkpoint

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def duration_curves(
    unit_output: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each unit's output using mergeable per-task sketches."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        unit_output.where("totalcleared IS NOT NULL")
        .groupBy("duid")
        .agg(
            *named(
                n_values="count(*)",
                curve=f"percentile_approx(totalcleared, array({quantiles}), {PERCENTILE_ACCURACY})",
            )
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("offset", "percentile")
        )
        .selectExpr("duid", "percentile", "n_values", "curve[offset] AS output_mw")
    )


def daily_profiles(unit_output: DataFrame) -> DataFrame:
    """Compute each unit's mean output in the 48 half-hour slots, normalised by the peak mean.

    Units with a missing slot or no positive mean output have no profile and are excluded.
    """
    return (
        unit_output.where("totalcleared IS NOT NULL")
        .groupBy("duid", *named(slot=slot_of_day("settlementdate")))
        .agg(*named(mean_mw="avg(totalcleared)"))
        .groupBy("duid")
        .agg(
            *named(
                peak_mean_mw="max(mean_mw)",
                means="sort_array(collect_list(struct(slot, mean_mw))).mean_mw",
            )
        )
        .where(f"size(means) = {INTERVALS_PER_DAY} AND {denoised('peak_mean_mw')} > 0")
        .selectExpr(
            "duid",
            "peak_mean_mw",
            "transform(means, mw -> mw / peak_mean_mw) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 6, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``, using the best of ``n_init`` runs to avoid bad local minima."""
    # Round so that profiles differing only by floating-point summation order map to the same point.
    point_expr = f"transform(profile, share -> {denoised('share')}) AS point"
    points = checkpoint(profiles.selectExpr("*", point_expr))
    stats = measure(
        points,
        n_points="count(DISTINCT xxhash64(point))",
        n_bytes=f"coalesce(sum({row_size_expr(points)}), 0)",
    )
    # Fitting makes dozens of passes and needs far fewer partitions than the upstream aggregation.
    points = points.coalesce(estimate_task_count(points.sparkSession, stats.n_bytes))
    k = min(n_clusters, stats.n_points)
    if k < 2:
        return points.selectExpr("* EXCEPT (point)", "0 AS cluster_id")
    vectors = points.select(
        *profiles.columns, array_to_vector(F.col("point")).alias("features")
    )
    # Fitting fails unless initialisation finds k distinct points, and each step may add only one.
    estimators = [
        KMeans(k=k, initSteps=max(k - 1, 2), seed=seed) for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("cluster_id").transform(vectors).drop("features")
