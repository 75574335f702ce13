"""Forecast regional demand from its daily and weekly seasonality.

The model is a kernel regression. Each forecast is a mean of the region's history, weighted by
proximity in time of day, matching day type (weekday or weekend) and recency. This needs only 96
weighted sums per region, so fitting is a single aggregation regardless of history length.
Half-hour slots with no history are estimated from neighbouring slots.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from gridsheaf.functions.market_time import (
    DAY_SECONDS,
    INTERVAL_SECONDS,
    INTERVALS_PER_DAY,
    is_weekend,
    plus_seconds,
    slot_of_day,
    time_literal,
)
from gridsheaf.market.prices import REGION_INTERVAL
from gridsheaf.plans.projections import named

# Hyperbolic decay: an interval's weight is 1/2 after this many days, 1/3 after twice as many, etc.
DECAY_DAYS = 14
ADJACENT_SLOT_WEIGHT = 0.15
OTHER_DAY_TYPE_WEIGHT = 0.3
MIN_HISTORY_INTERVALS = INTERVALS_PER_DAY


def fit_seasonal_profile(demand: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the weighted sums for each region with at least a day of history up to ``cutoff``."""
    age_days = f"(unix_seconds({time_literal(cutoff)}) - unix_seconds(settlementdate)) / {DAY_SECONDS}"
    recency = f"1 / (1 + {age_days} / {DECAY_DAYS})"
    cells_expr = "sort_array(collect_list(struct(slot, weekend, weight, total)))"
    return (
        demand.where(
            f"totaldemand IS NOT NULL AND settlementdate <= {time_literal(cutoff)}"
        )
        .groupBy(
            "regionid", *named(slot=slot_of_day("settlementdate"), weekend=is_weekend())
        )
        .agg(
            *named(
                n="count(*)",
                weight=f"sum({recency})",
                total=f"sum(totaldemand * {recency})",
            )
        )
        .groupBy("regionid")
        .agg(*named(n="sum(n)", cells=cells_expr))
        .where(f"n >= {MIN_HISTORY_INTERVALS}")
        .drop("n")
    )


def forecast(
    seasonal_profile: DataFrame, cutoff: datetime, n_intervals: int
) -> DataFrame:
    """Predict each region's ``forecast_mw`` for the ``n_intervals`` half hours after ``cutoff``."""
    slot_distance = (
        f"least(abs(cell.slot - slot), {INTERVALS_PER_DAY} - abs(cell.slot - slot))"
    )
    day_type_weight = f"IF(cell.weekend = weekend, 1, {OTHER_DAY_TYPE_WEIGHT})"
    kernel_weight = f"pow({ADJACENT_SLOT_WEIGHT}, {slot_distance}) * {day_type_weight}"

    def weighted_sum(field: str) -> str:
        return f"aggregate(cells, 0D, (so_far, cell) -> so_far + cell.{field} * {kernel_weight})"

    interval_end = plus_seconds(time_literal(cutoff), f"step * {INTERVAL_SECONDS}")
    return (
        seasonal_profile.selectExpr(
            "*", f"explode(sequence(1, {n_intervals:d}, 1)) AS step"
        )
        .selectExpr("*", f"{interval_end} AS settlementdate")
        .selectExpr(
            "*",
            f"{slot_of_day('settlementdate')} AS slot",
            f"{is_weekend()} AS weekend",
        )
        .selectExpr(
            *REGION_INTERVAL,
            f"{weighted_sum('total')} / {weighted_sum('weight')} AS forecast_mw",
        )
    )


def backtest(demand: DataFrame, cutoff: datetime, n_intervals: int) -> DataFrame:
    """Forecast from the history up to ``cutoff`` and left join the observed ``actual_mw``."""
    actuals = demand.where(f"settlementdate > {time_literal(cutoff)}").selectExpr(
        *REGION_INTERVAL, "totaldemand AS actual_mw"
    )
    forecasts = forecast(fit_seasonal_profile(demand, cutoff), cutoff, n_intervals)
    return forecasts.join(actuals.hint("merge"), list(REGION_INTERVAL), "left")
