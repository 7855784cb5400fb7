"""Top-down forecast of weekly demand per category.

Most categories are too sparse to estimate their own trend or seasonality. Total shop demand is
forecast instead, as a linear trend times the seasonal index of the same week in earlier years, and
then allocated to categories in proportion to their recent sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    trunc,
    try_divide,
)

from tillhouse.analytics.catalog import known_variants
from tillhouse.functions.amounts import or_zero, unit_sum
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.sources.storage import materialize, store

HORIZON_WEEKS = 8
WEEKS_PER_YEAR = 52
SHARE_HALF_LIFE_WEEKS = 26

# Trend and seasonality are fitted on the full history, with exponentially decaying weights.
TREND_HALF_LIFE_WEEKS = 2 * WEEKS_PER_YEAR

# Shrinks the slope towards 0, equivalent to this many extra consecutive weeks with no trend.
SLOPE_PRIOR_WEEKS = 13

# Shrinks each seasonal index towards 1, equivalent to this many extra years with no seasonality.
SEASON_PRIOR_YEARS = 0.25


def aggregate_weekly_demand(
    lines: DataFrame, orders: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ordered `units` by `category_id` and `week_start`, regardless of order status."""
    order_weeks = orders.filter(isnotnull("ordered_at")).select(
        "order_id", trunc(utc_date("ordered_at"), "week").alias("week_start")
    )
    categories = (
        known_variants(variants, products).select("variant_id", "category_id").dropna()
    )
    valid_lines = lines.filter(col("qty") > 0).select("order_id", "variant_id", "qty")
    return (
        lookup(lookup(valid_lines, categories, "variant_id"), order_weeks, "order_id")
        .groupBy("category_id", "week_start")
        .agg(F.sum("qty").alias("units"))
    )


def forecast_demand(
    demand: DataFrame, first_week: date, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast units per category starting at `first_week` (a Monday), using only earlier weeks."""
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    history = demand.withColumn("week", _week_offset(first_week)).filter(
        col("week") < 0
    )
    # Safe to collect: one row per calendar week.
    totals = dict(history.groupBy("week").agg(F.sum("units")).collect())
    weighted_total = sum(
        _recency_weight(week) * units for week, units in totals.items()
    )

    total_forecast = lit(_forecast_total_units(totals, horizon)).cast("array<double>")
    weighted_units = F.sum(_recency_weight(col("week")) * col("units"))
    share = coalesce(try_divide(weighted_units, lit(weighted_total)), lit(0.0))
    return (
        history.groupBy("category_id")
        .agg(share.alias("share"))
        .select("*", posexplode(total_forecast).alias("week", "shop_units"))
        .select(
            "category_id",
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            (col("share") * col("shop_units")).alias("forecast_units"),
        )
    )


def with_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Add `actual_units` to each forecast row, defaulting to 0 if nothing was ordered."""
    actuals = demand.withColumnRenamed("units", "actual_units")
    return forecasts.join(actuals, ["category_id", "week_start"], "left").select(
        *forecasts.columns, or_zero("actual_units")
    )


def evaluate(forecasts: DataFrame, demand: DataFrame, first_week: date) -> DataFrame:
    """Return one row with the RMSE of the model, a zero baseline and a naive last-week baseline."""
    last_week = demand.groupBy("category_id").agg(
        unit_sum("units", _week_offset(first_week) == -1).alias("last_units")
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actual_units")) ** 2))

    return forecasts.join(last_week, "category_id").agg(
        rmse(col("forecast_units")).alias("error_units"),
        rmse(lit(0)).alias("zero_error_units"),
        rmse(col("last_units")).alias("last_week_error_units"),
    )


def run(demand: DataFrame, first_week: date, target: str) -> DataFrame:
    """Forecast from `aggregate_weekly_demand` output and write forecasts, actuals and metrics."""
    demand = materialize(demand)
    forecasts = store(
        with_actuals(forecast_demand(demand, first_week), demand), f"{target}/forecasts"
    )
    store(evaluate(forecasts, demand, first_week), f"{target}/quality")
    return forecasts


def _week_offset(first_week: date) -> Column:
    return (datediff("week_start", lit(first_week)) / 7).cast("int")


def _recency_weight(week: int | Column) -> float | Column:
    return 2.0 ** (week / SHARE_HALF_LIFE_WEEKS)


def _forecast_total_units(totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total units from week 0 onwards, given past totals keyed by negative week offset."""
    offsets = np.arange(min(totals, default=-1), 0)
    units = np.array([totals.get(week, 0) for week in offsets], dtype=float)
    weights = 2.0 ** (offsets / TREND_HALF_LIFE_WEEKS)
    mean_offset = np.average(offsets, weights=weights)
    level = np.average(units, weights=weights)
    sum_of_squares = weights @ (offsets - mean_offset) ** 2 + SLOPE_PRIOR_WEEKS**3 / 12
    slope = weights @ ((offsets - mean_offset) * (units - level)) / sum_of_squares

    def trend(week: np.ndarray | int) -> np.ndarray:
        return np.maximum(level + slope * (week - mean_offset), 0)

    prior = SEASON_PRIOR_YEARS * level
    forecasts = []
    for week in range(horizon):
        # Exclude the shop's first week from the seasonal index because it may be incomplete.
        lag_weights = weights * (
            ((week - offsets) % WEEKS_PER_YEAR == 0) & (offsets > offsets[0])
        )
        seasonal_index = (
            (lag_weights @ units + prior) / (lag_weights @ trend(offsets) + prior)
            if level
            else 0
        )
        forecasts.append(float(trend(week) * seasonal_index))
    return forecasts
