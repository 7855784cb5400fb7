"""Entry points that train each model on an export directory and return its predictions.

The model and its evaluation metrics are written to `target`, which defaults to a new subdirectory
of the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_midnight
from tillhouse.learning import conversion, demand, recommendations, segments, transit
from tillhouse.shop import Origin, read_tables
from tillhouse.sources.storage import new_folder


def cart_conversion_model(
    spark: SparkSession,
    origin: Origin,
    cutoff: date = date(2026, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict the conversion probability of each cart created on or after `cutoff`."""
    tables = read_tables(spark, origin, "carts", "cart_items")
    return conversion.run(
        *tables, cutoff, target or new_folder(spark, "cart_conversion")
    )


def delivery_time_model(
    spark: SparkSession,
    origin: Origin,
    cutoff: date = date(2026, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Predict the transit time of each parcel shipped on or after `cutoff`."""
    tables = read_tables(spark, origin, "shipments", "orders")
    return transit.run(*tables, cutoff, target or new_folder(spark, "transit_time"))


def customer_segments(
    spark: SparkSession,
    origin: Origin,
    cutoff: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by order frequency, volume and recency."""
    orders, lines = read_tables(spark, origin, "orders", "order_items")
    if cutoff:
        orders = orders.filter(col("ordered_at") < utc_midnight(cutoff))
    return segments.run(orders, lines, target or new_folder(spark, "customer_segments"))


def product_recommendations(
    spark: SparkSession,
    origin: Origin,
    cutoff: date = date(2026, 10, 1),
    target: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before `cutoff`."""
    tables = read_tables(spark, origin, "order_items", "orders", "product_variants")
    purchases = recommendations.get_first_purchases(*tables)
    return recommendations.run(
        purchases, cutoff, target or new_folder(spark, "recommendations")
    )


def category_demand_forecast(
    spark: SparkSession,
    origin: Origin,
    cutoff: date = date(2026, 11, 2),
    target: str | None = None,
) -> DataFrame:
    """Return forecast and actual units per category for eight weeks from `cutoff` (a Monday)."""
    tables = read_tables(
        spark, origin, "order_items", "orders", "product_variants", "products"
    )
    weekly_demand = demand.aggregate_weekly_demand(*tables)
    return demand.run(
        weekly_demand, cutoff, target or new_folder(spark, "demand_forecast")
    )
