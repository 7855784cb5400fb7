"""Approximate aggregations with documented error bounds, computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from tillhouse.analytics.catalog import known_variants
from tillhouse.analytics.metrics import paid_orders
from tillhouse.functions.dates import utc_month
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.joins import lookup

# 2^13 registers: at most 8 kB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(
    order_items: DataFrame, orders: DataFrame, variants: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a HyperLogLog `sketch` of buyers per `category_id` and `month`, to be persisted.

    Sketches from later loads can be appended, since merging them never double-counts a buyer.
    """
    buyers = orders.dropna(subset=["user_id", "ordered_at"]).select(
        "order_id", "user_id", utc_month("ordered_at").alias("month")
    )
    purchases = lookup(order_items.select("order_id", "variant_id"), buyers, "order_id")
    return (
        lookup(purchases, known_variants(variants, products), "variant_id")
        .groupBy("category_id", "month")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category from sketches alone."""
    periods = expr(
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) "
        "AS (period_kind, period_start)"
    )
    return (
        sketches.select("category_id", "sketch", periods)
        .groupBy("category_id", "period_kind", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_ticket_quantiles(order_facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of revenue per paid order, by currency and month."""
    quantiles = percentile_approx(
        "recognized_revenue", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        paid_orders(order_facts)
        .groupBy("currency", trunc("order_date", "month").alias("order_month"))
        .agg(count("*").alias("paid_orders"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(TICKET_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitter_variants(
    movements: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find variants that account for at least `min_share` of all movements, within `tolerance`."""
    return find_heavy_hitters(movements, "variant_id", min_share, tolerance).toDF(
        "variant_id", "estimated_movements", "total_movements"
    )
