"""Star schema summaries used by reports, each built with the cheapest available plan.

Materialized Gold tables are already joined, so a summary over Gold is a projection. A summary over
Silver reads only the tables it needs and aggregates order lines before joining them.

    sold_amounts         `qty` and `line_total` of sold lines, with `date_key` and `currency`
    audited_lines        the `order_id` of every line, with its line-level `currency` if present
    variant_categories   the `category_id` of each `product_key`
    category_names       the `category_name` of each `category_id`
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.models.gold import select_order_headers
from tillhouse.operators.joins import lookup
from tillhouse.tables import LazyTables, Tables

# Source tables required by each summary.
SUMMARY_INPUTS = {
    "sold_amounts": ("order_items", "orders", "payments"),
    "audited_lines": ("order_items",),
    "variant_categories": ("product_variants", "products"),
    "category_names": ("categories",),
}


def build_summaries_from_gold(gold: Tables) -> Tables:
    """Build the summaries lazily from materialized Gold tables."""
    builders = {
        "sold_amounts": lambda: gold["fct_order_items"].filter("has_captured_payment"),
        "audited_lines": lambda: gold["fct_order_items"],
        "variant_categories": lambda: gold["dim_product"].select(
            "product_key", "category_id"
        ),
        "category_names": lambda: (
            gold["dim_product"].select("category_id", "category_name").distinct()
        ),
    }
    return LazyTables(builders, lambda name: builders[name]())


def build_summaries_from_silver(silver: Tables) -> Tables:
    """Build the summaries lazily from Silver tables."""
    builders = {
        "sold_amounts": _aggregate_sales_by_order,
        "audited_lines": lambda lines: lines.select("order_id"),
        "variant_categories": _variant_categories,
        "category_names": lambda df: df.selectExpr(
            "category_id", "name AS category_name"
        ),
    }
    return LazyTables(
        builders,
        lambda name: builders[name](*(silver[table] for table in SUMMARY_INPUTS[name])),
    )


def _aggregate_sales_by_order(
    lines: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum quantities and line totals for each order with a captured payment.

    All three join inputs have one row per order, so each is shuffled once and none is skewed.
    """
    order_totals = lines.groupBy("order_id").agg(
        F.sum("qty").alias("qty"), F.sum("line_total").alias("line_total")
    )
    paid_order_ids = (
        payments.filter(col("status") == "captured").select("order_id").distinct()
    )
    return (
        select_order_headers(orders)
        .join(paid_order_ids, "order_id", "semi")
        .join(order_totals, "order_id")
        .withColumn("has_captured_payment", lit(True))
    )


def _variant_categories(variants: DataFrame, products: DataFrame) -> DataFrame:
    variant_keys = variants.selectExpr("variant_id AS product_key", "product_id")
    categories = products.select("product_id", "category_id")
    return lookup(variant_keys, categories, "product_id").drop("product_id")
