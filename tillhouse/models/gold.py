"""Gold layer: the sales star schema, with three current-state dimensions and two fact tables.

All models are built from Silver data. Monetary amounts always have a currency column, dates are in
UTC, and no table contains direct PII.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    dayofmonth,
    month,
    quarter,
    to_date,
    weekday,
    weekofyear,
    year,
)

from tillhouse.functions.amounts import money_sum, or_zero
from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.schemas import GOLD
from tillhouse.session import run_in_parallel
from tillhouse.tables import LazyTables, Tables

DIMENSIONS = ("dim_customer", "dim_date", "dim_product")

# The sources that feed each table of the star schema.
GOLD_INPUTS = {
    "dim_customer": ("users",),
    "dim_date": ("orders",),
    "dim_product": ("product_variants", "products", "categories"),
    "fct_orders": ("orders", "payments"),
    "fct_order_items": ("order_items", "orders", "payments"),
}
GOLD_SOURCES = tuple(
    sorted({source for inputs in GOLD_INPUTS.values() for source in inputs})
)

ORDER_AMOUNTS = ("subtotal", "discount_total", "shipping_total", "grand_total")

PAYMENT_MEASURES = (
    "recognized_revenue",
    "refunded_amount",
    "payment_count",
    "captured_payment_count",
    "refunded_payment_count",
)


def dim_customer(users: DataFrame) -> DataFrame:
    """Return one row per account. An account can be both active and soft-deleted."""
    return users.select(
        col("user_id").alias("customer_key"),
        "is_active",
        "created_at_utc",
        col("deleted_at_utc").isNotNull().alias("is_deleted"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per order date, with the ISO weekday and week but the calendar year."""
    order_dates = (
        orders.filter(col("ordered_at_utc").isNotNull())
        .select(to_date("ordered_at_utc").alias("full_date"))
        .distinct()
    )
    return order_dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day_of_month"),
        (weekday("full_date") + 1).alias("day_of_week"),
        weekofyear("full_date").alias("week_of_year"),
        month("full_date").alias("month_number"),
        date_format("full_date", "MMMM").alias("month_name"),
        quarter("full_date").alias("quarter_number"),
        year("full_date").alias("year_number"),
    )


def dim_product(
    variants: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per variant, left-joined to its product and direct category."""
    variants = variants.select(
        col("variant_id").alias("product_key"),
        "product_id",
        "sku",
        col("name").alias("variant_name"),
        col("price").alias("list_price"),
        "currency",
        col("is_active").alias("variant_is_active"),
    )
    products = products.select(
        "product_id",
        "category_id",
        col("name").alias("product_name"),
        col("is_active").alias("product_is_active"),
    )
    categories = categories.select("category_id", col("name").alias("category_name"))
    catalog = lookup(products, categories, "category_id", "left")
    return lookup(variants, catalog, "product_id", "left").select(*GOLD["dim_product"])


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the order fact columns that come directly from `orders`."""
    return orders.select(
        "order_id",
        date_key("ordered_at_utc").alias("date_key"),
        col("user_id").alias("customer_key"),
        "order_number",
        "status",
        "currency",
        *ORDER_AMOUNTS,
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment amounts and counts by `order_id`.

    Aggregating before the join preserves the order grain and leaves one row per join key on both
    sides, regardless of how many payments an order has.
    """
    is_captured = col("status") == "captured"
    is_refunded = col("status") == "refunded"
    return payments.groupBy("order_id").agg(
        money_sum("amount", is_captured).alias("recognized_revenue"),
        money_sum("amount", is_refunded).alias("refunded_amount"),
        count("*").alias("payment_count"),
        count_if(is_captured).alias("captured_payment_count"),
        count_if(is_refunded).alias("refunded_payment_count"),
    )


def with_payment_totals(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Join payment totals to order headers, defaulting to zero for orders without payments."""
    return headers.join(totals, "order_id", "left").select(
        *headers.columns, *map(or_zero, PAYMENT_MEASURES)
    )


def fct_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order, regardless of status.

    Revenue is the sum of captured payments; refunds are reported separately.
    """
    return with_payment_totals(select_order_headers(orders), payment_totals(payments))


def fct_order_items(
    order_items: DataFrame, order_facts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per order line, with its order's keys, currency and captured-payment flag.

    Lines without a matching order are dropped.
    """
    orders = order_facts.select(
        "order_id",
        "date_key",
        "customer_key",
        "status",
        "currency",
        (col("captured_payment_count") > 0).alias("has_captured_payment"),
    )
    lines = order_items.select(
        "order_id",
        col("variant_id").alias("product_key"),
        "unit_price",
        col("qty").cast("bigint"),
        "discount",
        "line_total",
    )
    joined = (
        hot_keys.lookup(lines, orders)
        if hot_keys
        else lookup(lines, orders, "order_id")
    )
    return joined.select(*GOLD["fct_order_items"])


def build_gold_tables(silver: Tables) -> Tables:
    """Lazily build the five Gold tables from Silver views keyed by source name."""
    models = {
        "dim_customer": lambda: dim_customer(silver["users"]),
        "dim_date": lambda: dim_date(silver["orders"]),
        "dim_product": lambda: dim_product(
            silver["product_variants"], silver["products"], silver["categories"]
        ),
        "fct_orders": lambda: fct_orders(silver["orders"], silver["payments"]),
        "fct_order_items": lambda: fct_order_items(
            silver["order_items"], gold["fct_orders"]
        ),
    }
    gold = LazyTables(GOLD, lambda name: models[name]())
    return gold


def write_gold(
    spark: SparkSession,
    silver: Tables,
    write: Callable[[str, DataFrame], DataFrame],
    dimensions: Sequence[str] = DIMENSIONS,
) -> dict[str, DataFrame]:
    """Build and write both fact tables and the given `dimensions`.

    `write` must save a table and return the materialized result. `fct_order_items` is built from
    the materialized `fct_orders`, so payments are aggregated only once.
    """
    gold = build_gold_tables(silver)

    def write_table(name: str) -> DataFrame:
        return write(name, gold[name])

    jobs = {name: partial(write_table, name) for name in (*dimensions, "fct_orders")}
    jobs["huge_orders"] = lambda: find_hot_keys(silver["order_items"], ["order_id"])
    results = run_in_parallel(spark, lambda job_name: jobs[job_name](), jobs)
    lines = fct_order_items(
        silver["order_items"], results["fct_orders"], results.pop("huge_orders")
    )
    return {**results, "fct_order_items": write("fct_order_items", lines)}
