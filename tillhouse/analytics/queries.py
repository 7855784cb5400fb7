"""Metrics and reports, computed directly from an export folder or from stored data."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    carts,
    customers,
    estimates,
    orders,
    partners,
    search,
    stock,
)
from tillhouse.shop import Origin, read_tables
from tillhouse.sources.storage import new_folder, store

WORD_SEARCHES = ("product", "waterproof steel", "café")
PREFIX_SEARCHES = ("prod", "water ste", "caf")
ENGLISH_SEARCHES = (
    "product",
    "the waterproof handles",
    "folding covers for travelling",
)


def product_search(spark: SparkSession, origin: Origin) -> DataFrame:
    """Products that contain every term in a search query."""
    return search.search_products(
        *read_tables(spark, origin, "products"), WORD_SEARCHES
    )


def product_search_prefix(spark: SparkSession, origin: Origin) -> DataFrame:
    """Products that match every term in a search query by prefix."""
    (products,) = read_tables(spark, origin, "products")
    return search.search_products(products, PREFIX_SEARCHES, matching="prefix")


def product_search_stemmed(spark: SparkSession, origin: Origin) -> DataFrame:
    """Products that match every search term after stop word removal and English stemming."""
    (products,) = read_tables(spark, origin, "products")
    return search.search_products(products, ENGLISH_SEARCHES, matching="english")


def customer_value_scores(spark: SparkSession, origin: Origin) -> DataFrame:
    """Lifetime revenue and RFM (recency, frequency, monetary) scores per customer and currency."""
    return customers.compute_rfm_scores(*read_tables(spark, origin, "fct_orders"))


def customer_cohort_retention(spark: SparkSession, origin: Origin) -> DataFrame:
    """Monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(*read_tables(spark, origin, "fct_orders"))


def duplicate_customer_clusters(spark: SparkSession, origin: Origin) -> DataFrame:
    """Clusters of duplicate accounts, linked by shared email addresses and phone numbers."""
    return customers.cluster_duplicate_accounts(*read_tables(spark, origin, "users"))


def cart_conversion_funnel(spark: SparkSession, origin: Origin) -> DataFrame:
    """Monthly cart conversion and abandonment for guests and registered users."""
    return carts.compute_conversion_funnel(
        *read_tables(spark, origin, "carts", "cart_items")
    )


def abandoned_cart_recovery(spark: SparkSession, origin: Origin) -> DataFrame:
    """Each abandoned cart with the order in which its owner bought a cart item within a week."""
    tables = read_tables(spark, origin, "carts", "cart_items", "orders", "order_items")
    return carts.find_recovered_carts(*tables)


def orders_by_status(spark: SparkSession, origin: Origin) -> DataFrame:
    """The number of orders in each status."""
    return orders.orders_by_status(*read_tables(spark, origin, "orders"))


def order_status_intervals(spark: SparkSession, origin: Origin) -> DataFrame:
    """Order status history as validity intervals, for point-in-time lookups."""
    return orders.build_status_intervals(
        *read_tables(spark, origin, "order_status_history")
    )


def open_order_backlog(spark: SparkSession, origin: Origin) -> DataFrame:
    """End-of-day order counts for each open status."""
    return orders.compute_open_order_backlog(
        *read_tables(spark, origin, "order_status_history")
    )


def order_fulfilment_fact(spark: SparkSession, origin: Origin) -> DataFrame:
    """Each order's milestones from placement to delivery."""
    tables = read_tables(
        spark, origin, "orders", "payments", "shipments", "order_status_history"
    )
    return orders.build_fulfilment_milestones(*tables)


def carrier_delivery_times(spark: SparkSession, origin: Origin) -> DataFrame:
    """Transit times and the share of overdue parcels by carrier and destination country."""
    return partners.compute_delivery_times(
        *read_tables(spark, origin, "shipments", "orders")
    )


def payment_provider_outcomes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Each provider's monthly failure rate and count of failures recovered by a later capture."""
    return partners.aggregate_provider_outcomes(*read_tables(spark, origin, "payments"))


def stock_running_balance(spark: SparkSession, origin: Origin) -> DataFrame:
    """The stock ledger with each variant's balance after every movement."""
    return stock.compute_running_balance(
        *read_tables(spark, origin, "inventory_movements")
    )


def stockout_intervals(spark: SparkSession, origin: Origin) -> DataFrame:
    """The intervals in which a variant was out of stock."""
    return stock.find_stockout_intervals(
        *read_tables(spark, origin, "inventory_movements")
    )


def stock_at_order_time(spark: SparkSession, origin: Origin) -> DataFrame:
    """The stock level of each ordered variant at order time, to detect overselling."""
    tables = read_tables(spark, origin, "order_items", "orders", "inventory_movements")
    return stock.get_stock_at_order_time(*tables)


def approx_distinct_buyers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Approximate distinct buyers per category by month, year and all time.

    Estimates are computed from stored monthly sketches.
    """
    tables = read_tables(
        spark, origin, "order_items", "orders", "product_variants", "products"
    )
    sketches = store(
        estimates.buyer_sketches(*tables), new_folder(spark, "buyer_sketches")
    )
    return estimates.estimate_distinct_buyers(sketches)


def approx_ticket_quantiles(spark: SparkSession, origin: Origin) -> DataFrame:
    """Approximate median and upper percentiles of order value, by currency and month."""
    return estimates.estimate_ticket_quantiles(
        *read_tables(spark, origin, "fct_orders")
    )


def approx_heavy_variants(spark: SparkSession, origin: Origin) -> DataFrame:
    """The most frequent variants (heavy hitters) in the stock ledger, with approximate counts."""
    return estimates.find_heavy_hitter_variants(
        *read_tables(spark, origin, "inventory_movements")
    )
