"""Queries that compute each Silver view and Gold table directly from an export directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import Origin, Shop, read_tables


def stg_users(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return user accounts with contact details, excluding the password hash."""
    return Shop.open(spark, origin).silver["users"]


def stg_addresses(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the saved addresses for each account."""
    return Shop.open(spark, origin).silver["addresses"]


def stg_categories(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the category tree as an adjacency list."""
    return Shop.open(spark, origin).silver["categories"]


def stg_products(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the product catalog, with JSON attributes and search text passed through unchanged."""
    return Shop.open(spark, origin).silver["products"]


def stg_product_variants(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return sellable variants with their exact list prices."""
    return Shop.open(spark, origin).silver["product_variants"]


def stg_product_images(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return product images with their display order within each product."""
    return Shop.open(spark, origin).silver["product_images"]


def stg_inventory(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return on-hand and reserved stock as recorded by the source system."""
    return Shop.open(spark, origin).silver["inventory"]


def stg_carriers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return shipping carriers."""
    return Shop.open(spark, origin).silver["carriers"]


def stg_carts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return shopping carts. Guest carts have no user."""
    return Shop.open(spark, origin).silver["carts"]


def stg_cart_items(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the line items in each cart."""
    return Shop.open(spark, origin).silver["cart_items"]


def stg_orders(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders with exact amounts and the shipping address at order time."""
    return Shop.open(spark, origin).silver["orders"]


def stg_order_items(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return order lines with the name, price and discount at the time of sale."""
    return Shop.open(spark, origin).silver["order_items"]


def stg_order_status_history(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return all order status changes."""
    return Shop.open(spark, origin).silver["order_status_history"]


def stg_payments(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return payment attempts and refunds with exact amounts."""
    return Shop.open(spark, origin).silver["payments"]


def stg_shipments(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return shipments with their shipping and delivery timestamps."""
    return Shop.open(spark, origin).silver["shipments"]


def stg_inventory_movements(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the ledger of inventory movements with signed quantities."""
    return Shop.open(spark, origin).silver["inventory_movements"]


def dim_customer(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the current-state customer dimension, excluding direct PII."""
    return read_tables(spark, origin, "dim_customer")[0]


def dim_date(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the date dimension, covering the UTC dates on which orders were placed."""
    return read_tables(spark, origin, "dim_date")[0]


def dim_product(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each sellable variant with its product and direct category."""
    return read_tables(spark, origin, "dim_product")[0]


def fct_orders(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each order with its captured and refunded totals and payment counts."""
    return read_tables(spark, origin, "fct_orders")[0]


def fct_order_items(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return order lines with the order's date, customer, status, currency and capture flag."""
    return read_tables(spark, origin, "fct_order_items")[0]
