"""Queries that backfill each streaming job from an export folder and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import Origin, Shop
from tillhouse.sources.storage import new_folder
from tillhouse.streaming.carts import CartSessions
from tillhouse.streaming.orders import LatestOrderStatus, OrderLineValidation
from tillhouse.streaming.payments import CapturedRevenue, OrderPaymentMatch
from tillhouse.streaming.replay import replay
from tillhouse.streaming.stock import MovementIngest, StockLevels


def stream_bronze_ingest(spark: SparkSession, origin: Origin) -> DataFrame:
    """Ingest each stock movement into the lake exactly once, partitioned by date."""
    job = MovementIngest(spark, new_folder(spark, "movement_ingest"))
    # Replay in event-time order so each file spans only a few days, as it does in production.
    landing_path = new_folder(spark, "landing")
    return replay(
        job, Shop.open(spark, origin).sources, landing_path, order_by="created_at"
    )


def stream_stock_levels(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each variant's current stock level and sold-out flag."""
    sources = Shop.open(spark, origin).sources
    job = StockLevels(spark, new_folder(spark, "stock_levels"), sources["inventory"])
    return replay(job, sources, new_folder(spark, "landing"))


def stream_captured_revenue(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return captured and refunded totals of deduplicated payments by date and currency."""
    job = CapturedRevenue(spark, new_folder(spark, "captured_revenue"))
    return replay(job, Shop.open(spark, origin).sources, new_folder(spark, "landing"))


def stream_order_payment_match(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each order with any payments captured within three days of it being placed."""
    job = OrderPaymentMatch(spark, new_folder(spark, "order_payment_match"))
    return replay(job, Shop.open(spark, origin).sources, new_folder(spark, "landing"))


def stream_order_status_upsert(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each order's latest status from out-of-order change events."""
    job = LatestOrderStatus(spark, new_folder(spark, "order_status"))
    return replay(job, Shop.open(spark, origin).sources, new_folder(spark, "landing"))


def stream_order_line_validation(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return counts of accepted and quarantined order lines by validation outcome."""
    sources = Shop.open(spark, origin).sources
    target = new_folder(spark, "line_validation")
    job = OrderLineValidation(
        spark, target, sources["orders"], sources["product_variants"]
    )
    replay(job, sources, new_folder(spark, "landing"))
    return job.summary()


def stream_cart_sessions(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the shopping sessions for each cart."""
    job = CartSessions(spark, new_folder(spark, "cart_sessions"))
    return replay(job, Shop.open(spark, origin).sources, new_folder(spark, "landing"))
