"""Order lifecycle analytics: current status, status history, milestones and backlog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.amounts import money_sum, or_zero
from tillhouse.functions.dates import explode_days, seconds_between, utc_date
from tillhouse.operators.sequences import Sequences
from tillhouse.schemas import MONEY

OPEN_STATUSES = ("pending", "paid", "processing", "shipped")


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per status, sorted by descending count."""
    counts = orders.groupBy("status").agg(count("*").alias("order_count"))
    return counts.orderBy(desc("order_count"), "status")


def aggregate_order_totals(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count orders and sum their grand totals per group and currency.

    The lake stores amounts as doubles, so they are cast back to decimal before summing.
    """
    return (
        orders.withColumn("grand_total", col("grand_total").cast(MONEY))
        .groupBy(*by, "currency")
        .agg(
            count("*").alias("order_count"),
            money_sum("grand_total").alias("grand_total"),
        )
    )


def build_status_intervals(history: DataFrame) -> DataFrame:
    """Build contiguous, versioned validity intervals (SCD Type 2) for each order's status."""
    changes = _get_valid_status_changes(history)
    return (
        Sequences.of(
            changes.distinct(), ["order_id"], ["changed_at", "history_id"], changes
        )
        .previous(status_before="status")
        .filter(~col("status").eqNullSafe(col("status_before")))
        .running_sum(version_number=lit(1))
        .following(valid_to="changed_at")
        .rows()
        .select(
            "order_id",
            col("version_number").cast("int"),
            "status",
            col("changed_at").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def compute_open_order_backlog(
    history: DataFrame, statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Count the orders in each open status at the end of each day.

    The backlog is a running sum of entries minus exits, which avoids exploding each order into
    one row per open day. Each window partition holds at most one row per calendar day.
    """
    daily_transitions = (
        _get_valid_status_changes(history)
        .groupBy("order_id", utc_date("changed_at").alias("day"))
        .agg(max_by("status", struct("changed_at", "history_id")).alias("entered"))
        .withColumn(
            "left", lag("entered").over(Window.partitionBy("order_id").orderBy("day"))
        )
    )
    net_changes = [
        struct(
            lit(status).alias("status"),
            (
                count_if(col("entered") == status) - count_if(col("left") == status)
            ).alias("net"),
        )
        for status in statuses
    ]
    daily_net_changes = daily_transitions.groupBy("day").agg(
        array(*net_changes).alias("flows")
    )
    window = Window.partitionBy("status").orderBy("day")
    return (
        daily_net_changes.select("day", inline("flows"))
        .withColumns(
            {"open_orders": F.sum("net").over(window), "next": lead("day").over(window)}
        )
        .select(
            explode_days("day", col("next")).alias("backlog_date"),
            "status",
            "open_orders",
        )
    )


def build_fulfilment_milestones(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each order's paid, shipped, delivered and cancelled timestamps, with lead times.

    An order counts as delivered only when all of its parcels have been delivered.
    """
    first_captures = (
        payments.filter(col("status") == "captured")
        .groupBy("order_id")
        .agg(F.min("created_at").alias("paid_at"))
    )
    all_delivered = count("delivered_at") == count("*")
    shipment_summary = shipments.groupBy("order_id").agg(
        F.min("shipped_at").alias("shipped_at"),
        when(all_delivered, F.max("delivered_at")).alias("delivered_at"),
        count("*").alias("parcel_count"),
    )
    cancellations = (
        history.filter(col("status") == "cancelled")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("cancelled_at"))
    )
    return (
        orders.join(first_captures, "order_id", "left")
        .join(shipment_summary, "order_id", "left")
        .join(cancellations, "order_id", "left")
        .select(
            "order_id",
            "status",
            "ordered_at",
            "paid_at",
            "shipped_at",
            "delivered_at",
            "cancelled_at",
            or_zero("parcel_count"),
            seconds_between("ordered_at", "paid_at").alias("seconds_to_pay"),
            seconds_between("ordered_at", "shipped_at").alias("seconds_to_ship"),
            seconds_between("ordered_at", "delivered_at").alias("seconds_to_deliver"),
        )
    )


def _get_valid_status_changes(history: DataFrame) -> DataFrame:
    required_columns = ["order_id", "status", "changed_at"]
    return history.select("history_id", *required_columns).dropna(
        subset=required_columns
    )
