"""Read-only integrity checks on the operational tables. They do not require a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.operators.profiles import count_rows_by_table
from tillhouse.quality import reconciliations
from tillhouse.tables import Tables, union_all

# The order statuses that the shop sets only once an order is paid.
PAID_STATUSES = ("paid", "processing", "shipped", "delivered")


def find_orders_without_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders with no line items, regardless of status."""
    return orders_df.join(lines_df.select("order_id").distinct(), "order_id", "anti")


def find_orders_without_full_payment(
    orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return orders marked as paid for which no single captured payment equals the grand total."""
    captured_df = (
        payments_df.filter(col("status") == "captured")
        .select("order_id", col("amount").alias("grand_total"))
        .distinct()
    )
    paid_orders_df = orders_df.filter(col("status").isin(*PAID_STATUSES))
    return paid_orders_df.join(captured_df, ["order_id", "grand_total"], "anti")


def find_orders_without_shipment(
    orders_df: DataFrame, shipments_df: DataFrame
) -> DataFrame:
    """Return delivered orders with no shipment record."""
    delivered_df = orders_df.filter(col("status") == "delivered")
    return delivered_df.join(
        shipments_df.select("order_id").distinct(), "order_id", "anti"
    )


def find_incomplete_orders(sources: Tables) -> DataFrame:
    """Return one row per order and `problem`: no_lines, no_full_payment or no_shipment."""
    orders_df = sources["orders"]
    orders_by_problem = {
        "no_lines": find_orders_without_lines(orders_df, sources["order_items"]),
        "no_full_payment": find_orders_without_full_payment(
            orders_df, sources["payments"]
        ),
        "no_shipment": find_orders_without_shipment(orders_df, sources["shipments"]),
    }
    return union_all(
        df.select("order_id", lit(problem).alias("problem"), "status")
        for problem, df in orders_by_problem.items()
    )


def find_status_history_mismatches(
    orders_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return orders with no status history, or whose status differs from the latest record."""
    # Structs compare field by field with nulls first, so a null timestamp sorts as the earliest.
    latest_status_df = history_df.groupBy("order_id").agg(
        F.max(struct("changed_at", "history_id", "status")).alias("last")
    )
    problem = when(col("last").isNull(), "no_history").when(
        ~col("status").eqNullSafe(col("last.status")), "status_differs"
    )
    return (
        orders_df.join(latest_status_df, "order_id", "left")
        .select(
            "order_id",
            problem.alias("problem"),
            col("status").alias("order_status"),
            col("last.status").alias("history_status"),
            "last.changed_at",
        )
        .filter(col("problem").isNotNull())
    )


def verify_sources(sources: Tables) -> DataFrame:
    """Count the `mismatches` for each of the six integrity checks. All are 0 for valid data."""
    orders_df = sources["orders"]
    lines_df = sources["order_items"]
    violations_by_check = {
        "inventory_ledger": reconciliations.find_stock_ledger_mismatches(
            sources["inventory"], sources["inventory_movements"]
        ),
        "grand_total": reconciliations.find_order_total_mismatches(orders_df),
        "line_totals": reconciliations.find_line_total_mismatches(orders_df, lines_df),
        "orders_have_lines": find_orders_without_lines(orders_df, lines_df),
        "fulfilled_orders_paid": find_orders_without_full_payment(
            orders_df, sources["payments"]
        ),
        "delivered_orders_shipped": find_orders_without_shipment(
            orders_df, sources["shipments"]
        ),
    }
    return count_rows_by_table(violations_by_check).toDF("check_name", "mismatches")
