"""Reconcile amounts and quantities that are recorded in two places. Each reconciliation returns
the mismatches, with both values and their difference. All arithmetic is exact.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.functions.amounts import money_sum, or_zero, unit_sum
from tillhouse.operators.joins import lookup
from tillhouse.schemas import MONEY_SUM

# Line totals are rounded independently, so an order may differ by this much per line.
ROUNDING_TOLERANCE_PER_LINE = Decimal("0.01")


def expected_grand_total() -> Column:
    """Return subtotal minus discount plus shipping, or null if any component is null."""
    return col("subtotal") - col("discount_total") + col("shipping_total")


def find_order_total_mismatches(orders_df: DataFrame) -> DataFrame:
    """Return source orders or order facts whose grand total differs from the expected total."""
    expected_total = expected_grand_total()
    return orders_df.filter(col("grand_total") != expected_total).select(
        "order_id",
        "currency",
        "grand_total",
        expected_total.cast(MONEY_SUM).alias("expected_total"),
        (col("grand_total") - expected_total).cast(MONEY_SUM).alias("difference"),
    )


def find_line_total_mismatches(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders whose line sum is not within rounding tolerance of subtotal minus discount."""
    line_sums_df = lines_df.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("line_total").cast(MONEY_SUM).alias("line_sum"),
    )
    expected_sum = (col("subtotal") - col("discount_total")).cast(MONEY_SUM)
    return (
        line_sums_df.join(
            orders_df.select("order_id", expected_sum.alias("expected_sum")), "order_id"
        )
        .withColumn("difference", col("line_sum") - col("expected_sum"))
        .filter(F.abs("difference") > col("line_count") * ROUNDING_TOLERANCE_PER_LINE)
    )


def find_captured_revenue_mismatches(
    order_facts_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return currencies whose recognized revenue differs from their captured payments.

    A missing side is treated as 0. Null currencies are handled by the currency audit.
    """
    revenue_df = order_facts_df.select("currency", "recognized_revenue")
    captured_df = payments_df.filter(col("status") == "captured").select(
        "currency", "amount"
    )
    return (
        revenue_df.unionByName(captured_df, allowMissingColumns=True)
        .filter(col("currency").isNotNull())
        .groupBy("currency")
        .agg(
            money_sum("recognized_revenue").alias("gold_revenue"),
            money_sum("amount").alias("captured_amount"),
        )
        .withColumn("difference", col("gold_revenue") - col("captured_amount"))
        .filter(col("difference") != 0)
    )


def find_order_payment_mismatches(order_facts_df: DataFrame) -> DataFrame:
    """Return overcharged or undercharged orders, comparing captured payments to the grand total.

    Unlike source verification, this allows the total to be split across multiple captures.
    """
    difference = col("recognized_revenue") - col("grand_total")
    return order_facts_df.filter(
        (col("captured_payment_count") > 0) & (difference != 0)
    ).select(
        "order_id",
        "currency",
        when(difference > 0, "overcharged").otherwise("undercharged").alias("problem"),
        "grand_total",
        "recognized_revenue",
        "refunded_amount",
        difference.alias("difference"),
    )


def find_stock_ledger_mismatches(
    inventory_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Return variants whose stock on hand differs from the sum of their movements (0 if none)."""
    ledger_df = movements_df.groupBy("variant_id").agg(
        F.sum("quantity_delta").alias("ledger_quantity")
    )
    return (
        inventory_df.join(ledger_df, "variant_id", "left")
        .select("variant_id", "quantity_on_hand", or_zero("ledger_quantity"))
        .withColumn("difference", col("quantity_on_hand") - col("ledger_quantity"))
        .filter(col("difference") != 0)
    )


def find_sale_posting_mismatches(
    orders_df: DataFrame,
    lines_df: DataFrame,
    payments_df: DataFrame,
    movements_df: DataFrame,
) -> DataFrame:
    """Return (order, variant) pairs whose paid quantity differs from the ledger's sale postings.

    Refunded orders count as paid here because their items were still deducted from inventory.
    """
    settled_df = payments_df.filter(col("status").isin("captured", "refunded"))
    paid_orders_df = orders_df.select("order_id").join(
        settled_df.select("order_id").distinct(), "order_id"
    )
    paid_lines_df = lookup(
        lines_df.select("order_id", "variant_id", "qty"),
        paid_orders_df,
        "order_id",
        "semi",
    )
    sale_postings_df = movements_df.filter(col("reason") == "sale").select(
        "order_id", "variant_id", "quantity_delta"
    )
    return (
        paid_lines_df.unionByName(sale_postings_df, allowMissingColumns=True)
        .filter(col("order_id").isNotNull() & col("variant_id").isNotNull())
        .groupBy("order_id", "variant_id")
        .agg(
            unit_sum("qty").alias("ordered_qty"),
            (-unit_sum("quantity_delta")).alias("posted_qty"),
        )
        .withColumn("difference", col("ordered_qty") - col("posted_qty"))
        .filter(col("difference") != 0)
    )
