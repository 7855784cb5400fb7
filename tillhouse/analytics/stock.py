"""Stock levels over time from the ledger. Hot variants are split across tasks to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.functions.amounts import unit_sum
from tillhouse.operators.joins import lookup
from tillhouse.operators.sequences import Sequences


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Compute each variant's running balance after every movement. Null timestamps sort first."""
    ledger = movements.filter(isnotnull("variant_id")).select(
        "movement_id", "variant_id", "created_at", "quantity_delta"
    )
    sorted_movements = Sequences.of(
        ledger, ["variant_id"], ["created_at", "movement_id"]
    )
    return sorted_movements.running_sum(balance="quantity_delta").rows()


def find_stockout_intervals(movements: DataFrame) -> DataFrame:
    """Find the intervals in which a variant's balance was zero or negative.

    Movements with the same timestamp are netted into a single change.
    """
    valid_movements = movements.dropna(subset=["variant_id", "created_at"])
    net_changes = valid_movements.groupBy("variant_id", "created_at").agg(
        unit_sum("quantity_delta").alias("delta")
    )
    is_out_of_stock = col("balance") <= 0
    was_out_of_stock = (col("place") > 1) & (col("balance") - col("delta") <= 0)
    # Keep only the rows within each stockout and the restock row that ends it.
    return (
        Sequences.of(
            net_changes, ["variant_id"], ["created_at"], drawn_from=valid_movements
        )
        .running_sum(balance="delta", place=lit(1))
        .filter(is_out_of_stock | was_out_of_stock)
        .running_sum(stockout=(~was_out_of_stock).cast("int"))
        .rows()
        .groupBy("variant_id", "stockout")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max(when(~is_out_of_stock, col("created_at"))).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("stockout")
    )


def get_stock_at_order_time(
    order_items: DataFrame, orders: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return each ordered variant's stock level just before the order, with an oversold flag.

    This as-of join unions orders with the ledger and reads the running balance at each order,
    which avoids a range join between orders and all earlier movements.
    """
    order_times = orders.select("order_id", col("ordered_at").alias("at")).dropna()
    quantities = (
        order_items.filter(isnotnull("variant_id"))
        .groupBy("order_id", "variant_id")
        .agg(unit_sum("qty").alias("ordered_qty"))
    )
    ledger = movements.select(
        "movement_id", "variant_id", col("created_at").alias("at"), "quantity_delta"
    ).dropna()
    timeline = lookup(quantities, order_times, "order_id").unionByName(
        ledger, allowMissingColumns=True
    )
    variant_ids = order_items.select("variant_id").union(ledger.select("variant_id"))
    # Orders have a null movement_id, so they sort before movements with the same timestamp.
    return (
        Sequences.of(
            timeline, ["variant_id"], ["at", "movement_id", "order_id"], variant_ids
        )
        .running_sum(stock_before="quantity_delta")
        .rows()
        .filter(isnotnull("order_id"))
        .select(
            "order_id",
            "variant_id",
            col("at").alias("ordered_at"),
            "ordered_qty",
            "stock_before",
            (col("ordered_qty") > col("stock_before")).alias("is_oversold"),
        )
    )
