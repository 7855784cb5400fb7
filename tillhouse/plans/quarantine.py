"""Publish the sales facts from valid orders and quarantine invalid orders.

An order is published or quarantined together with all of its lines and payments, so the facts never
contain a partial sale.
"""

from collections import ChainMap
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr, isnull, lit, when

from tillhouse.functions.amounts import is_currency_code, unit_sum
from tillhouse.models import gold
from tillhouse.operators.joins import flag_key_exists
from tillhouse.operators.skew import find_hot_keys
from tillhouse.quality.reconciliations import expected_grand_total
from tillhouse.quality.rules import NEGATIVE_ORDER_AMOUNT
from tillhouse.session import run_in_parallel
from tillhouse.sources.storage import materialize, store
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Tables, union_all

REQUIRED_COLUMNS = ("order_number", "status", "ordered_at_utc", *gold.ORDER_AMOUNTS)


def get_quarantine_reasons(silver: Tables) -> DataFrame:
    """Return each `order_id` with its first quarantine `reason`, or null if the order is valid."""
    variant_counts = silver["order_items"].groupBy("order_id", "variant_id").count()
    line_checks = (
        flag_key_exists(
            variant_counts, silver["product_variants"], "variant_id", "is_known"
        )
        .groupBy("order_id")
        .agg(bool_and(col("is_known") & (col("count") == 1)).alias("has_sound_lines"))
    )
    payment_checks = (
        silver["payments"]
        .groupBy("order_id")
        .agg(
            bool_or((col("amount") < 0) | isnull("currency")).alias("has_bad_payment"),
            F.min("currency").alias("lowest_currency"),
            F.max("currency").alias("highest_currency"),
        )
    )
    missing_value = reduce(or_, map(isnull, REQUIRED_COLUMNS))
    invalid_total = expr(NEGATIVE_ORDER_AMOUNT) | (
        col("grand_total") != expected_grand_total()
    )
    currency_mismatch = expr(
        "lowest_currency <> currency OR highest_currency <> currency"
    )
    reason = (
        when(missing_value, "missing_value")
        .when(~col("has_customer"), "unknown_customer")
        .when(~is_currency_code("currency"), "bad_currency")
        .when(invalid_total, "bad_total")
        .when(expr("has_sound_lines IS NOT TRUE"), "bad_lines")
        .when(col("has_bad_payment") | currency_mismatch, "bad_payment")
    )
    return (
        flag_key_exists(silver["orders"], silver["users"], "user_id", "has_customer")
        .join(line_checks, "order_id", "left")
        .join(payment_checks, "order_id", "left")
        .select("order_id", reason.alias("reason"))
    )


def publish_valid_orders(
    warehouse: Warehouse,
    silver: Tables,
    quarantine_path: str,
    dimensions: Sequence[str] = gold.DIMENSIONS,
) -> Tables:
    """Publish both facts and the `dimensions` in one release, and return the quarantined rows.

    Quarantined `orders`, `order_items` and `payments` are written under the new directory
    `quarantine_path` with their order's `reason`, or with unknown_order if no order matches.
    """
    reasons = materialize(get_quarantine_reasons(silver))
    order_lookup = reasons.withColumn("has_order", lit(True))

    def write_quarantine(table: str) -> DataFrame:
        reason = when(col("has_order"), col("reason")).otherwise("unknown_order")
        hot_keys = find_hot_keys(silver[table], ["order_id"])
        df = hot_keys.lookup(silver[table], order_lookup, "left").withColumn(
            "reason", reason
        )
        return store(
            df.filter("reason IS NOT NULL").drop("has_order"),
            f"{quarantine_path}/{table}",
        )

    quarantined = run_in_parallel(
        warehouse.spark, write_quarantine, ("orders", "order_items", "payments")
    )

    release = warehouse.new_release()
    valid_orders = silver["orders"].join(quarantined["orders"], "order_id", "anti")
    gold.write_gold(
        warehouse.spark,
        ChainMap({"orders": valid_orders}, silver),
        release.stage,
        dimensions,
    )
    release.publish()
    return quarantined


def get_order_dispositions(facts: Tables, quarantined: Tables) -> DataFrame:
    """Return each stored order's `published` flag, `reason`, and line and payment counts."""
    orders = union_all(
        [
            facts["fct_orders"].selectExpr(
                "order_id", "true AS published", "NULL AS reason"
            ),
            quarantined["orders"].selectExpr(
                "order_id", "false AS published", "reason"
            ),
        ]
    )
    details = union_all(
        [
            facts["fct_orders"].selectExpr(
                "order_id", "0 AS lines", "payment_count AS payments"
            ),
            facts["fct_order_items"].selectExpr(
                "order_id", "1 AS lines", "0 AS payments"
            ),
            quarantined["orders"].selectExpr("order_id", "0 AS lines", "0 AS payments"),
            quarantined["order_items"].selectExpr(
                "order_id", "1 AS lines", "0 AS payments"
            ),
            quarantined["payments"].selectExpr(
                "order_id", "0 AS lines", "1 AS payments"
            ),
        ]
    )
    counts = details.groupBy("order_id").agg(
        unit_sum("lines").alias("line_count"),
        unit_sum("payments").alias("payment_count"),
    )
    return orders.join(counts, "order_id")
