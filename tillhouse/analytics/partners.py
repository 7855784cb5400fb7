"""Performance metrics for carriers and payment providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from tillhouse.functions.amounts import unit_sum
from tillhouse.functions.dates import seconds_between, utc_month
from tillhouse.operators.joins import lookup
from tillhouse.operators.sequences import Sequences
from tillhouse.sources.storage import materialize

OVERDUE_SECONDS = 7 * 24 * 3600


def get_parcels_with_destination(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return shipped parcels with their order's `ship_country_code` (null if no order matches)."""
    shipped = shipments.filter(isnotnull("shipped_at"))
    return lookup(
        shipped, orders.select("order_id", "ship_country_code"), "order_id", "left"
    )


def compute_delivery_times(
    shipments: DataFrame, orders: DataFrame, overdue_seconds: int = OVERDUE_SECONDS
) -> DataFrame:
    """Compute transit times and the share of overdue parcels by carrier and destination country.

    Percentiles are exact. They are computed from a cumulative histogram because Spark's exact
    percentile would hold all values for the busiest route in one task's memory.
    """
    route_keys = ["carrier_id", "ship_country_code"]
    elapsed = seconds_between("shipped_at", "delivered_at")
    histogram = materialize(
        get_parcels_with_destination(shipments, orders)
        .groupBy(*route_keys, when(elapsed >= 0, elapsed).alias("seconds"))
        .agg(count("*").alias("shipped"), count_if(elapsed >= 0).alias("delivered"))
    )
    seconds = col("seconds")
    delivered_count = F.sum("delivered")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_slower") * 100 >= col("all_delivered") * percent, seconds)
        )

    total_seconds = F.sum(seconds.cast("decimal(19,0)") * col("delivered")).cast(
        "double"
    )
    overdue_count = unit_sum("delivered", seconds > overdue_seconds)
    return (
        Sequences.of(histogram, route_keys, ["seconds"])
        .total(all_delivered="delivered")
        .running_sum(no_slower="delivered")
        .rows()
        .groupBy(*route_keys)
        .agg(
            F.sum("shipped").alias("shipped_parcels"),
            delivered_count.alias("delivered_parcels"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            try_divide(total_seconds, delivered_count).alias("mean_seconds"),
            try_divide(overdue_count, delivered_count).alias("overdue_share"),
        )
    )


def aggregate_provider_outcomes(payments: DataFrame) -> DataFrame:
    """Count payments by provider, month and outcome, with failures recovered by a later capture.

    Redelivered payment records are deduplicated.
    """
    dated_payments = payments.filter(isnotnull("created_at"))
    status = col("status")
    last_captures = (
        dated_payments.filter(status == "captured")
        .groupBy("order_id")
        .agg(F.max("created_at").alias("last_captured_at"))
    )
    attempts = dated_payments.select(
        "payment_id", "order_id", "provider", "status", "created_at"
    ).distinct()
    has_failed = status.eqNullSafe("failed")
    failures = lookup(attempts.filter(has_failed), last_captures, "order_id", "left")
    return (
        failures.unionByName(attempts.filter(~has_failed), allowMissingColumns=True)
        .groupBy("provider", utc_month("created_at").alias("payment_month"))
        .agg(
            count("*").alias("payment_count"),
            count_if(status == "captured").alias("captured_count"),
            count_if(status == "failed").alias("failed_count"),
            count_if(status == "refunded").alias("refunded_count"),
            count_if(col("last_captured_at") > col("created_at")).alias(
                "recovered_count"
            ),
        )
        .withColumn("failure_rate", col("failed_count") / col("payment_count"))
    )
