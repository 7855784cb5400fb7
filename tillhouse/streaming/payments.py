"""Streaming jobs for payments. Rows with the same payment_id are redeliveries of one payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, current_timestamp, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.amounts import money_sum
from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from tillhouse.operators.joins import lookup, build_batch_key_filter
from tillhouse.schemas import MONEY, MONEY_SUM
from tillhouse.sources.batches import AppendTable, UpsertTable
from tillhouse.streaming.jobs import StreamJob, upsert_changes

MATCH_WINDOW_HOURS = 72


class CapturedRevenue(StreamJob):
    """Maintain captured and refunded totals by payment date and currency.

    Duplicates can arrive arbitrarily late, so the state retains the ID of every counted payment.
    """

    sources = ("payments",)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        columns = {
            "payment_date": "date",
            "currency": "string",
            "captured_amount": MONEY_SUM,
            "refunded_amount": MONEY_SUM,
            "captured_count": "bigint",
            "refunded_count": "bigint",
        }
        self.totals = UpsertTable(
            spark, f"{target}/totals", columns, ["payment_date", "currency"]
        )

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        # Unlike `dropDuplicates`, an aggregation deduplicates before the shuffle. The current
        # timestamp is fixed per batch, even on retry, so it identifies which batches saw a row.
        is_eligible = isnotnull("created_at") & col("status").isin(
            "captured", "refunded"
        )
        deduplicated_df = (
            payments.filter(is_eligible)
            .withColumns(
                {"payment_date": utc_date("created_at"), "seen_at": current_timestamp()}
            )
            .groupBy("payment_id", "payment_date", "currency", "status", "amount")
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )
        return upsert_changes(deduplicated_df, self.totals, self._add_to_totals)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _add_to_totals(self, payments: DataFrame) -> DataFrame:
        is_captured = col("status") == "captured"
        is_refunded = col("status") == "refunded"
        keys = self.totals.keys
        increments_df = (
            payments.filter("is_new")
            .groupBy(*keys, "is_new")
            .agg(
                money_sum("amount", is_captured).alias("captured_amount"),
                money_sum("amount", is_refunded).alias("refunded_amount"),
                count_if(is_captured).alias("captured_count"),
                count_if(is_refunded).alias("refunded_count"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in self.totals.columns if name not in keys
        ]
        return (
            increments_df.unionByName(self.totals.read(), allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*sum_exprs, bool_or("is_new").alias("has_changed"))
            .filter("has_changed")
            .drop("has_changed")
        )


class OrderPaymentMatch(StreamJob):
    """Left join each order to payments captured up to `within_hours` after it was placed.

    A stream-stream outer join would need a watermark, which drops late rows and delays the newest
    orders. Instead, both sides are appended to an event log and each batch rejoins affected orders.
    """

    sources = ("orders", "payments")

    def __init__(
        self, spark: SparkSession, target: str, within_hours: int = MATCH_WINDOW_HOURS
    ):
        super().__init__(spark, target)
        self.within_hours = within_hours
        columns = {
            "order_id": "bigint",
            "ordered_at": "timestamp",
            "payment_id": "bigint",
            "amount": MONEY,
            "paid_at": "timestamp",
        }
        self.events = AppendTable(spark, f"{target}/events", columns, ["order_id"])
        self.matches = UpsertTable(spark, f"{target}/matches", columns, ["order_id"])

    def writer(self, orders: DataFrame, payments: DataFrame) -> DataStreamWriter:
        order_events = orders.select("order_id", "ordered_at").dropna()
        capture_events = (
            payments.filter(col("status") == "captured")
            .select(
                "order_id", "payment_id", "amount", col("created_at").alias("paid_at")
            )
            .dropna(subset=["order_id", "paid_at"])
        )
        events = order_events.unionByName(capture_events, allowMissingColumns=True)
        return events.writeStream.foreachBatch(self._rematch)

    def read(self) -> DataFrame:
        return self.matches.read()

    def _rematch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.write(batch_id, batch_df.distinct())
        key_filter = build_batch_key_filter(
            self.events.read_batch(batch_id), "order_id"
        )
        events = self.events.read(only=key_filter)
        orders = events.select("order_id", "ordered_at").dropna().distinct()
        captures = events.filter(isnotnull("paid_at")).drop("ordered_at").distinct()
        delay_micros = micros_between("ordered_at", "paid_at")
        matched_df = lookup(captures, orders, "order_id").filter(
            delay_micros.between(0, self.within_hours * MICROS_PER_HOUR)
        )
        unmatched_df = orders.join(
            matched_df.select("order_id").distinct(), "order_id", "anti"
        )
        self.matches.write(
            batch_id, matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        )
