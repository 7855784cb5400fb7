"""Streaming jobs for order status changes and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.amounts import unit_sum
from tillhouse.operators.joins import flag_key_exists, lookup, build_batch_key_filter
from tillhouse.quality.rules import LINE_OUT_OF_RANGE
from tillhouse.schemas import SOURCES
from tillhouse.sources.batches import AppendTable, UpsertTable
from tillhouse.streaming.jobs import StreamJob, foreach_cached_batch, upsert_changes


class LatestOrderStatus(StreamJob):
    """Upsert each order's latest status. Late-arriving older changes never overwrite it."""

    sources = ("order_status_history",)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        columns = {
            "order_id": "bigint",
            "history_id": "bigint",
            "status": "string",
            "changed_at": "timestamp",
            "first_changed_at": "timestamp",
        }
        self.statuses = UpsertTable(spark, f"{target}/statuses", columns, ["order_id"])

    def writer(self, status_history: DataFrame) -> DataStreamWriter:
        # Max and min are unaffected by duplicates and arrival order.
        latest_df = (
            status_history.filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(
                F.max(struct("changed_at", "history_id", "status")).alias("latest"),
                F.min("changed_at").alias("first_changed_at"),
            )
            .select("order_id", "latest.*", "first_changed_at")
        )
        return upsert_changes(latest_df, self.statuses)

    def read(self) -> DataFrame:
        return self.statuses.read()


class OrderLineValidation(StreamJob):
    """Append valid order lines to `accepted`, and invalid ones to `quarantine` with their outcome.

    `orders` and `variants` are static snapshots: a run sees only the rows present at load time.
    """

    sources = ("order_items",)

    def __init__(
        self, spark: SparkSession, target: str, orders: DataFrame, variants: DataFrame
    ):
        super().__init__(spark, target)
        self.orders = orders
        self.variants = variants
        line_schema = SOURCES["order_items"]
        self.accepted = AppendTable(
            spark, f"{target}/accepted", line_schema, ["order_id"]
        )
        self.quarantine = AppendTable(
            spark,
            f"{target}/quarantine",
            {**line_schema, "outcome": "string"},
            ["order_id"],
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return foreach_cached_batch(lines, self._route)

    def read(self) -> DataFrame:
        accepted_df = self.accepted.read().withColumn("outcome", lit("accepted"))
        return accepted_df.unionByName(self.quarantine.read())

    def summary(self) -> DataFrame:
        """Return the line count, distinct order count and total units per validation outcome."""
        return (
            self.read()
            .groupBy("outcome")
            .agg(
                count("*").alias("line_count"),
                count_distinct("order_id").alias("order_count"),
                unit_sum("qty").alias("units"),
            )
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.orders.transform(build_batch_key_filter(batch_df, "order_id"))
        variants = self.variants.transform(
            build_batch_key_filter(batch_df, "variant_id")
        )
        classified_df = classify_order_lines(batch_df, orders, variants)
        self.quarantine.write(batch_id, classified_df.filter("outcome <> 'accepted'"))
        # Anti-join against the committed quarantine batch so a line cannot end up in both tables
        # if its order arrives while the job is down between the two writes.
        join_keys = ["order_id", "variant_id"]
        unmatched_df = (
            self.quarantine.read_batch(batch_id)
            .filter("outcome <> 'out_of_range'")
            .select(join_keys)
        )
        in_range_df = batch_df.dropna(subset=join_keys).filter(
            f"({LINE_OUT_OF_RANGE}) IS NOT TRUE"
        )
        self.accepted.write(
            batch_id, lookup(in_range_df, unmatched_df.distinct(), join_keys, "anti")
        )


def classify_order_lines(
    lines: DataFrame, orders: DataFrame, variants: DataFrame
) -> DataFrame:
    """Add an `outcome` column with each line's first failed validation rule, or "accepted"."""
    flagged_df = flag_key_exists(lines, orders, "order_id", "has_order")
    flagged_df = flag_key_exists(flagged_df, variants, "variant_id", "has_variant")
    outcome = (
        when(~col("has_order"), "unknown_order")
        .when(isnull("variant_id"), "missing_variant")
        .when(~col("has_variant"), "unknown_variant")
        .when(expr(LINE_OUT_OF_RANGE), "out_of_range")
        .otherwise("accepted")
    )
    return flagged_df.select(*lines.columns, outcome.alias("outcome"))
