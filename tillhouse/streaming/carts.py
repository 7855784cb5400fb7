"""Sessionization of the add-to-cart event stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.amounts import unit_sum
from tillhouse.functions.dates import MICROS_PER_MINUTE, micros_between
from tillhouse.operators.joins import build_batch_key_filter
from tillhouse.sources.batches import UpsertTable
from tillhouse.streaming.jobs import StreamJob, foreach_cached_batch

IDLE_MINUTES = 30


class CartSessions(StreamJob):
    """Sessionize add-to-cart events per cart, splitting on gaps longer than `idle_minutes`.

    A late event may merge two stored sessions. `session_window` could only handle that by delaying
    output or rewriting all sessions, so each batch instead replaces the sessions of affected carts.
    """

    sources = ("cart_items",)

    def __init__(
        self, spark: SparkSession, target: str, idle_minutes: int = IDLE_MINUTES
    ):
        super().__init__(spark, target)
        self.idle_micros = idle_minutes * MICROS_PER_MINUTE
        columns = {
            "cart_id": "bigint",
            "started_at": "timestamp",
            "ended_at": "timestamp",
            "line_count": "bigint",
            "units": "bigint",
        }
        self.sessions = UpsertTable(spark, f"{target}/sessions", columns, ["cart_id"])

    def writer(self, cart_items: DataFrame) -> DataStreamWriter:
        events = cart_items.dropna(subset=["cart_id", "created_at"]).select(
            "cart_id",
            col("created_at").alias("started_at"),
            col("created_at").alias("ended_at"),
            lit(1).alias("line_count"),
            col("qty").alias("units"),
        )
        return foreach_cached_batch(events, self._extend_sessions)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _extend_sessions(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.sessions.read(
            only=build_batch_key_filter(batch_df, "cart_id")
        )
        self.sessions.write(
            batch_id,
            merge_sessions(existing_df.unionByName(batch_df), self.idle_micros),
        )


def merge_sessions(partial_sessions: DataFrame, idle_micros: int) -> DataFrame:
    """Merge each cart's partial sessions that overlap or are at most `idle_micros` apart.

    Rows that start in the same `idle_micros`-wide time bucket always share a session. Aggregating
    them first bounds each window partition by the cart's time span rather than its row count.
    """
    time_bucket = floor(unix_micros("started_at") / idle_micros)
    cart_window = Window.partitionBy("cart_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        cart_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed_df = _aggregate_sessions(partial_sessions, time_bucket).withColumn(
        "opens_session", micros_between(prev_max_end, "started_at") > idle_micros
    )
    return _aggregate_sessions(bucketed_df, count_if("opens_session").over(cart_window))


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("together", group_key)
        .groupBy("cart_id", "together")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            unit_sum("line_count").alias("line_count"),
            unit_sum("units").alias("units"),
        )
        .drop("together")
    )
