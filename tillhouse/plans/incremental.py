"""Update Gold tables incrementally between full builds by upserting changed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillhouse.models import gold
from tillhouse.operators.changes import compute_change_feed
from tillhouse.operators.joins import build_batch_key_filter
from tillhouse.schemas import GOLD, record_key
from tillhouse.sources.batches import AppendTable, UpsertTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import materialize, store
from tillhouse.sources.warehouse import Warehouse


class IncrementalOrderFact:
    """The order fact table, with each order's `last_batch`, fed by Silver batches numbered from 0.

    Payment totals are persisted per batch, including those for orders that have not arrived yet.
    Each batch recomputes only the affected orders, using all their payment totals and the same
    logic as the full build, so the table always matches a full rebuild.
    """

    def __init__(self, spark: SparkSession, path: str):
        fact_schema = {**GOLD["fct_orders"], "last_batch": "int"}
        totals_schema = {
            name: fact_schema[name] for name in ("order_id", *gold.PAYMENT_MEASURES)
        }
        self._totals = AppendTable(
            spark, f"{path}/payment_totals", totals_schema, ["order_id"]
        )
        self._fact = UpsertTable(spark, f"{path}/fct_orders", fact_schema, ["order_id"])

    def merge(self, batch_id: int, orders: DataFrame, payments: DataFrame) -> None:
        """Merge new or changed orders and new payments. Idempotent and safe to retry on failure."""
        if self._fact.has(batch_id):
            return
        self._totals.write(batch_id, gold.payment_totals(payments))
        payment_keys = self._totals.read_batch(batch_id).select("order_id")
        key_filter = build_batch_key_filter(
            orders.select("order_id").union(payment_keys), "order_id"
        )

        new_headers = gold.select_order_headers(orders)
        stored_headers = self._fact.read(only=key_filter).select(*new_headers.columns)
        headers = new_headers.unionByName(
            stored_headers.join(new_headers, "order_id", "anti")
        )
        totals = (
            self._totals.read(only=key_filter)
            .groupBy("order_id")
            .agg(*(F.sum(name).alias(name) for name in gold.PAYMENT_MEASURES))
        )
        updates = gold.with_payment_totals(headers, totals)
        self._fact.write(batch_id, updates.withColumn("last_batch", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the fact table as of the last merged batch."""
        return self._fact.read()


def upsert_customers(warehouse: Warehouse, changed_users: DataFrame) -> DataFrame:
    """Upsert changed Silver users into the published customer dimension as a new release.

    Returns the new dimension with each row's `merge_action`: inserted, updated or unchanged.
    """
    updates = materialize(gold.dim_customer(changed_users))
    current_dim = warehouse.published("gold").get("dim_customer", updates.limit(0))
    release = warehouse.new_release()
    merged_dim = release.stage(
        "dim_customer",
        current_dim.join(updates, "customer_key", "anti").unionByName(updates),
    )
    release.publish()

    matched = current_dim.transform(build_batch_key_filter(updates, "customer_key"))
    actions = compute_change_feed(matched, updates, "customer_key").select(
        "customer_key", "change_type"
    )
    return merged_dim.join(materialize(actions), "customer_key", "left").select(
        *merged_dim.columns,
        coalesce("change_type", lit("unchanged")).alias("merge_action"),
    )


def write_change_feed(
    lake: Lake, source: str, old_day: date, new_day: date, output_path: str
) -> DataFrame:
    """Write the change feed between two daily snapshots of a source to a new directory.

    The source's first column must be its key.
    """
    feed = compute_change_feed(
        lake.read(source, old_day), lake.read(source, new_day), record_key(source)
    )
    return store(feed, output_path)
