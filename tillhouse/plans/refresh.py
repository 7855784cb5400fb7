"""Incrementally refresh published Gold with source inserts, updates and deletes.

A refresh starts from the current release and the Bronze tables it was built from. It applies the
changes to Bronze, runs the standard Gold models on the affected customers, variants and orders, and
copies all other rows. The result equals a full build. It is committed atomically through a single
release record, so an interrupted refresh has no visible effect and can safely be retried.
"""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.models.gold import GOLD_INPUTS, build_gold_tables
from tillhouse.models.silver import build_silver_tables
from tillhouse.operators.joins import lookup, build_batch_key_filter
from tillhouse.session import run_in_parallel
from tillhouse.sources.changes import CHANGE_LOGS, Change
from tillhouse.sources.export import drop_secrets, with_utc_timestamps
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import ReleaseError, Warehouse
from tillhouse.tables import Tables, union_all

# Key column used to propagate each source's changes to Gold.
_SOURCE_CHANGE_KEYS = {
    "users": "user_id",
    "product_variants": "variant_id",
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
}
# (source key, Gold key) for each Gold table. The date dimension is small, so it is fully rebuilt.
_GOLD_UPSERT_KEYS = {
    "dim_customer": ("user_id", "customer_key"),
    "dim_product": ("variant_id", "product_key"),
    "fct_orders": ("order_id", "order_id"),
    "fct_order_items": ("order_id", "order_id"),
}


def refresh_gold(
    warehouse: Warehouse,
    changes: Mapping[str, Change],
    export_number: int | None = None,
) -> int:
    """Apply changes to Bronze and Gold, and return the number of the release that contains them.

    Changes with an `export_number` must arrive in order, and are skipped if already applied. Data
    quality checks are not run, but table contracts are still enforced.
    """
    if unsupported_sources := changes.keys() - CHANGE_LOGS.keys():
        raise ValueError(
            f"a change to {', '.join(sorted(unsupported_sources))} needs a full build"
        )
    record = warehouse.release_record()
    if "sources" not in record:
        raise ReleaseError("a refresh needs published Gold that was built from Bronze")
    last_applied = record.get("export_number")
    is_numbered = last_applied is not None and export_number is not None
    if is_numbered and export_number > last_applied + 1:
        raise ReleaseError(
            f"export {last_applied + 1} must be applied before export {export_number}"
        )
    if not is_numbered or export_number > last_applied:
        _publish_changes(
            warehouse, record["sources"], changes, export_number or last_applied
        )
    warehouse.align_bronze()
    return warehouse.current_release()


def _publish_changes(
    warehouse: Warehouse,
    bronze_paths: dict[str, str],
    changes: Mapping[str, Change],
    export_number: int | None,
) -> None:
    spark = warehouse.spark
    bronze = warehouse.read_bronze(bronze_paths)

    def materialize_change(source: str) -> Change:
        df = with_utc_timestamps(drop_secrets(source, changes[source].rows))
        return Change(materialize(changes[source].keys), materialize(df))

    materialized = run_in_parallel(spark, materialize_change, changes)
    updated = {
        source: change.applied_to(bronze[source])
        for source, change in materialized.items()
    }
    bronze_paths = bronze_paths | warehouse.stage_bronze(updated)
    silver = build_silver_tables(warehouse.read_bronze(bronze_paths))

    keys = {_SOURCE_CHANGE_KEYS[source] for source in materialized}
    affected_keys = run_in_parallel(
        spark, lambda key: _get_affected_keys(key, materialized, bronze), keys
    )
    filters = run_in_parallel(
        spark, lambda key: build_batch_key_filter(affected_keys[key], key), keys
    )
    filtered_silver = {
        source: filters[key](silver[source])
        for source, key in _SOURCE_CHANGE_KEYS.items()
        if key in keys
    }
    full_gold = build_gold_tables(silver)
    incremental_gold = build_gold_tables(ChainMap(filtered_silver, silver))
    published = warehouse.published("gold")
    release = warehouse.new_release()

    def stage_table(table: str) -> DataFrame:
        if table not in _GOLD_UPSERT_KEYS:
            return release.stage(table, full_gold[table])
        source_key, gold_key = _GOLD_UPSERT_KEYS[table]
        unchanged_df = lookup(
            published[table], affected_keys[source_key].toDF(gold_key), gold_key, "anti"
        )
        return release.stage(table, unchanged_df.unionByName(incremental_gold[table]))

    affected_tables = [
        table for table, sources in GOLD_INPUTS.items() if materialized.keys() & sources
    ]
    run_in_parallel(spark, stage_table, affected_tables)
    release.publish(
        sources=bronze_paths,
        export_number=export_number,
        load=warehouse.latest_load() + 1,
    )


def _get_affected_keys(
    key: str, changes: Mapping[str, Change], bronze: Tables
) -> DataFrame:
    """Return distinct `key` values of new and replaced rows. A moved payment affects two orders."""
    key_dfs = [
        df.select(key)
        for source, change in changes.items()
        if _SOURCE_CHANGE_KEYS[source] == key
        for df in (change.rows, change.replaced(bronze[source]))
    ]
    return materialize(union_all(key_dfs).distinct())
