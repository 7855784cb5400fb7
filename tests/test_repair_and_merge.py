from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import pmod

from tests.made_up_shop import corrupt_shop, generate_valid_shop, write_export
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    utc_timestamp,
    get_physical_plan,
    make_source_df,
    collect_tuples,
)
from tillhouse import Shop
from tillhouse.models.silver import conform
from tillhouse.operators import key_sets
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.plain_sql import load_statement
from tillhouse.plans.incremental import (
    IncrementalOrderFact,
    upsert_customers,
    write_change_feed,
)
from tillhouse.plans.quarantine import publish_valid_orders
from tillhouse.plans.repair import repair_sources
from tillhouse.session import settings
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.screened import store_screened
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def flawed(spark, exports):
    return Shop.open(spark, exports["flawed"])


def test_repair_preserves_all_rows_and_drops_password_hash(
    spark, exports, flawed, tmp_path
):
    repair = repair_sources(spark, flawed.sources, str(tmp_path))
    assert_matches_sql(
        repair.summary(), exports["flawed"], load_statement("source_repair_cascade")
    )
    for name in ("users", "order_items", "payments"):
        stored = repair.kept[name].unionByName(
            repair.tables[name].quarantine.drop("verdict")
        )
        assert_rows_equal(
            stored, collect_tuples(flawed.sources[name].drop("password_hash"))
        )
    assert "password_hash" not in spark.read.parquet(f"{tmp_path}/users").columns


def test_repair_matches_sql_with_duplicated_hot_keys(spark, tmp_path):
    shop = corrupt_shop(generate_valid_shop(seed=4), rate=0.01)
    for source in ("order_items", "order_status_history", "payments"):
        shop[source] += [shop[source][40]] * 200
    export = write_export(shop, tmp_path / "export")
    with settings(spark, {HOT_KEY_ROWS_CONF: "50"}):
        repair = repair_sources(
            spark, Shop.open(spark, export).sources, f"{tmp_path}/repair"
        )
    assert_matches_sql(
        repair.summary(), export, load_statement("source_repair_cascade")
    )


def test_repair_writes_rows_without_shuffle_joins(spark, flawed, tmp_path, monkeypatch):
    plans = []

    def store_screened_spy(df, *args):
        plans.append(get_physical_plan(df))
        return store_screened(df, *args)

    monkeypatch.setattr("tillhouse.plans.repair.store_screened", store_screened_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repair_sources(spark, flawed.sources, str(tmp_path))
    assert len(plans) == 16
    assert not [
        plan for plan in plans if "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    ]


def test_repair_matches_sql_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    shop = corrupt_shop(generate_valid_shop(seed=5), rate=0.02)
    shop["order_items"] += [shop["order_items"][40]] * 200
    export = write_export(shop, tmp_path / "export")
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", 0)
    with settings(spark, {HOT_KEY_ROWS_CONF: "50"}):
        repair = repair_sources(
            spark, Shop.open(spark, export).sources, f"{tmp_path}/repair"
        )
    assert_matches_sql(
        repair.summary(), export, load_statement("source_repair_cascade")
    )


def test_quarantines_entire_orders_and_orphan_rows(spark, flawed, tmp_path):
    warehouse = Warehouse.fresh(spark)
    quarantined = publish_valid_orders(warehouse, flawed.silver, str(tmp_path))
    facts = warehouse.published("gold")
    for table in ("orders", "order_items", "payments"):
        unpublished = flawed.silver[table].join(facts["fct_orders"], "order_id", "anti")
        assert_rows_equal(
            quarantined[table].select(*unpublished.columns), collect_tuples(unpublished)
        )
    orphan_payments = quarantined["payments"].join(
        quarantined["orders"], "order_id", "anti"
    )
    assert_rows_equal(orphan_payments.select("reason").distinct(), [("unknown_order",)])


def test_merge_matches_full_rebuild_after_crash_and_replay(
    spark, flawed, tmp_path, monkeypatch
):
    def merge_batch(batch_id):
        # Payments are batched independently of orders, so many arrive before their order.
        orders = flawed.silver["orders"].filter(pmod("order_id", 3) == batch_id)
        payments = flawed.silver["payments"].filter(pmod("payment_id", 3) == batch_id)
        IncrementalOrderFact(spark, str(tmp_path)).merge(batch_id, orders, payments)

    def simulate_crash(*_):
        raise InterruptedError

    merge_batch(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write", simulate_crash)
        merge_batch(1)
    for batch_id in (1, 2, 1):
        merge_batch(batch_id)
    merged = IncrementalOrderFact(spark, str(tmp_path)).read()
    assert_rows_equal(
        merged.drop("last_batch"), collect_tuples(flawed.gold["fct_orders"])
    )


def test_updated_order_retains_earlier_payments(spark, tmp_path):
    fact = IncrementalOrderFact(spark, str(tmp_path))
    capture = {"order_id": 1, "status": "captured", "amount": D(5)}
    for batch_id, (status, payments) in enumerate(
        [("paid", [capture]), ("shipped", [])]
    ):
        fact.merge(
            batch_id,
            conform(
                "orders",
                make_source_df(spark, "orders", {"order_id": 1, "status": status}),
            ),
            conform("payments", make_source_df(spark, "payments", *payments)),
        )
    merged = fact.read().select("status", "recognized_revenue", "last_batch")
    assert_rows_equal(merged, [("shipped", 5, 1)])


def test_customer_upserts_overwrite_and_are_idempotent(spark):
    warehouse = Warehouse.fresh(spark)

    def upsert(*users):
        merged = upsert_customers(
            warehouse, conform("users", make_source_df(spark, "users", *users))
        )
        return dict(collect_tuples(merged.select("customer_key", "merge_action")))

    assert upsert({"user_id": 1}, {"user_id": 2}) == {1: "inserted", 2: "inserted"}
    changes = {"user_id": 2, "deleted_at": utc_timestamp("2026-07-01")}, {"user_id": 3}
    assert upsert(*changes) == {1: "unchanged", 2: "updated", 3: "inserted"}
    assert set(upsert(*changes).values()) == {"unchanged"}
    published = warehouse.published("gold")["dim_customer"]
    assert_rows_equal(
        published.select("customer_key", "is_deleted"),
        [(1, False), (2, True), (3, False)],
    )


def test_applying_change_feed_reproduces_new_snapshot(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    snapshots = {
        date(2026, 1, 1): {1: "A", 2: "B", 3: None},
        date(2026, 1, 2): {2: "b", 3: None, 4: ""},
    }
    for day, names in snapshots.items():
        rows = [
            {"carrier_id": carrier_id, "name": name}
            for carrier_id, name in names.items()
        ]
        lake.write("carriers", make_source_df(spark, "carriers", *rows), day)
    names, expected = snapshots.values()
    for change in write_change_feed(
        lake, "carriers", *snapshots, f"{tmp_path}/feed"
    ).collect():
        if change.change_type == "deleted":
            del names[change.carrier_id]
        else:
            names[change.carrier_id] = change.new_name
    assert names == expected
