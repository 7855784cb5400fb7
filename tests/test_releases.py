"""Test refresh, rollback and reporting for published Gold releases, and comparisons across runs."""

from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tests.support import assert_rows_equal, make_source_df, collect_tuples
from tillhouse import Shop
from tillhouse.models.gold import GOLD_SOURCES
from tillhouse.plans.build import rebuild_gold
from tillhouse.plans.refresh import refresh_gold
from tillhouse.plans.reruns import count_row_changes
from tillhouse.quality import checks
from tillhouse.quality.trend import compute_failure_trend
from tillhouse.session import create_small_df
from tillhouse.sources.changes import Change
from tillhouse.sources.warehouse import ReleaseError, Warehouse
from tillhouse.tables import union_all


def build_test_warehouse(spark, sources):
    warehouse = Warehouse.fresh(spark)
    warehouse.load_bronze({name: sources[name] for name in GOLD_SOURCES})
    rebuild_gold(warehouse)
    return warehouse


def stop(*_args, **_kwargs):
    raise InterruptedError


def test_reassigned_payment_updates_both_orders_and_can_be_rolled_back(spark):
    def make_payment_df(order_id):
        record = {
            "payment_id": 1,
            "order_id": order_id,
            "status": "captured",
            "amount": D(5),
        }
        return make_source_df(spark, "payments", record)

    def get_revenue_by_order():
        facts = spark.table(warehouse.relation("gold", "fct_orders"))
        return dict(collect_tuples(facts.select("order_id", "recognized_revenue")))

    orders = make_source_df(
        spark, "orders", {"order_id": 1, "currency": "USD"}, {"order_id": 2}
    )
    empty_sources = {name: make_source_df(spark, name) for name in GOLD_SOURCES}
    warehouse = build_test_warehouse(
        spark, empty_sources | {"orders": orders, "payments": make_payment_df(1)}
    )
    refresh_gold(warehouse, {"payments": Change.upsert("payments", make_payment_df(2))})
    assert get_revenue_by_order() == {1: 0, 2: 5}
    assert_rows_equal(
        count_row_changes(warehouse.gold_release(1), warehouse.gold_release(2)).filter(
            "row_count > 0"
        ),
        [("fct_orders", "USD", 1, 0, 1, 1), ("fct_orders", None, 1, 5, 1, 1)],
    )
    assert warehouse.unused_folders(keep_releases=2) == []
    unused_folder_names = {
        folder.rpartition("/")[2] for folder in warehouse.unused_folders()
    }
    assert unused_folder_names == {"payments", "fct_orders", "fct_order_items"}

    for _ in range(2):
        warehouse.roll_back(1)
        assert (get_revenue_by_order(), warehouse.current_release()) == (
            {1: 5, 2: 0},
            1,
        )
    assert warehouse.published("bronze")["payments"].first().order_id == 2
    assert_rows_equal(warehouse.run_log().select("status"), [("rolled_back",)])

    with pytest.raises(ReleaseError, match="never published"):
        warehouse.roll_back(4)
    file_to_truncate = warehouse.gold_release(2)["fct_orders"].inputFiles()[0]
    Path(file_to_truncate.removeprefix("file:")).write_bytes(b"")
    with pytest.raises(ReleaseError, match="fct_orders is not whole"):
        warehouse.roll_back(2)


def test_empty_warehouse_raises_on_read_and_refresh(spark):
    with pytest.raises(ReleaseError, match="no Gold"):
        Shop.in_warehouse(Warehouse.fresh(spark))
    with pytest.raises(ReleaseError, match="built from Bronze"):
        refresh_gold(Warehouse.fresh(spark), {})


def test_failure_trend_compares_only_with_previous_run(spark):
    # Each row is (id, code, parent): code must be unique and non-null, and parent references id.
    rows_by_run = {
        1: [(1, "a", 9), (2, "a", None), (3, None, 1)],
        2: [(1, "a", 9), (1, "b", 8), (2, "b", None), (3, "c", 1)],
        3: [(1, "b", 1), (2, "b", None), (3, None, 1)],
    }
    rules = [checks.not_null("t", "code"), checks.unique("t", "code")]
    rules.append(checks.relationship("t", "parent", "t", "id"))
    results, failure_id_dfs = [], []
    for run, rows in rows_by_run.items():
        tables = {
            "t": create_small_df(spark, rows, "id long, code string, parent long")
        }
        for check, failure_count in checks.count_failures(spark, tables, rules).items():
            results.append(
                (run, "silver", check.table, check.kind, check.column, failure_count)
            )
        run_columns = {"run": lit(run), "layer": lit("silver")}
        failure_id_dfs.append(
            checks.identify_failures(spark, tables, rules).withColumns(run_columns)
        )
    schema = "run int, layer string, table_name string, kind string, column_name string, failures long"
    trend = compute_failure_trend(
        create_small_df(spark, results, schema), union_all(failure_id_dfs)
    )
    assert_rows_equal(
        trend.select(
            "kind", "run_number", "new_failures", "known_failures", "resolved_failures"
        ),
        [
            *[
                ("not_null", 1, 1, 0, 0),
                ("not_null", 2, 0, 0, 1),
                ("not_null", 3, 1, 0, 0),
            ],
            *[("unique", 1, 1, 0, 0), ("unique", 2, 1, 0, 1), ("unique", 3, 0, 1, 0)],
            *[("relationship", 1, 1, 0, 0), ("relationship", 2, 1, 1, 0)],
            ("relationship", 3, 0, 0, 2),
        ],
    )
