"""Tests for the daily build: quality gates, data visibility after failures, and restarts."""

from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_rows_equal
from tillhouse.operators.contracts import ContractError
from tillhouse.plans import queries
from tillhouse.plans.build import RestartError, run_build
from tillhouse.plans.reruns import find_release_drift
from tillhouse.schemas import GOLD, SOURCES
from tillhouse.sources.export import read_export
from tillhouse.sources.warehouse import Warehouse


def statuses(run):
    return [layer.status for layer in run.layers.values()]


@pytest.fixture(scope="module")
def sound(spark, exports):
    return dict(read_export(spark, exports["sound"]))


@pytest.fixture(scope="module")
def built(spark, sound):
    """A warehouse after one successful run. Tests may add Gold runs but must not modify Bronze."""
    warehouse = Warehouse.fresh(spark)
    assert (
        statuses(run_build(warehouse, {**sound, "audit_log": spark.range(1)}))
        == ["passed"] * 3
    )
    return warehouse


def test_bronze_uses_zstd_compression(built):
    file = max(built.read_bronze()["orders"].inputFiles())
    assert (
        pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_every_layer_is_registered_in_catalog(spark, built):
    table_types = {
        layer: [
            table.tableType
            for table in spark.catalog.listTables(f"{built.name}_{layer}")
        ]
        for layer in ("bronze", "silver", "gold")
    }
    assert table_types == {
        "bronze": ["EXTERNAL"] * 16,
        "silver": ["VIEW"] * 16,
        "gold": ["EXTERNAL"] * 5,
    }
    assert spark.sql(f"SELECT * FROM {built.name}_gold.fct_orders").count() == 150
    assert (
        "password_hash"
        not in spark.read.parquet(f"{built.root}/layers/bronze/*/users").columns
    )
    assert built.evidence("checks").filter("run = 1 AND passed").count() == 161


def test_gold_is_not_published_when_a_check_fails(spark, built):
    silver = dict(built.published("silver"))
    prev_release = built.latest_release()
    silver["payments"] = silver["payments"].withColumn("currency", lit("JPY"))
    run = run_build(built, layers=["gold"], silver=silver)

    failed_checks = {check.kind for check in run.layers["gold"].failed_checks}
    assert failed_checks == {"audit_currencies", "reconcile_captured_revenue"}
    assert (run.status, run.failed_layer, built.latest_release()) == (
        "failed",
        "gold",
        prev_release,
    )
    assert (
        built.evidence("checks").filter(f"run = {run.number} AND NOT passed").count()
        == 2
    )


def test_gold_contract_violation_stops_the_run(built):
    silver = dict(built.published("silver"))
    prev_release = built.latest_release()
    silver["order_items"] = silver["order_items"].withColumn("line_total", lit(1.5))
    with pytest.raises(ContractError, match="wrong_type line_total"):
        run_build(built, layers=["gold"], silver=silver, gated=False)
    assert (built.layer_statuses()["gold"], built.latest_release()) == (
        "stopped",
        prev_release,
    )


def test_new_catalog_rebuilds_gold_from_stored_layers_without_drift(spark, built):
    reopened = Warehouse(spark, built.root, f"reopened_{uuid4().hex}")
    assert statuses(run_build(reopened, layers=["gold"])) == ["passed"]
    assert find_release_drift(reopened, 1, reopened.latest_release()).isEmpty()


def test_partial_release_preserves_other_tables_and_drift_reports_changes(spark, built):
    warehouse = Warehouse.fresh(spark)
    gold = built.published("gold")
    non_eur_df = gold["fct_orders"].filter("currency <> 'EUR'")
    for tables in (gold, {"fct_orders": non_eur_df}):
        release = warehouse.new_release()
        for name, df in tables.items():
            release.stage(name, df)
        release.publish()

    assert list(warehouse.published("gold")) == list(GOLD)
    assert (
        spark.table(warehouse.relation("gold", "fct_orders")).count()
        == non_eur_df.count()
    )
    drift_df = find_release_drift(warehouse, 1, 2).select(
        "table_name", "currency", "later"
    )
    assert_rows_equal(drift_df, [("fct_orders", "EUR", 0)] * 4)


def test_failed_layer_skips_and_blocks_downstream_layers(spark, sound):
    warehouse = Warehouse.fresh(spark)
    invalid_carts_df = sound["carts"].withColumn("status", lit("lost"))
    run = run_build(warehouse, {**sound, "carts": invalid_carts_df})
    assert statuses(run) == ["passed", "failed", "skipped"]
    assert not warehouse.published("gold")
    with pytest.raises(RestartError, match="silver is failed"):
        run_build(warehouse, layers=["gold"])


def test_failed_load_is_logged_and_blocks_restart(spark, sound):
    warehouse = Warehouse.fresh(spark)
    with pytest.raises(RestartError, match="bronze is not built"):
        run_build(warehouse, layers=["silver", "gold"])

    failing_df = sound["carts"].withColumn(
        "status", raise_error("connection lost").cast("string")
    )
    with pytest.raises(Exception, match="connection lost"):
        run_build(warehouse, {**sound, "carts": failing_df})
    assert_rows_equal(
        warehouse.run_log().select("layer", "status"),
        [
            ("bronze", "started"),
            ("bronze", "stopped"),
            ("silver", "skipped"),
            ("gold", "skipped"),
        ],
    )
    with pytest.raises(RestartError, match="bronze is stopped"):
        run_build(warehouse, layers=["silver", "gold"], gated=False)


def test_failed_reload_keeps_previous_tables_readable(spark, sound):
    warehouse = Warehouse.fresh(spark)
    run_build(warehouse, sound, layers=["bronze", "silver"])
    failing_df = sound["orders"].withColumn(
        "status", raise_error("connection lost").cast("string")
    )
    with pytest.raises(Exception, match="connection lost"):
        run_build(
            warehouse, {**sound, "orders": failing_df, "users": sound["users"].limit(1)}
        )

    reopened = Warehouse(spark, warehouse.root, f"reopened_{uuid4().hex}")
    reopened.attach()
    for silver in (warehouse.published("silver"), reopened.published("silver")):
        assert (silver["orders"].count(), silver["users"].count()) == (150, 30)


@pytest.mark.parametrize(
    "layers", [[], ["gold", "silver"], ["bronze", "gold"], ["tin"]]
)
def test_layers_must_be_consecutive(spark, sound, layers):
    with pytest.raises(ValueError, match="consecutive"):
        run_build(Warehouse.fresh(spark), sound, layers)


def test_reload_overwrites_rows_and_schema(spark, sound):
    warehouse = Warehouse.fresh(spark)
    warehouse.load_bronze({"users": sound["users"].withColumn("nickname", lit("x"))})
    assert warehouse.published("bronze")["users"].count() == 30
    for num_users in (2, 3):
        warehouse.load_bronze(
            {"users": sound["users"].filter(f"user_id <= {num_users}")}
        )
        users_df = warehouse.published("bronze")["users"]
        assert (users_df.columns, users_df.count()) == (
            list(SOURCES["users"]),
            num_users,
        )
