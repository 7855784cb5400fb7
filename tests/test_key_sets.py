"""Tests for key sets and their use to avoid shuffles when applying changes and running checks."""

import pytest

from tests.support import assert_rows_equal, get_physical_plan
from tillhouse import Shop
from tillhouse.operators import key_sets
from tillhouse.plans.build import run_build
from tillhouse.quality import checks, report
from tillhouse.session import settings, create_small_df
from tillhouse.sources.changes import Change
from tillhouse.sources.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
PAIRS = [(first, second) for first in (None, 1, 2, 3) for second in (None, "a", "A")]


@pytest.mark.parametrize("limit", [0, 2, 100])
@pytest.mark.parametrize(
    "schema, rows", [("id long", list(zip(IDS))), ("id int, code string", PAIRS)]
)
def test_membership_is_exact_for_every_join_strategy(
    spark, monkeypatch, limit, schema, rows
):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", limit)
    members = [rows[i] for i in (0, 1, 4, 7, 7)]
    key_set = key_sets.KeySet(create_small_df(spark, members, schema))
    flagged_df = key_set.flag(create_small_df(spark, rows * 2, schema), "is_member")
    assert_rows_equal(flagged_df, [(*row, row in members) for row in rows * 2])


def test_changes_are_applied_without_shuffling_the_table(spark):
    def make_change(keys, rows):
        return Change(
            create_small_df(spark, zip(keys), "id long"),
            create_small_df(spark, rows, "id long, day int"),
        )

    base_df = spark.range(5).selectExpr("nullif(id, 0) AS id", "0 AS day")
    first = make_change([None, 1, 2], [(1, 1), (2, 1)])
    second = make_change([2, 3], [(3, 2)])
    with settings(spark, NO_BROADCAST_CONF):
        sequential_df = second.applied_to(first.applied_to(base_df))
        assert "hashpartitioning" not in get_physical_plan(sequential_df)
    for result_df in (sequential_df, first.followed_by(second).applied_to(base_df)):
        assert_rows_equal(result_df, [(1, 1), (3, 2), (4, 0)])


@pytest.mark.parametrize("limit", [0, 100])
def test_orphans_are_identified_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", limit)
    rows = [(1, 9), (1, 8), (2, None), (3, 1), (None, 0)]
    tables = {"t": create_small_df(spark, rows, "id long, parent long")}
    failures_df = checks.identify_failures(
        spark, tables, [checks.relationship("t", "parent", "t", "id")]
    )
    assert_rows_equal(
        failures_df.select("identity", "failures"), [('["1"]', 2), ("[null]", 1)]
    )


def test_build_with_keep_failures_runs_each_check_once(spark, exports, monkeypatch):
    silver = Shop.open(spark, exports["wrecked"]).silver
    with monkeypatch.context() as patch:
        patch.setattr(report, "count_failures", lambda *_: pytest.fail("checked twice"))
        run = run_build(
            Warehouse.fresh(spark),
            layers=["gold"],
            gated=False,
            silver=silver,
            keep_failures=True,
        )
    gold = run.layers["gold"]
    assert gold.failed_checks
    assert gold.checks == report.check_layer(spark, "gold", {**silver, **gold.tables})
