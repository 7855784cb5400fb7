"""Test the query plan properties that keep queries fast on large and skewed tables."""

import re
from collections import Counter

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan
from tillhouse import Shop
from tillhouse.cli import discover_queries
from tillhouse.operators import joins, skew
from tillhouse.plain_sql import load_statement
from tillhouse.quality.checks import KeyCheck
from tillhouse.quality.rules import SILVER_CHECKS
from tillhouse.schemas import SOURCES
from tillhouse.session import settings, create_small_df


@pytest.fixture
def without_broadcasts(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf):
        yield


def count_table_scans(plan):
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))


@pytest.mark.usefixtures("without_broadcasts")
def test_all_key_checks_share_one_scan_per_source_and_one_shuffle(spark, exports):
    checks = [check for check in SILVER_CHECKS if isinstance(check, KeyCheck)]
    plan = get_physical_plan(
        KeyCheck.failures(Shop.open(spark, exports["sound"], SOURCES).silver, checks)
    )
    assert sum(count_table_scans(plan).values()) == len(SOURCES)
    assert plan.count("hashpartitioning(space") == 1 and "Join" not in plan


def test_key_checks_are_batched_by_key_schema_and_shuffled_without_padding(
    spark, exports
):
    silver = Shop.open(spark, exports["sound"], SOURCES).silver
    checks = [check for check in SILVER_CHECKS if isinstance(check, KeyCheck)]
    jobs = list(KeyCheck.jobs(silver, checks))
    assert len(jobs) == 5
    assert Counter(check for job in jobs for check in job) == Counter(checks)
    for job in jobs:
        plan = get_physical_plan(KeyCheck.failures(silver, job))
        tables = {keys.table for check in job for keys in check.counted}
        assert sum(count_table_scans(plan).values()) == len(tables)
        assert len(set(re.findall(r"slot_\d+", plan))) == len(job[0].counted[0].columns)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["check_relationships", "audit_currencies", "order_quarantine_build"]
)
def test_hot_keys_bypass_shuffle_without_changing_results(
    spark, exports, monkeypatch, name
):
    recorded_tasks = []
    original_lookup = skew.HotKeys.lookup

    def lookup_spy(hot_keys, *args):
        recorded_tasks.append(hot_keys.tasks)
        return original_lookup(hot_keys, *args)

    monkeypatch.setattr(skew.HotKeys, "lookup", lookup_spy)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    with settings(
        spark, {skew.HOT_KEY_ROWS_CONF: "20", "spark.sql.shuffle.partitions": "24"}
    ):
        result = discover_queries()[name](spark, exports["skewed"])
    assert any(recorded_tasks)
    assert_matches_sql(result, exports["skewed"], load_statement(name))


def test_batch_key_filter_avoids_full_scan_with_outlier_ids(spark, tmp_path):
    spark.range(100_000, numPartitions=10).write.parquet(f"{tmp_path}/ids")
    batch_df = create_small_df(
        spark, [(3,), (99_990,), (99_999,), (10**12,), (None,)], "id long"
    )
    filtered_df = joins.build_batch_key_filter(batch_df, "id")(
        spark.read.parquet(f"{tmp_path}/ids")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows_equal(filtered_df, [(3,), (99_990,), (99_999,)])
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 20_000


def test_key_ranges_split_sparse_ids_at_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BLOCKS", 20)
    ids = [-(2**63), *range(0, 100_000, 100), 10**9, 2**63 - 1]
    ranges = joins.compute_key_ranges(
        create_small_df(spark, zip(ids), "id long"), "id", most=4
    )
    assert ranges == [(-(2**63),) * 2, (0, 99_900), (10**9,) * 2, (2**63 - 1,) * 2]
