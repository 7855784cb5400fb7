"""Test the generic operators against brute-force Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.support import assert_rows_equal, get_physical_plan, collect_tuples
from tillhouse.operators.changes import compute_change_feed
from tillhouse.operators.components import connected_components
from tillhouse.operators.contracts import ContractError, enforce_contract
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.hierarchy import find_ancestors, resolve_root_paths
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF, repeat_rows
from tillhouse.session import settings, create_small_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, how):
    df = create_small_df(
        spark, [(1, "a"), (1, "b"), (0, "c"), (None, "d")], "key int, left string"
    )
    lookup_df = create_small_df(
        spark, [(1, "x"), (3, "y"), (None, "z")], "key int, right string"
    )
    assert_rows_equal(
        lookup(df, lookup_df, "key", how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_aqe_splits_skewed_partition_for_lookup_but_not_plain_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "rand(1) AS x"
    )
    lookup_df = spark.range(60_000).groupBy((col("id") + 0).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }

    def uses_skew_join(joined_df):
        totals = joined_df.groupBy("key").agg(F.sum(col("x") * col("count")))
        totals.toArrow()
        return "skew=true" in get_physical_plan(totals)

    with settings(spark, skew_join_conf):
        assert uses_skew_join(lookup(df, lookup_df, "key"))
        assert not uses_skew_join(df.join(lookup_df, "key"))


def test_repeat_rows_expands_counts_across_chunks(spark):
    counts = {None: 1, "a": 3, "b": 4, "c": 10}
    counts_df = create_small_df(spark, counts.items(), "value string, n bigint")
    expected = [(value,) for value, count in counts.items() for _ in range(count)]
    assert_rows_equal(repeat_rows(counts_df, "n", rows_per_chunk=3), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id", "id < 90 AS is_hot")
    top_df = top_n_per_group(df, ["is_hot"], [desc("id")], 2, "rank")
    assert_rows_equal(
        top_df, [(89, True, 1), (88, True, 2), (99, False, 1), (98, False, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a 21-node chain, a 3-cycle with descendants, a self-loop and orphans."""
    chain = {0: None} | {node: node - 1 for node in range(1, 21)}
    return chain | {
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        34: 33,
        40: 40,
        50: 99,
        51: 50,
        52: 51,
    }


def walk_ancestors(parents, node):
    """Follow parent links from a node; return the visited nodes and the parent that ended the walk."""
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node


def make_tree_df(spark, parents):
    rows = [
        (node, parent, str(node) if node != 1 else None)
        for node, parent in parents.items()
    ]
    return create_small_df(spark, rows, "node bigint, parent bigint, label string")


def test_resolve_root_paths(spark, parents):
    expected = []
    for node in parents:
        visited, last_parent = walk_ancestors(parents, node)
        if last_parent is None:
            path = "/".join(
                str(ancestor) if ancestor != 1 else "" for ancestor in reversed(visited)
            )
            expected.append((node, "rooted", visited[-1], len(visited) - 1, path))
        else:
            expected.append(
                (
                    node,
                    "cyclic" if last_parent in parents else "orphaned",
                    None,
                    None,
                    None,
                )
            )
    assert_rows_equal(resolve_root_paths(make_tree_df(spark, parents), "/"), expected)


def test_find_ancestors(spark, parents):
    expected = [
        (node, ancestor, distance)
        for node in parents
        for distance, ancestor in enumerate(walk_ancestors(parents, node)[0])
    ]
    assert_rows_equal(find_ancestors(make_tree_df(spark, parents)), expected)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(leaf, 250) for leaf in range(200, 300) if leaf != 250]
    edges = [*pairwise(chain), *star, (400, 401), (401, 400), (500, 500)]
    components = [range(100), range(200, 300), (400, 401), (500,)]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint")),
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets_and_blocking(spark, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [60, 45, 45, 30, 12, 9, *(rng.randint(1, 6) for _ in range(60))]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_small_df(spark, basket_items, "basket bigint, item bigint")
    assert_rows_equal(
        find_frequent_pairs(df, min_baskets, large_basket=8, block_items=7),
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_df = spark.range(200_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    small_df = create_small_df(spark, [(3, 10), (3, 20)], "basket bigint, item bigint")
    assert_rows_equal(
        find_frequent_pairs(large_df.union(small_df), min_baskets=3),
        [(10, 20, 3, 3, 3)],
    )


@pytest.mark.parametrize("arrange", [sorted, list])
def test_heavy_hitters_meet_error_bounds_regardless_of_input_order(spark, arrange):
    rng = random.Random(0)
    values = arrange(int(rng.paretovariate(0.25)) % 10**9 for _ in range(60_000))
    df = create_small_df(
        spark, [(value,) for value in [None, *values]], "value bigint"
    ).coalesce(2)
    actual = {
        value: stats
        for value, *stats in collect_tuples(
            find_heavy_hitters(df, "value", 0.01, 0.004)
        )
    }
    counts = Counter(values)
    assert {value for value, count in counts.items() if count >= 600} <= actual.keys()
    for value, (estimate, total) in actual.items():
        assert total == 60_000 and counts[value] >= 360
        assert counts[value] - 240 <= estimate <= counts[value]


def test_change_feed_uses_null_safe_comparison(spark):
    old_df = create_small_df(
        spark, [(1, None), (2, None), (3, "a"), (4, None)], "id int, x string"
    )
    new_df = create_small_df(
        spark, [(1, None), (2, ""), (3, "a"), (5, None)], "id int, x string"
    )
    assert_rows_equal(
        compute_change_feed(old_df, new_df, "id"),
        [
            (2, "updated", None, ""),
            (4, "deleted", None, None),
            (5, "inserted", None, None),
        ],
    )


def test_enforce_contract_reports_all_violations_and_only_reorders_columns(spark):
    contract = {"id": "bigint", "price": "decimal(12,2)"}
    df = spark.range(1).selectExpr("CAST(NULL AS decimal(12,2)) AS price", "id")
    assert enforce_contract("t", df, contract).columns == ["id", "price"]
    with pytest.raises(ContractError) as exc_info:
        enforce_contract("t", df.selectExpr("price + 1 AS price", "id AS ID"), contract)
    assert exc_info.value.breaches == [
        ("missing_column", "id"),
        ("wrong_type", "price"),
        ("extra_column", "ID"),
    ]
    with pytest.raises(ContractError, match="extra_column id"):
        enforce_contract("t", df.select("*", "id"), contract)
