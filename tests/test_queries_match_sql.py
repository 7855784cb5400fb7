"""Test that each query with a SQL equivalent matches it exactly on dirty, skewed and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.cli import discover_queries
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.plain_sql import load_statement, list_statement_files

QUERIES_WITH_SQL = [
    name for name in discover_queries() if name in list_statement_files()
]
SHOPS = ("sample", "wrecked", "empty")
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, exports) -> dict[tuple[str, str], Future]:
    """Run all selected comparisons concurrently, since they mostly wait for Spark."""

    def compare_with_sql(name: str, shop: str) -> None:
        result = discover_queries()[name](spark.newSession(), exports[shop])
        plan = get_physical_plan(result)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result, exports[shop], load_statement(name))

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["shop"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {case: pool.submit(compare_with_sql, *case) for case in selected_cases}


@pytest.mark.parametrize("shop", SHOPS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()
