"""Data quality report with one row per check and its violation count."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.checks import (
    CHECK_NAME_COLUMNS,
    count_failures,
    identify_failures,
)
from tillhouse.quality.rules import CHECKS
from tillhouse.session import create_small_df
from tillhouse.tables import Tables

REPORT_SCHEMA = (
    "layer string, table_name string, kind string, column_name string, failures bigint, "
    "passed boolean"
)


class CheckResult(NamedTuple):
    """One row of the report."""

    layer: str
    table_name: str
    kind: str
    column_name: str
    failures: int
    passed: bool


def check_layer(spark: SparkSession, layer: str, tables: Tables) -> list[CheckResult]:
    """Run all checks for a layer. For Gold, `tables` must also include the Silver tables."""
    return [
        CheckResult(
            layer, check.table, check.kind, check.column, failures, failures == 0
        )
        for check, failures in count_failures(spark, tables, CHECKS[layer]).items()
    ]


def find_layer_failures(spark: SparkSession, layer: str, tables: Tables) -> DataFrame:
    """Run the same checks as `check_layer` and return their failures by identity."""
    return identify_failures(spark, tables, CHECKS[layer])


def summarize_failures(layer: str, failures: DataFrame) -> list[CheckResult]:
    """Aggregate stored `find_layer_failures` output into `check_layer` results without a rerun."""
    totals = failures.groupBy(*CHECK_NAME_COLUMNS).sum("failures").collect()
    counts = {(check.table, check.kind, check.column): 0 for check in CHECKS[layer]}
    counts |= {tuple(check_key): total for *check_key, total in totals}
    return [
        CheckResult(layer, *check_key, total, total == 0)
        for check_key, total in counts.items()
    ]


def build_report_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Return check results as a single-partition DataFrame, so it is written as one file."""
    return create_small_df(spark, results, REPORT_SCHEMA).coalesce(1)
