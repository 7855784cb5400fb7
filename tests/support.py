"""Helpers to build small DataFrames, inspect query plans, and compare results with DuckDB."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.made_up_shop import EXPORTED_TABLES
from tillhouse.plain_sql import with_dependencies
from tillhouse.schemas import SOURCES, to_ddl
from tillhouse.session import create_small_df
from tillhouse.sources.export import export_file


def get_sample_dir(scale_factor: str) -> str:
    """Return a sample dataset's directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_source_df(spark: SparkSession, source: str, *records: dict) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    rows = [[record.get(name) for name in SOURCES[source]] for record in records]
    return create_small_df(spark, rows, to_ddl(SOURCES[source]))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples. Unlike `collect`, this keeps timestamps timezone-aware."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual = collect_tuples(actual_df)
    expected = list(expected)
    if "double" not in dict(actual_df.dtypes).values():
        assert Counter(actual) == Counter(expected)
        return

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for value, expected_value in zip(row, expected_row, strict=True):
            are_doubles = isinstance(value, float) and isinstance(expected_value, float)
            assert (
                math.isclose(value, expected_value)
                if are_doubles
                else value == expected_value
            ), (row, expected_row)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against an export's tables."""
    with duckdb.connect() as connection:
        for file in map(export_file, EXPORTED_TABLES):
            connection.read_parquet(f"{data_dir}/{file}").create_view(
                file.split(".")[0]
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Resolve a statement's `-- uses:` dependencies, run it and return the rows."""
    return collect_tuples(run_sql(data_dir, with_dependencies(sql)))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a self-contained SQL query."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows_equal(actual_df, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final AQE plan."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
