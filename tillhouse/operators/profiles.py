"""Row counts and column profiles for auditing the tables written by a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from tillhouse.tables import Tables, union_all


def count_rows_by_table(tables: Tables) -> DataFrame:
    """Return `table_name` and `row_count` for each table, with a count of 0 for empty tables."""
    return union_all(
        df.select(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def count_total_rows(tables: Tables) -> int:
    """Count the rows across all tables in a single job."""
    return union_all(df.select() for df in tables.values()).count() if tables else 0


def profile_columns(tables: Tables, with_values: bool = False) -> DataFrame:
    """Return each column's position, type, row count and null count, scanning each table once.

    `with_values` adds the min and max of UTC timestamp columns and the sum of decimal columns.
    """
    return union_all(
        _profile_table(name, df, with_values) for name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame, with_values: bool) -> DataFrame:
    profile_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        fields = [
            f"'{name}' AS column_name",
            f"{position} AS column_position",
            f"'{dtype}' AS data_type",
            "count(*) AS row_count",
            f"count(*) - count({name}) AS null_count",
        ]
        if with_values:
            is_timestamp = dtype == "timestamp_ntz"
            is_decimal = dtype.startswith("decimal")
            fields += [
                f"CAST({f'min({name})' if is_timestamp else 'NULL'} AS timestamp_ntz) AS min_utc",
                f"CAST({f'max({name})' if is_timestamp else 'NULL'} AS timestamp_ntz) AS max_utc",
                f"CAST({f'sum({name})' if is_decimal else 'NULL'} AS decimal(38,3)) AS decimal_sum",
            ]
        profile_exprs.append(f"struct({', '.join(fields)})")
    summary = df.selectExpr(f"array({', '.join(profile_exprs)}) AS entries")
    return summary.select(lit(table_name).alias("table_name"), inline("entries"))
