"""Silver layer: each source at its original grain, with exact monetary amounts and UTC timestamps.

Nothing is filtered, trimmed or deduplicated, so source defects remain visible to data quality
checks. Operational PII is retained; secret columns are not in the declared schemas and never appear.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_sql
from tillhouse.operators.contracts import require_columns
from tillhouse.schemas import GENERATED_COLUMNS, SOURCES
from tillhouse.tables import LazyTables, Tables


def view_name(source: str) -> str:
    """Return the published name of a source's Silver view."""
    return f"stg_{source}"


def build_select_exprs(source: str, df: DataFrame) -> list[str]:
    """Build the SQL expressions that conform a source, for both DataFrames and catalog views.

    Missing generated columns are filled with null. Any other missing column raises an error.
    """
    schema = SOURCES[source]
    optional_columns = GENERATED_COLUMNS.get(source, ())
    require_columns(
        source, df, [name for name in schema if name not in optional_columns]
    )
    actual_types = dict(df.dtypes)
    return [
        _conform_column_expr(name, dtype, actual_types.get(name))
        for name, dtype in schema.items()
    ]


def conform(source: str, df: DataFrame) -> DataFrame:
    """Conform a source to its Silver schema, whether from a database, Bronze or a lake snapshot."""
    return df.selectExpr(*build_select_exprs(source, df))


def build_silver_tables(sources: Tables) -> Tables:
    """Lazily build the Silver view of each source, keyed by source name."""
    return LazyTables(sources, lambda source: conform(source, sources[source]))


def _conform_column_expr(name: str, expected_type: str, actual_type: str | None) -> str:
    if expected_type == "timestamp":
        # Timestamps without a time zone are assumed to be in UTC already.
        return (
            f"{name if actual_type == 'timestamp_ntz' else utc_sql(name)} AS {name}_utc"
        )
    if actual_type == expected_type:
        return name
    return f"CAST({name if actual_type else 'NULL'} AS {expected_type}) AS {name}"
