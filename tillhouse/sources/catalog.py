"""Register Parquet folders as external tables in the session catalog for SQL access."""

from pyspark.sql import SparkSession

from tillhouse.schemas import Columns


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(location)}"
    )


def register_table(
    spark: SparkSession,
    table: str,
    columns: Columns,
    location: str,
    partitioned_by: str = "",
) -> None:
    """Register an external table at `location` without modifying any data files.

    An existing unpartitioned table with the same schema is altered in place, so it stays available.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        if not partitioned_by and spark.table(table).dtypes == list(columns.items()):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}")
            return
        spark.sql(f"DROP TABLE {table}")

    ddl = ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
    partition_clause = f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
    )
    if partitioned_by:
        spark.catalog.recoverPartitions(table)


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
