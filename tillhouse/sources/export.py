"""Read the 16 operational sources from a Parquet export of the shop.

An export has twelve tables. Four small sources are each nested in a parent table's last column.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from tillhouse.schemas import NESTED_COLUMNS, SECRET_COLUMNS, SOURCES
from tillhouse.sources.changes import Change, read_changes
from tillhouse.sources.storage import materialize
from tillhouse.tables import LazyTables, Tables

_FILE_NAMES = {"orders": "shop_orders"}


def read_export(spark: SparkSession, data_dir: str, export_number: int = 1) -> Tables:
    """Read the sources as flattened tables, using the schemas found in the files.

    The base tables are export 1. Later exports are derived by applying the change logs.
    """
    changes = [
        read_changes(spark, data_dir, number) for number in range(2, export_number + 1)
    ]

    def read_table(name: str) -> DataFrame:
        base_df = spark.read.parquet(f"{data_dir}/{export_file(name)}")
        if not (
            table_changes := [export[name] for export in changes if name in export]
        ):
            return base_df
        net_change = reduce(Change.followed_by, table_changes)
        # Materialize the changed rows so they are not recomputed from the logs on every read.
        return Change(net_change.keys, materialize(net_change.rows)).applied_to(base_df)

    tables = LazyTables(SOURCES, read_table)

    def flatten_source(name: str) -> DataFrame:
        match name:
            case "addresses":
                return _explode_nested(tables["users"], "addresses", owner="user_id")
            case "product_images":
                return _explode_nested(
                    tables["products"], "product_images", owner="product_id"
                )
            case "inventory":
                return _fields(
                    tables["product_variants"], "inventory", key="variant_id"
                )
            case "carriers":
                return _fields(
                    tables["shipments"], "carrier", key="carrier_id"
                ).distinct()
            case _ if name in NESTED_COLUMNS:
                return tables[name].drop(NESTED_COLUMNS[name])
            case _:
                return tables[name]

    return LazyTables(SOURCES, lambda name: with_utc_timestamps(flatten_source(name)))


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Interpret `timestamp_ntz` columns as UTC. A plain cast would use the session time zone."""
    utc_columns = {
        name: concat(col(name).cast("string"), lit("Z")).cast("timestamp")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return df.withColumns(utc_columns) if utc_columns else df


def export_file(source: str) -> str:
    """Return the file name of one of the twelve export tables."""
    return f"{_FILE_NAMES.get(source, source)}.parquet"


def drop_secrets(
    source: str,
    df: DataFrame,
    secret_columns: Mapping[str, Sequence[str]] = SECRET_COLUMNS,
) -> DataFrame:
    """Drop a source's sensitive columns. Column pruning also excludes them from the scan."""
    return df.drop(*secret_columns.get(source, ()))


def _explode_nested(parent_df: DataFrame, array_col: str, owner: str) -> DataFrame:
    key, *other_fields = parent_df.schema[array_col].dataType.elementType.names
    return (
        parent_df.select(owner, explode(array_col).alias("element"))
        .filter(col("element").isNotNull())
        .select(f"element.{key}", owner, *(f"element.{name}" for name in other_fields))
    )


def _fields(parent_df: DataFrame, struct_col: str, key: str) -> DataFrame:
    return parent_df.filter(col(struct_col).isNotNull()).select(key, f"{struct_col}.*")
