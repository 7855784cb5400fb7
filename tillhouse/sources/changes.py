"""Read and apply change data capture (CDC) logs from an export.

Each log has `change_id`, `export_number` and `is_removal`, followed by its table's columns. The
orders log also contains order line items, flagged by `is_line`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct

from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.schemas import NESTED_COLUMNS, SOURCES, identity
from tillhouse.session import run_in_parallel

# Maps each mutable source to its change log and the predicate that selects its rows in that log.
CHANGE_LOGS = {
    "users": ("users_changes", "true"),
    "product_variants": ("product_variants_changes", "true"),
    "orders": ("order_changes", "NOT is_line"),
    "order_items": ("order_changes", "is_line"),
    "payments": ("payments_changes", "true"),
}


@dataclass(frozen=True)
class Change:
    """An idempotent change set that deletes all rows matching `keys`, then inserts `rows`."""

    keys: DataFrame
    rows: DataFrame

    @classmethod
    def upsert(cls, source: str, df: DataFrame) -> "Change":
        """Create a change that upserts `df` on the source's key columns."""
        return cls(df.select(*identity(source)).distinct(), df)

    def replaced(self, target_df: DataFrame) -> DataFrame:
        """Return the rows that this change deletes or replaces. Key matching is null-safe."""
        return lookup(target_df, self.keys, self.keys.columns, "semi", nulls_match=True)

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Apply the change, keeping the target's columns. New rows get null for missing columns."""
        unchanged_df = KeySet(self.keys).others(target_df)
        return unchanged_df.unionByName(self.rows, allowMissingColumns=True).select(
            target_df.columns
        )

    def followed_by(self, newer: "Change") -> "Change":
        """Return a single change equivalent to applying this one and then `newer`."""
        retained_df = lookup(
            self.rows, newer.keys, newer.keys.columns, "anti", nulls_match=True
        )
        merged_df = retained_df.unionByName(newer.rows, allowMissingColumns=True)
        return Change(self.keys.unionByName(newer.keys), merged_df)


def read_changes(
    spark: SparkSession, data_dir: str, export_number: int
) -> dict[str, Change]:
    """Read the changes since the previous export, keeping only the latest change for each key.

    Sensitive columns are not read.
    """

    def read_change_log(source: str) -> Change:
        log_name, source_filter = CHANGE_LOGS[source]
        columns = [*SOURCES[source], *filter(None, [NESTED_COLUMNS.get(source)])]
        latest_df = (
            spark.read.parquet(f"{data_dir}/{log_name}.parquet")
            .filter((col("export_number") == export_number) & expr(source_filter))
            .groupBy(*identity(source))
            .agg(max_by(struct("is_removal", *columns), "change_id").alias("last"))
        )
        upserts_df = (
            latest_df.select("last.*").filter("NOT is_removal").drop("is_removal")
        )
        return Change(latest_df.drop("last"), upserts_df)

    return run_in_parallel(spark, read_change_log, CHANGE_LOGS)
