"""Compute the change feed between two full snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def compute_change_feed(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key` that was inserted, updated or deleted between two snapshots.

    `key` must be unique and non-null in each snapshot. Every other column c is returned as `old_c`
    and `new_c`, null on the side where the row is missing. Values are compared null-safely.
    """
    value_columns = [name for name in new_df.columns if name != key]
    before = old_df.select(key, struct(*value_columns).alias("old"))
    after = new_df.select(key, struct(*value_columns).alias("new"))
    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    output_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    ]
    return (
        before.join(after, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(key, change_type.alias("change_type"), *output_columns)
    )
