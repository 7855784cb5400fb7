"""Utilities for handling data skew from hot keys, which have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping_id,
    least,
    lit,
    sequence,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.storage import materialize

# Session config key for the minimum row count of a hot key.
HOT_KEY_ROWS_CONF = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of keys to broadcast.
BROADCAST_KEYS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key `values` and the number of `tasks` needed for their rows (0 if no key is hot).

    There are at most two values per shuffle partition, so they are safe to broadcast.
    """

    values: DataFrame
    tasks: int

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(df, "semi") if self.tasks else df.filter(lit(False))

    def cold(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join(df, "anti") if self.tasks else df

    def lookup(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run `joins.lookup` without shuffling the rows that have a hot key.

        Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows
        compress well. This method broadcasts the few rows of `table` that match hot keys instead.
        """
        keys = self.values.columns
        joined = lookup(self.cold(df), table, keys, how)
        if not self.tasks:
            return joined
        return joined.unionByName(
            lookup(self.hot(df), broadcast(self.hot(table)), keys, how)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, broadcast(self.values), self.values.columns, how, nulls_match=True
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample `df` for keys that reach both the hot key threshold and half an average partition.

    Null is treated as a regular key. Sampling can give false positives and false negatives, so the
    result may affect the execution strategy but must never affect the output. The only guarantee
    is that a hot key has more than one row.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = max(2, int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))))
    min_samples = min(_SAMPLED_ROWS_PER_HOT_KEY, min_rows)
    # The first row is the total sample size, followed by the most frequent keys.
    sample_counts = (
        df.select(*keys)
        .sample(min_samples / min_rows, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(grouping_id().alias("_level"), F.count("*").alias("_samples"))
        .filter(col("_samples") >= min_samples)
        .orderBy(desc("_level"), desc("_samples"))
        .limit(1 + 2 * num_partitions)
    )
    arrow_table = sample_counts.toArrow()
    sample_size, *key_counts = arrow_table["_samples"].to_pylist() or [0]
    hot_counts = [
        count for count in key_counts if count >= sample_size / (2 * num_partitions)
    ]
    values = spark.createDataFrame(
        arrow_table.slice(1, len(hot_counts)), sample_counts.schema
    ).select(*keys)
    return HotKeys(values, min(ceil(sum(hot_counts) / min_samples), num_partitions))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to the distinct `keys`, broadcasting small key sets to avoid a shuffle."""
    keys = materialize(keys)
    if keys.count() <= BROADCAST_KEYS:
        return lookup(df, broadcast(keys), keys.columns, "semi")
    return find_hot_keys(df, keys.columns).lookup(df, keys, "semi")


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_chunk: int = 10_000
) -> DataFrame:
    """Repeat each row by the value of its `count_col`, distributing the copies in chunks."""
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(rows_per_chunk))
    chunks = df.withColumn("_start", explode(chunk_starts)).repartition(
        *df.columns, "_start"
    )
    chunk_size = least(col(count_col) - col("_start"), lit(rows_per_chunk))
    repeated = chunks.withColumn("_copy", explode(sequence(lit(1), chunk_size)))
    return repeated.drop(count_col, "_start", "_copy")
