"""Many-to-one joins that handle skewed join keys on the many side."""

from collections.abc import Callable, Sequence
from heapq import nlargest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, shiftright

# Limit the range predicates per filter so that it stays cheap to evaluate during a scan.
MAX_RANGES = 32
_MAX_BLOCKS = 10_000


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a lookup `table` with few rows per key; `how` is inner, left, semi or anti.

    Equivalent to `df.join(table, on, how)`, with the columns of `df` first. Spark still chooses
    the join strategy, and broadcasts `table` only if it is below the broadcast threshold.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. That excludes two common
    cases: a table just aggregated by the join key, and a result that is then grouped by it. Keys
    are therefore compared as `greatest(key, key)`, which has the same value and performance but is
    treated as a different partitioning. The slower null-safe comparison used by `nulls_match`
    already has its own partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if nulls_match:
        comparison = "{0} <=> {1}"
    else:
        comparison = "greatest({0}, {0}) = greatest({1}, {1})"
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        table = table.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "semi") else df
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(comparison.format(*pair) for pair in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_key_exists(
    df: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether each row's `key` exists in `table`."""
    keys = table.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup(df, keys, key, "left").withColumn(flag_col, col(flag_col).isNotNull())


def build_batch_key_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps a large table's rows whose integer `key` occurs in a small batch.

    IDs increase over time, so a batch covers a narrow ID range plus a few outliers. The ranges it
    covers are pushed down to the scan, which uses Parquet statistics to skip the rest of the
    table.
    """
    keys = batch.select(key)
    predicates = [
        f"{key} BETWEEN {low} AND {high}" for low, high in compute_key_ranges(keys, key)
    ]
    in_range = " OR ".join(predicates) or "false"
    return lambda table: lookup(table.filter(in_range), keys.distinct(), key, "semi")


def compute_key_ranges(
    df: DataFrame, key: str, most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to `most` ranges covering all values of an integer `key`, split at the widest gaps.

    IDs are grouped into blocks, and the block size grows until at most `_MAX_BLOCKS` are non-empty.
    """
    for shift_bits in range(6, 64, 5):
        block_bounds = (
            df.filter(isnotnull(key))
            .groupBy(shiftright(col(key).cast("bigint"), shift_bits).alias("block"))
            .agg(F.min(key), F.max(key))
            .drop("block")
        )
        blocks = sorted(block_bounds.limit(_MAX_BLOCKS + 1).collect())
        if len(blocks) <= _MAX_BLOCKS:
            break
    if not blocks:
        return []
    gap_indices = nlargest(
        most - 1, range(1, len(blocks)), lambda i: blocks[i][0] - blocks[i - 1][1]
    )
    splits = [0, *sorted(gap_indices), len(blocks)]
    return [
        (blocks[start][0], blocks[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]
