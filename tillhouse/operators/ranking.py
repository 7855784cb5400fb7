"""Select the top N rows of a DataFrame, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows in the given order, numbered from 1 in `rank_col`.

    Each task keeps only its local top `n`, and the window runs over just the final rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` filter before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so large groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
