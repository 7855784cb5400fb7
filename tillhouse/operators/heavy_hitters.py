"""Find a column's most frequent values in a single pass with bounded memory per task.

Each task builds a Misra-Gries summary. The summaries are mergeable (Agarwal et al., PODS 2012), so
summing them by value preserves the error bound regardless of row order or partitioning.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Find the values of an integer column that account for at least `share` of its non-null rows.

    Returns `column`, its approximate count `estimate` and the exact `total`. Estimates never
    overcount, and undercount by less than `tolerance * total`. Values with a frequency below
    `share - tolerance` are never reported.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("expected 0 < tolerance < share <= 1")
    capacity = ceil(2 / tolerance)
    cutoff = share - tolerance / 2

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = counts = np.empty(0, np.int64)
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            weights = np.concatenate([counts, np.ones(batch.num_rows, np.int64)])
            combined_values = np.concatenate([values, batch.column(0).to_numpy()])
            values, inverse_indices = np.unique(combined_values, return_inverse=True)
            counts = np.bincount(inverse_indices, weights).astype(np.int64)
            if len(values) > capacity:
                counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
                values = values[counts > 0]
                counts = counts[counts > 0]
        # A sentinel row with a null value carries the partition's row count.
        yield pa.record_batch(
            {
                "value": pa.array([None, *values], pa.int64()),
                "estimate": pa.array([row_count, *counts], pa.int64()),
            }
        )

    top_values = (
        df.filter(col(column).isNotNull())
        .select(col(column).cast("bigint"))
        .mapInArrow(summarize_partition, "value bigint, estimate bigint")
        .groupBy("value")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(desc("estimate"))
        # At most this many values, including the sentinel, can reach the cutoff.
        .limit(ceil(1 / cutoff) + 1)
    )
    return (
        top_values.withColumn("total", F.max("estimate").over(Window.partitionBy()))
        .filter(col("value").isNotNull() & (col("estimate") >= col("total") * cutoff))
        .withColumnRenamed("value", column)
    )
