"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_distinct, create_map, lit, pmod, xxhash64

from tillhouse.session import settings, get_shuffle_partitions
from tillhouse.sources.storage import materialize

# Keep checkpointed text small, and clean up shuffle files, which are not needed after the write.
_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SAMPLE_STEPS = 1 << 52
_REPARTITION_BYTES_PER_CORE = 32 << 20

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    with settings(rows.sparkSession, _CHECKPOINT_SETTINGS):
        return materialize(rows)


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a small table with few input files across all cores; return others unchanged."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    size = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        int(size) > cores * _REPARTITION_BYTES_PER_CORE
        or 2 * len(documents.inputFiles()) >= cores
    ):
        return documents
    return documents.repartition(cores, "doc_id", "text")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add per-group aggregates to every row, like a window function but robust to skew.

    Each aggregate pairs `F.sum`, `F.min` or `F.max` with a column. Groups are salted by `row_id`.
    The window combines only one partial aggregate per salt, and the results are joined back on the
    salted key, so no task receives a large group. Keys must not be null.
    """
    salt_col = unique_column_name(rows, "lane")
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(salt_col, pmod(xxhash64(row_id), lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, salt_col).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(group_aggs, [*keys, salt_col]).drop(salt_col)


def bounded_sample(
    rows: DataFrame, size: int, key: Column, even_in: str = ""
) -> DataFrame:
    """Return a deterministic sample of at most `size` distinct rows, selected by the hash `key`.

    `even_in` names a non-null, low-cardinality column to stratify by, with equal allocation.
    Duplicates share a key and count once, so they do not reduce their stratum's share.
    """
    stratum = col(even_in) if even_in else lit("")
    counts = dict(
        rows.groupBy(stratum).agg(count_distinct(key)).limit(size + 1).collect()
    )
    if len(counts) > size:
        raise ValueError(
            f"{even_in} has more values than a sample of {size} rows can hold"
        )
    if not counts:
        return rows
    stratum_size = create_map(*(lit(item) for pair in counts.items() for item in pair))[
        stratum
    ]
    # Approximate rank of each row in a random ordering of its stratum. Few rows pass the filter.
    approx_rank = pmod(key, lit(_SAMPLE_STEPS)) / _SAMPLE_STEPS * stratum_size
    # Duplicates are selected together, so deduplicate before the limit or they could fill it.
    return (
        rows.filter(approx_rank < size / len(counts))
        .distinct()
        .orderBy(approx_rank)
        .limit(size)
    )
