"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Rows and each shard's virtual nodes are hashed onto a ring. A row is assigned to the next node
clockwise whose shard has capacity. Rows at the same ring position probe the same nodes, so they are
counted per *cell* (hash bucket) and assigned in *chunks* (rank ranges within a cell). Assignment
thus runs on a table whose size depends only on the ring, and is joined back to the rows at the end.

Only DataFrame operations are used, so no row leaves the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import checkpoint, unique_column_name, with_group_aggregates
from tillhouse.operators.skew import find_hot_keys

# Limits the size of the broadcast chunk table: at most three rows per position plus one per shard.
MAX_RING_BITS = 20
_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Ring:
    """A hash ring of 2 ** `bits` positions, with `shards` shards of `virtual_nodes` nodes each.

    Shard capacity is `1 + slack` times the mean row count, rounded up. With zero slack, shard sizes
    differ by at most one. Higher slack reassigns fewer rows when a shard is added. The ring should
    have several positions per node.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0
    bits: int = 14

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )
        if not 1 <= self.bits <= MAX_RING_BITS:
            raise ValueError(f"bits must be from 1 to {MAX_RING_BITS}")

    @property
    def positions(self) -> int:
        """The number of positions on the ring."""
        return 1 << self.bits

    def position(self, hash_value: Column) -> Column:
        """Map a 64-bit hash to its ring position."""
        return shiftrightunsigned(hash_value, 64 - self.bits)

    def capacity(self, shard: Column, total: int) -> Column:
        """Return the maximum row count of a shard, given the `total` row count."""
        if self.slack:
            return lit(ceil((1 + self.slack) * total / self.shards))
        return lit(total // self.shards) + (shard < total % self.shards).cast("long")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return each virtual node's `position` and `shard`, with its hash `point` to break ties."""
        shard = (col("id") % self.shards).cast("int")
        node_hash = xxhash64(shard, floor(col("id") / self.shards))
        return spark.range(self.shards * self.virtual_nodes, numPartitions=1).select(
            self.position(node_hash).alias("position"),
            node_hash.alias("point"),
            shard.alias("shard"),
        )


def assign_shards(
    df: DataFrame, ring: Ring, key: Sequence[str] = ("doc_id",), together: str = ""
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows are hashed by their `key` columns. Rows that share a value in the `together` column are
    hashed by that value instead and take priority over ungrouped rows, so they are co-located
    unless the shard fills up partway through the group. A group larger than a shard is assigned
    row by row. Shard capacity is always enforced.

    Nulls are treated like any other value, and text length is ignored. Rows with duplicate keys get
    distinct slots in arbitrary order; hot keys are salted across the ring. Empty input yields empty
    output, and existing `shard` and `slot` columns are overwritten. The input is scanned more than
    once, so it should be materialized.
    """
    total = df.count()
    hash_col, cell_col, rank_col, chunk_col = (
        unique_column_name(df, base_name)
        for base_name in ("point", "cell", "rank", "parcel")
    )
    hashed = _add_salted_hash(df, hash_col, key)
    bucketed = _assign_cells(hashed, cell_col, ring, col(hash_col), together, total)

    cells = bucketed.groupBy(col(cell_col).alias("cell")).agg(count("*").alias("rows"))
    chunks = _walk(cells, ring, total).select(struct("*").alias(chunk_col))
    chunk = col(chunk_col)
    offset = col(rank_col) - chunk["first_rank"]
    return (
        bucketed.withColumn(
            rank_col, row_number().over(Window.partitionBy(cell_col).orderBy(*key)) - 1
        )
        .join(
            broadcast(chunks),
            (col(cell_col) == chunk["cell"]) & offset.between(0, chunk["rows"] - 1),
        )
        .withColumns({"shard": chunk["shard"], "slot": chunk["first_slot"] + offset})
        .drop(hash_col, cell_col, rank_col, chunk_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, under `shard=<number>/`.

    Multiple tasks write each shard. Reading its files in name order yields the rows in slot order.
    """
    # Range partitioning samples in a separate pass, which must see the same slots as the write.
    sorted_df = checkpoint(sharded_df).orderBy("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _add_salted_hash(df: DataFrame, hash_col: str, key: Sequence[str]) -> DataFrame:
    """Add a hash of each row's key, salting hot keys that have too many rows for one task."""
    hashed = df.withColumn(hash_col, xxhash64(*key))
    hot_keys = find_hot_keys(hashed, [hash_col])
    if not hot_keys.tasks:
        return hashed
    salted_hash = xxhash64(hash_col, monotonically_increasing_id())
    return hot_keys.cold(hashed).union(
        checkpoint(hot_keys.hot(hashed).withColumn(hash_col, salted_hash))
    )


def _assign_cells(
    df: DataFrame,
    cell_col: str,
    ring: Ring,
    row_hash: Column,
    together: str,
    total: int,
) -> DataFrame:
    """Add each row's cell ID. A single task ranks each cell, so groups are salted across cells.

    Salt buckets are no larger than the mean row count per position, so they add at most one cell
    per position.
    """
    ungrouped_cell = _cell_id(ring, ring.position(row_hash), lit(0), is_alone=True)
    if not together:
        return df.withColumn(cell_col, ungrouped_cell)
    group_col = unique_column_name(df, "group")
    size_col = unique_column_name(df, "members")
    with_sizes = with_group_aggregates(
        df.withColumn(group_col, xxhash64(together)),
        [group_col],
        row_hash,
        **{size_col: (F.sum, lit(1))},
    )
    num_salts = F.ceil(col(size_col) / (total // ring.positions + 1))
    grouped_cell = _cell_id(
        ring, ring.position(col(group_col)), pmod(row_hash, num_salts), is_alone=False
    )
    cell = when(col(size_col).between(2, total // ring.shards), grouped_cell).otherwise(
        ungrouped_cell
    )
    return with_sizes.withColumn(cell_col, cell).drop(group_col, size_col)


def _cell_id(ring: Ring, position: Column, salt: Column, is_alone: bool) -> Column:
    """Build a cell ID that sorts by assignment priority, with grouped rows first."""
    return (position.cast("long") + is_alone * ring.positions) * ring.positions + salt


def _walk(cells: DataFrame, ring: Ring, total: int) -> DataFrame:
    """Walk the ring to assign cells to shards, returning one row per chunk.

    A chunk maps `rows` rows of a `cell`, starting at `first_rank`, to a `shard` and `first_slot`.
    """
    chunks = cells.withColumns(
        {
            "position": shiftright("cell", ring.bits) % ring.positions,
            "first_rank": lit(0).cast("long"),
            "first_slot": lit(None).cast("long"),
        }
    )
    nodes = ring.nodes(cells.sparkSession).withColumn("rows", lit(0))
    # Nodes and chunks share a table: a null cell marks a node, a null shard an unassigned chunk.
    state = checkpoint(
        chunks.unionByName(nodes, allowMissingColumns=True).repartition(1)
    )
    while not state.filter(isnull("shard")).isEmpty():
        state = state.coalesce(1)
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _run_assignment_round(state, ring, total)
        state = checkpoint(state)
    return state.filter(isnotnull("cell")).drop("position", "point")


def _run_assignment_round(state: DataFrame, ring: Ring, total: int) -> DataFrame:
    """Assign each pending chunk to the next shard with capacity, splitting off any overflow.

    A chunk only overflows a shard that is then full, so there are at most as many rounds as shards.
    Typically half of the remaining shards fill up in each round.
    """
    load = F.sum("rows").over(Window.partitionBy("shard"))
    is_available_node = isnull("cell") & (load < ring.capacity(col("shard"), total))
    # A single-partition window is safe: the table is bounded by the ring size, not the row count.
    reverse_window = Window.partitionBy(col("position") < 0).orderBy(
        desc("position"), desc_nulls_last("point")
    )
    next_shard = last("open_shard", ignorenulls=True)
    lookahead = reverse_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_ring = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    priority_window = Window.partitionBy("target").orderBy(
        isnull("shard"), "cell", "first_rank"
    )
    preceding = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    with_targets = (
        state.withColumn("open_shard", when(is_available_node, col("shard")))
        .withColumn(
            "target",
            coalesce("shard", next_shard.over(lookahead), next_shard.over(full_ring)),
        )
        .withColumn("taken", coalesce(F.sum("rows").over(preceding), lit(0)))
    )

    remaining_capacity = greatest(
        ring.capacity(col("target"), total) - col("taken"), lit(0)
    )
    num_assigned = least("rows", remaining_capacity)
    is_assigned = col("stays")
    return (
        with_targets.withColumn("stays", explode(array(lit(True), lit(False))))
        .select(
            "position",
            "point",
            "cell",
            when(is_assigned, col("target")).alias("shard"),
            when(is_assigned, num_assigned)
            .otherwise(col("rows") - num_assigned)
            .alias("rows"),
            (col("first_rank") + when(is_assigned, 0).otherwise(num_assigned)).alias(
                "first_rank"
            ),
            when(is_assigned, coalesce("first_slot", "taken")).alias("first_slot"),
        )
        .filter((col("rows") > 0) | (isnull("cell") & isnotnull("shard")))
    )
