"""Connected components using union-find on bounded-size graph partitions.

Each iteration hash-partitions the edges and runs union-find within each partition. Edges between
nodes that remain unmerged form a smaller, contracted graph for the next iteration. Roots are chosen
at random, so even a long chain shrinks by a constant factor per iteration. No task ever needs to
hold an entire component.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tillhouse.llm.frames import checkpoint
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.texts import mix64
from tillhouse.operators.joins import lookup

EDGES_PER_PARTITION = 500_000


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node reachable from each zero-indexed node via the edges `(a, b)`."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def find_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each `node` in the edge list (columns `a` and `b`) with its component's `root`."""
    ship_library(edges.sparkSession)
    edges = checkpoint(edges.select("a", "b"))
    root_mappings = []
    while True:
        num_partitions = max(1, ceil(edges.count() / edges_per_partition))
        root_mappings.append(
            checkpoint(
                _merge_within_partitions(edges, num_partitions, seed=len(root_mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = checkpoint(_contract_edges(edges, root_mappings[-1]))

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = checkpoint(map_to_roots(mapping, "root", roots))
    return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots. Nodes missing from `roots` are unchanged."""
    mapping = roots.select(col("node").alias(column), col("root").alias("_moved_to"))
    joined = lookup(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("_moved_to", column)).drop("_moved_to")


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    def merge_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        root_indices = find_roots(len(priorities), *np.split(local_ids, 2))
        return pa.table(
            {
                "node": nodes,
                "root": nodes[root_indices],
                "lot": priorities[root_indices],
            }
        )

    partition_id = pmod(xxhash64("a", "b", lit(seed)), lit(num_partitions))
    return (
        edges.withColumn("part", partition_id)
        .groupBy("part")
        .applyInArrow(merge_partition, "node long, root long, lot long")
        .groupBy("node")
        .agg(min_by("root", "lot").alias("root"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        map_to_roots(map_to_roots(edges, "a", roots), "b", roots)
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
