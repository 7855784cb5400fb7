"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
graph shrinks by a constant factor on average regardless of topology, so long chains converge
quickly. An iteration is one aggregation and two lookups, so no task has to hold a full adjacency
list or component in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` and `size`, given undirected edges (`a`, `b`).

    The component ID is its lowest node ID. Nodes without an edge are omitted.
    """
    edges = materialize(edges.select("a", "b"))
    merge_history: list[DataFrame] = []
    while not merge_history or not edges.isEmpty():
        merges = materialize(_choose_merges(edges, seed=len(merge_history)))
        edges = materialize(_contract_edges(edges, merges))
        merge_history.append(merges)

    # Propagate labels in reverse iteration order to keep all but the final join small.
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        final_labels = labels.select(
            col("node").alias("target"), col("target").alias("final")
        )
        labels = lookup(merges, final_labels, "target", "left").select(
            "node", coalesce("final", "target").alias("target")
        )
    labels = materialize(labels)

    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, "target").drop("target")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        # The first iteration orders by ID, so a star centred on its lowest node contracts at once.
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    merge_target = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), merge_target.alias("target")
        )
        .groupBy("node")
        .agg(min_by("target", priority("target")).alias("target"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        merged = lookup(edges, merges.withColumnRenamed("node", endpoint), endpoint)
        edges = merged.drop(endpoint).withColumnRenamed("target", endpoint)
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
