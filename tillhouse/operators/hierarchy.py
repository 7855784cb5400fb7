"""Traverse an adjacency list of any depth, handling cycles and missing parents.

Both operators take one row per `node` with its `parent`. They use pointer doubling, so a hierarchy
of depth d needs about log2(d) joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct, when

from tillhouse.operators.joins import lookup
from tillhouse.sources.storage import materialize


def resolve_root_paths(nodes: DataFrame, separator: str) -> DataFrame:
    """Return each node's `status`, plus the `root`, `depth` and `path` of `label`s if it is rooted.

    A node is rooted if its ancestor chain ends at a node with no parent, orphaned if the chain
    references a missing node, and cyclic if the chain enters a cycle.
    """
    # `path` covers a node and `depth` ancestors up to `top`; `parent` is the parent of `top`.
    paths = nodes.select(
        "node",
        "parent",
        col("node").alias("top"),
        lit(0).alias("depth"),
        coalesce("label", lit("")).alias("path"),
    )
    # Each iteration resolves the topmost pending acyclic path, so if the count stops falling, only
    # cyclic paths remain.
    pending_count = None
    while pending_count != 0:
        paths = materialize(_extend_paths(paths, separator))
        previous_count = pending_count
        pending_count = paths.filter(isnotnull("parent")).count()
        if pending_count == previous_count:
            break

    status = (
        when(col("parent").isNotNull(), "cyclic")
        .when(col("top").isNull(), "orphaned")
        .otherwise("rooted")
    )
    is_rooted = col("status") == "rooted"
    return paths.withColumn("status", status).select(
        "node",
        "status",
        when(is_rooted, col("top")).alias("root"),
        when(is_rooted, col("depth")).alias("depth"),
        when(is_rooted, col("path")).alias("path"),
    )


def _extend_paths(paths: DataFrame, separator: str) -> DataFrame:
    """Extend each pending path with its `parent`'s path, or null it if the parent is missing."""
    parent_paths = paths.select(
        col("node").alias("parent"),
        struct("parent", "top", "depth", "path").alias("above"),
    )
    is_pending = col("parent").isNotNull()
    extended = lookup(paths.filter(is_pending), parent_paths, "parent", "left").select(
        "node",
        "above.parent",
        "above.top",
        (col("above.depth") + 1 + col("depth")).alias("depth"),
        concat("above.path", lit(separator), "path").alias("path"),
    )
    return paths.filter(~is_pending).unionByName(extended)


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Build the closure table: one row per `node` and `ancestor` with their minimum `distance`.

    Each node is its own ancestor at distance 0. Missing parents are excluded. Nodes in a cycle are
    all ancestors of each other.
    """
    self_links = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    parents = nodes.filter(col("parent") != col("node")).select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    closure = self_links.unionByName(
        lookup(parents, self_links.select("ancestor"), "ancestor", "semi")
    )

    step_size = max_distance = 1
    while max_distance == step_size:
        frontier = closure.filter(col("distance") == step_size).select(
            "node", col("ancestor").alias("via")
        )
        next_hops = closure.filter(col("distance") > 0).withColumnRenamed("node", "via")
        extended_links = lookup(frontier, next_hops, "via").select(
            "node", "ancestor", (col("distance") + step_size).alias("distance")
        )
        shortest_links = (
            closure.unionByName(extended_links)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        closure = materialize(shortest_links)
        step_size = step_size * 2
        max_distance = closure.select(F.max("distance")).first()[0]
    return closure
