"""Exact co-occurrence counts for item pairs that meet a minimum support threshold.

Generating every pair in a basket is quadratic in its size. Three optimisations limit that cost
without losing any frequent pair:

- Items in fewer than `min_baskets` baskets cannot be in a frequent pair and are pruned.
- A frequent pair shares at least one basket that is not among the `min_baskets - 1` largest of
  either item. Pair generation therefore skips that many large baskets per item, and only probes
  them for candidates found elsewhere. One or two baskets of any size generate no pairs at all.
- The remaining items of a large basket are split into blocks and paired in one task per block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.storage import materialize

LARGE_BASKET_THRESHOLD = 32
ITEMS_PER_BLOCK = 64


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_baskets` baskets.

    Returns `item_a` < `item_b`, their co-occurrence count `shared`, and the per-item basket counts
    `baskets_a` and `baskets_b`. `basket_items` must contain distinct (`basket`, `item`) rows. It is
    read several times and should be materialized.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    large_basket_sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large_basket)
    )
    large_basket_items = materialize(lookup(basket_items, large_basket_sizes, "basket"))
    largest_first = [desc("size"), asc("basket")]
    skipped_baskets = (
        top_n_per_group(
            large_basket_items, ["item"], largest_first, min_baskets - 1, "place"
        )
        .groupBy("item")
        .agg(collect_list("basket").alias("skipped"))
    )
    items = materialize(
        frequent_items.join(skipped_baskets, "item", "left").withColumn(
            "skipped", coalesce("skipped", array())
        )
    )

    items_to_pair = (
        lookup(basket_items, items, "item")
        .filter(~array_contains("skipped", col("basket")))
        .select("basket", "item", array_size("skipped").alias("skips"))
    )
    candidates = _count_pairs(materialize(items_to_pair), block_items).filter(
        col("shared") + col("unseen_at_most") >= min_baskets
    )
    for side in ("a", "b"):
        suffixed_items = items.toDF(*(f"{name}_{side}" for name in items.columns))
        candidates = lookup(candidates, suffixed_items, f"item_{side}")
    return _add_skipped_baskets(candidates, large_basket_items).filter(
        col("shared") >= min_baskets
    )


def _count_pairs(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Count item pairs with a salted self-join.

    The right side hashes each item to one block of its basket; the left side replicates it to
    every block.
    """
    block_counts = (
        basket_items.groupBy("basket")
        .agg(ceil(count("*") / block_items).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    basket_items = lookup(basket_items, block_counts, "basket", "left").fillna(
        {"blocks": 1}
    )
    replicated_items = basket_items.select(
        "basket",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        col("item").alias("item_a"),
        col("skips").alias("skips_a"),
    )
    salted_items = basket_items.select(
        "basket",
        pmod(xxhash64("item"), "blocks").alias("block"),
        col("item").alias("item_b"),
        col("skips").alias("skips_b"),
    )
    # Force a sort-merge join: a broadcast join would generate all of a basket's pairs in the task
    # that read it.
    return (
        replicated_items.join(salted_items.hint("merge"), ["basket", "block"])
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            count("*").alias("shared"),
            F.max(least("skips_a", "skips_b")).alias("unseen_at_most"),
        )
    )


def _add_skipped_baskets(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Complete the pair counts by probing each item's skipped baskets for the other item."""
    probe_keys = concat(
        transform(
            "skipped_a",
            lambda basket: struct(basket.alias("basket"), col("item_b").alias("item")),
        ),
        transform(
            array_except("skipped_b", "skipped_a"),
            lambda basket: struct(basket.alias("basket"), col("item_a").alias("item")),
        ),
    )
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = candidates.select(*pair_columns, "shared", inline_outer(probe_keys))
    return (
        lookup(probes, large_basket_items, ["basket", "item"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("shared") + count("size")).alias("shared"))
    )
