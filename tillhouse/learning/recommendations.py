"""Recommend products a customer has not bought yet, using cluster-based collaborative filtering.

Products bought by the same customers are grouped into clusters, called shelves. A customer's
profile is the distribution of their purchases over the shelves. Each purchase adds equal preference
weight to its own shelf and to the set of shelves co-purchased with it. A product's score is the
probability that the customer chooses its shelf and then chooses the product within that shelf.

All purchases are used and all products are assigned a shelf. Like the rank in matrix factorisation,
the number of shelves only controls the model's granularity. Cost is linear in the number of
purchases, even for an account that buys everything, and the result is the exact top N over the
whole catalog.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import utc_midnight
from tillhouse.learning import shelf_matrices
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.sequences import Sequences
from tillhouse.sources.storage import materialize, store

# Serialize the module with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(shelf_matrices)

NUM_RECOMMENDATIONS = 10

# Each best seller seeds a shelf, and every pass reassigns the other products to their best shelf.
# After the first `NUM_PASSES`, iteration continues while the number of assigned products grows.
NUM_SHELVES = 512
NUM_PASSES = 3

# Smoothing for sparse data: a small constant is added to the expected evidence, and each purchase
# history gets pseudo-counts distributed by overall popularity.
PRIOR_EXPECTATION = 0.02
PRIOR_PURCHASES = 15

# A customer's evidence is divided by their purchase count plus this value, so no account dominates.
DAMPING_PURCHASES = 3

# Evidence is summed as fixed-point integers so results do not depend on summation order.
FIXED_POINT_SCALE = 10**6

# Longer purchase histories are salted across several tasks (`lane` is the salt) to limit skew.
PURCHASES_PER_LANE = 1_000

# Approximate number of products a task assigns to shelves at a time.
PRODUCTS_PER_BLOCK = 1_000

# Number of top products per shelf sent to tasks in addition to the number to recommend.
# Lower-ranked products are still scored whenever these are not enough to prune them.
KNOWN_PLACES = 64

# Sentinel shelf ID for the whole catalog.
_CATALOG_SHELF = -1


class Model(NamedTuple):
    """Product statistics and shelf affinities of a trained recommender.

    `products` holds each product's `share` of all purchases, its `shelf`, that shelf's
    `shelf_share`, and its popularity rank in the catalog (`place`) and shelf (`shelf_place`).

    `affinities` holds the `affinity` of each `shelf` to a `related` shelf (possibly itself): the
    fraction of its buyers' other purchases on the related shelf, scaled by `FIXED_POINT_SCALE`.
    """

    products: DataFrame
    affinities: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        """Load the model that `train` wrote to `folder`."""
        return cls(*(spark.read.parquet(f"{folder}/{table}") for table in cls._fields))


def get_first_purchases(
    lines: DataFrame, orders: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the earliest order time (`bought_at`) per `customer_key` and `product_id`."""
    customer_orders = orders.select("order_id", "user_id", "ordered_at").dropna()
    products = variants.select("variant_id", "product_id").dropna()
    order_products = lookup(
        lines.select("order_id", "variant_id"), products, "variant_id"
    )
    return (
        lookup(order_products, customer_orders, "order_id")
        .groupBy(col("user_id").alias("customer_key"), "product_id")
        .agg(F.min("ordered_at").alias("bought_at"))
    )


def train(purchases: DataFrame, target: str, shelves: int = NUM_SHELVES) -> Model:
    """Train a model on materialized first purchases and write it to the new directory `target`."""
    buyer_counts = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    catalog = buyer_counts.withColumns({"catalog": lit(0), "negated": -col("buyers")})
    popularity = materialize(
        Sequences.of(catalog, ["catalog"], ["negated", "product_id"])
        .total(purchases="buyers")
        .running_sum(place=lit(1))
        .rows()
    )

    seeds = popularity.filter(col("place") <= shelves).selectExpr(
        "product_id", "place AS shelf"
    )
    # Excluding the best sellers removes the hot keys, so the blocks are evenly sized.
    non_seed_purchases = lookup(purchases, broadcast(seeds), "product_id", "anti")
    block = pmod(
        xxhash64("product_id"), lit(popularity.count() // PRODUCTS_PER_BLOCK + 1)
    )
    by_customer = non_seed_purchases.withColumn("block", block).groupBy(
        "block", "customer_key"
    )
    baskets = materialize(by_customer.agg(collect_list("product_id").alias("products")))
    assignments = seeds
    assigned_counts = [seeds.count()]
    while (
        len(assigned_counts) <= NUM_PASSES or assigned_counts[-1] > assigned_counts[-2]
    ):
        reassigned = _assign_best_shelves(
            purchases, baskets, seeds, assignments.withColumn("block", block)
        )
        assignments = materialize(seeds.unionByName(reassigned))
        assigned_counts.append(assignments.count())
    unassigned = lookup(non_seed_purchases, assignments, "product_id", "anti")
    if not unassigned.isEmpty():
        assignments = assignments.unionByName(
            _build_niche_shelves(unassigned, popularity)
        )

    # Products with no co-purchases default to shelf 0.
    clustered = materialize(
        popularity.join(assignments, "product_id", "left").fillna(0, "shelf")
    )
    products = (
        Sequences.of(clustered, ["shelf"], ["place"])
        .total(shelf_buyers="buyers")
        .running_sum(shelf_place=lit(1))
        .rows()
        .selectExpr(
            "product_id",
            "buyers / purchases AS share",
            "shelf",
            "shelf_buyers / purchases AS shelf_share",
            "place",
            "shelf_place",
        )
    )
    products = store(products, f"{target}/products")
    return Model(
        products,
        store(_compute_affinities(purchases, products), f"{target}/affinities"),
    )


def recommend(
    model: Model, purchases: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top `count` products per customer, excluding those in their `purchases`."""
    # Partition by customer so candidates are scored and reduced to the top N in the same task.
    # Salt customers with long purchase histories to limit skew.
    salt = pmod(xxhash64("product_id"), ceil(col("history") / PURCHASES_PER_LANE))
    score = _score(F.max("share"), F.max("liking"), F.max("history"))
    scored = (
        _candidates(model, purchases, count)
        .withColumn("lane", salt)
        .repartition("customer_key", "lane")
        .groupBy("customer_key", "lane", "product_id")
        .agg(score.alias("score"), bool_or(isnull("share")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    sort_order = [desc("score"), asc("product_id")]
    ranked = top_n_per_group(
        scored, ["customer_key"], sort_order, count, "recommendation_rank"
    )
    return ranked.select("customer_key", "recommendation_rank", "product_id", "score")


def hit_rate(recommendations: DataFrame, test_purchases: DataFrame) -> DataFrame:
    """Return one row with the number of evaluated `customers` and their `hit_rate`.

    Only customers with both recommendations and test purchases are evaluated. The hit rate is the
    fraction of them who bought at least one recommended product.
    """
    join_keys = ["customer_key", "product_id"]
    test_customers = test_purchases.select("customer_key").distinct()
    return (
        recommendations.join(test_customers, "customer_key", "semi")
        .join(test_purchases, join_keys, "left")
        .groupBy("customer_key")
        .agg((F.count("bought_at") > 0).cast("int").alias("is_hit"))
        .agg(F.count("*").alias("customers"), avg("is_hit").alias("hit_rate"))
    )


def run(
    purchases: DataFrame, cutoff: date, target: str, shelves: int = NUM_SHELVES
) -> DataFrame:
    """Train on `get_first_purchases` rows before `cutoff` and recommend to those customers."""
    purchases = materialize(purchases)
    is_train = col("bought_at") < utc_midnight(cutoff)
    train_purchases = purchases.filter(is_train).select("customer_key", "product_id")
    model = train(train_purchases, f"{target}/model", shelves)
    recommendations = store(
        recommend(model, train_purchases), f"{target}/recommendations"
    )
    store(hit_rate(recommendations, purchases.filter(~is_train)), f"{target}/quality")
    return recommendations


def _build_customer_profiles(
    purchases: DataFrame, assignments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per customer with their total purchase count (`history`) and `taste` array.

    Each `taste` entry holds a `shelf`, the number of products `bought` from it and any
    `extra_aggs`. Unassigned products count only towards `history`.
    """
    by_shelf = (
        lookup(
            purchases, assignments.select("product_id", "shelf"), "product_id", "left"
        )
        .groupBy("customer_key", "shelf")
        .agg(F.count("*").alias("bought"), *extra_aggs)
    )
    entry = when(isnotnull("shelf"), struct(*by_shelf.columns[1:]))
    return by_shelf.groupBy("customer_key").agg(
        F.sum("bought").alias("history"), collect_list(entry).alias("taste")
    )


def _profiles_to_arrays(profiles: DataFrame) -> DataFrame:
    """Convert profiles over the seeded shelves to the compact arrays `shelf_matrices` expects."""
    return profiles.selectExpr(
        "customer_key",
        "history",
        "CAST(taste.shelf AS array<int>) AS shelves",
        "CAST(taste.bought AS array<int>) AS bought",
    )


def _evidence_weight(co_purchases: Column) -> Column:
    """Convert a co-purchase count to fixed-point evidence, normalized by the damped `history`."""
    return ceil(co_purchases * FIXED_POINT_SCALE / (col("history") + DAMPING_PURCHASES))


def _assign_best_shelves(
    purchases: DataFrame, baskets: DataFrame, seeds: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Assign each product in `baskets` to the shelf its buyers are most strongly associated with.

    The best shelf is the one whose evidence has the highest z-score against the popularity baseline.
    A profile is shuffled once to each `block` of products the customer bought from, and the
    product-by-shelf evidence matrix stays local to that block's task.
    """
    seed_flags = broadcast(seeds.selectExpr("product_id", "true AS is_seed"))
    flagged = lookup(purchases, seed_flags, "product_id", "left")
    profiles = materialize(
        _build_customer_profiles(
            flagged, assignments, F.count("is_seed").alias("seeds")
        )
    )
    assigner = shelf_matrices.ShelfAssigner(
        _compute_baseline_evidence(profiles),
        FIXED_POINT_SCALE,
        DAMPING_PURCHASES,
        PRIOR_EXPECTATION,
    )
    return (
        lookup(baskets, _profiles_to_arrays(profiles), "customer_key")
        .groupBy("block")
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(
            lambda left, right: assigner.best_shelves(left, right),
            "product_id bigint, shelf bigint",
        )
        .withColumn(
            "product_id", col("product_id").cast(seeds.schema["product_id"].dataType)
        )
    )


def _compute_baseline_evidence(profiles: DataFrame) -> np.ndarray:
    """Return each shelf's share of the evidence for all non-seed products, indexed by shelf ID."""
    total_non_seeds = expr(
        "history - aggregate(taste.seeds, 0L, (total, seeds) -> total + seeds)"
    )
    bought = col("bought")
    non_seeds = col("bought") - col("seeds")
    evidence = (col("movers") - non_seeds) * _evidence_weight(
        bought
    ) + non_seeds * _evidence_weight(bought - 1)
    entries = profiles.withColumn("movers", total_non_seeds).select(
        "history", "movers", inline("taste")
    )
    # Safe to collect: one row per shelf.
    totals = dict(entries.groupBy("shelf").agg(F.sum(evidence)).collect())
    baseline = np.array(
        [totals.get(shelf, 0) for shelf in range(max(totals, default=0) + 1)]
    )
    return baseline / max(baseline.sum(), 1)


def _build_niche_shelves(unassigned: DataFrame, popularity: DataFrame) -> DataFrame:
    """Create a shelf for each connected component of co-purchased products with no best seller.

    As with the seeded shelves, the shelf ID is the popularity rank (`place`) of one of its products.
    """
    min_products = unassigned.groupBy("customer_key").agg(
        F.min("product_id").alias("a")
    )
    edges = lookup(unassigned, min_products, "customer_key").selectExpr(
        "a", "product_id AS b"
    )
    components = connected_components(edges.filter("a != b"))
    shelf_ids = popularity.selectExpr("product_id AS component", "place AS shelf")
    return lookup(components, shelf_ids, "component").selectExpr(
        "node AS product_id", "shelf"
    )


def _compute_affinities(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute affinities from all purchases, using per-customer shelf pairs, not product pairs."""
    co_purchases = col("bought_there") - expr("shelf = related").cast("int")
    fraction = col("points") / F.sum("points").over(Window.partitionBy("shelf"))
    return (
        _build_customer_profiles(purchases, products)
        .selectExpr("history", "taste", "inline(taste)")
        .selectExpr(
            "history", "shelf", "bought", "inline(taste) AS (related, bought_there)"
        )
        .filter(co_purchases > 0)
        .groupBy("shelf", "related")
        .agg(F.sum(col("bought") * _evidence_weight(co_purchases)).alias("points"))
        .select(
            "shelf", "related", ceil(fraction * FIXED_POINT_SCALE).alias("affinity")
        )
    )


def _score(share: Column, lift: Column, history: Column) -> Column:
    """Compute the smoothed score. Each purchase counts twice: for its shelf and via affinities."""
    return share * ((PRIOR_PURCHASES + lift) / (PRIOR_PURCHASES + 2 * history))


def _preference_lift() -> Column:
    return col("pull") / FIXED_POINT_SCALE / col("shelf_share")


def _build_product_rankings(model: Model) -> DataFrame:
    """Return two rows per product: its rank within its shelf and its rank in the whole catalog."""
    shelf_ranks = model.products.select(
        "product_id", "share", "shelf", "shelf_place", "shelf_share"
    )
    catalog_ranks = model.products.selectExpr(
        "product_id", "share", f"{_CATALOG_SHELF}L", "place", "1D"
    )
    return shelf_ranks.union(catalog_ranks)


def _build_candidate_selector(
    model: Model, count: int
) -> shelf_matrices.CandidateSelector:
    """Build a selector for the shelves that have an affinity to another shelf.

    Only seeded shelves do, so the data collected to the driver is bounded regardless of shop size.
    """
    linked = (
        model.affinities.filter("shelf != related").select("shelf").distinct().collect()
    )
    shelves = np.array([_CATALOG_SHELF, *sorted(row.shelf for row in linked)])
    shelf_filter = _in_predicate_sql("shelf", shelves)
    affinities = model.affinities.filter(shelf_filter).toArrow()
    max_rank = count + KNOWN_PLACES
    top_products = (
        _build_product_rankings(model)
        .filter(f"{shelf_filter} AND shelf_place <= {max_rank}")
        .toArrow()
    )

    weights = np.diag(np.where(shelves == _CATALOG_SHELF, 0.0, FIXED_POINT_SCALE))
    pair_idx = tuple(
        np.searchsorted(shelves, affinities[name].to_numpy())
        for name in ("shelf", "related")
    )
    weights[pair_idx] += affinities["affinity"].to_numpy()
    shelf_idx = np.searchsorted(shelves, top_products["shelf"].to_numpy())
    shelf_shares = np.ones(len(shelves))
    top_shares = np.zeros((len(shelves), max_rank + 1))
    shelf_shares[shelf_idx] = top_products["shelf_share"].to_numpy()
    top_shares[shelf_idx, top_products["shelf_place"].to_numpy() - 1] = top_products[
        "share"
    ].to_numpy()
    return shelf_matrices.CandidateSelector(
        shelves,
        shelf_shares,
        weights,
        top_shares,
        count,
        FIXED_POINT_SCALE,
        PRIOR_PURCHASES,
    )


def _in_predicate_sql(column: str, shelves: np.ndarray) -> str:
    return f"{column} IN ({', '.join(map(str, shelves))})"


def _score_candidate_shelves(
    model: Model, profiles: DataFrame, count: int
) -> DataFrame:
    """Compute the preference weight (`pull`) of each shelf that may hold a customer's top products.

    `depth` is the maximum rank to search. Within a shelf, scores depend only on popularity, so for
    a customer who bought n of its products, searching the n + `count` most popular is enough. Most
    of those are pruned too, using a lower bound on the scores of the top `count` unbought products.
    """
    selector = _build_candidate_selector(model, count)
    self_affinities = model.affinities.filter("shelf = related").selectExpr(
        "shelf", "affinity AS within"
    )
    entries = profiles.selectExpr("customer_key", "history", "inline(taste)")
    unlinked = entries.filter(f"NOT {_in_predicate_sql('shelf', selector.shelves)}")
    unlinked_scores = lookup(unlinked, self_affinities, "shelf", "left").selectExpr(
        "customer_key",
        "history",
        "shelf",
        f"bought * ({FIXED_POINT_SCALE} + coalesce(within, 0)) AS pull",
        f"bought + {count} AS depth",
    )
    linked = expr(
        f"filter(taste, entry -> {_in_predicate_sql('entry.shelf', selector.shelves)})"
    )
    customers = _profiles_to_arrays(profiles.withColumn("taste", linked))
    return customers.mapInArrow(selector.depths, unlinked_scores.schema).unionByName(
        unlinked_scores
    )


def _candidates(model: Model, purchases: DataFrame, count: int) -> DataFrame:
    """Return one row per customer, product and source: shelf, catalog or past purchase.

    Past purchases are marked by a null `share`. The catalog acts as an extra shelf, providing a
    popularity fallback for products on shelves where the customer has no preference weight.
    """
    customer_cols = ["customer_key", "history"]
    profiles = materialize(_build_customer_profiles(purchases, model.products))
    ranks = explode(sequence(lit(1), "depth"))
    candidates = lookup(
        _score_candidate_shelves(model, profiles, count).withColumn(
            "shelf_place", ranks
        ),
        _build_product_rankings(model),
        ["shelf", "shelf_place"],
    ).select(*customer_cols, "product_id", "share", _preference_lift().alias("liking"))
    purchase_counts = profiles.select(*customer_cols)
    purchased = lookup(
        purchases.select("customer_key", "product_id"), purchase_counts, "customer_key"
    )
    return candidates.unionByName(purchased, allowMissingColumns=True)
