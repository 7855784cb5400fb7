"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Split signatures into bands. Documents that match on a band share a bucket.
2. The shortest document in a bucket is its leader, and buckets with the same leader form a
   *neighbourhood*. Every candidate pair lies in a neighbourhood, but pairs are never materialized.
3. Verify neighbourhoods on full shingle sets, splitting large ones into overlapping blocks of
   bounded size. Union-find turns the edges into connected components. Large clusters of duplicates
   are resolved in this step.
4. A large neighbourhood that still spans components may have undetected edges between its blocks.
   Only shingles that occur in multiple components can produce one, which prunes most documents,
   such as those that share only boilerplate. The rest are compared tile by tile.

An edge is therefore missed only if no band matches, and bucket sizes are never capped. Only
candidate texts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import checkpoint, unique_column_name, with_group_aggregates
from tillhouse.llm.numbered import Numbered
from tillhouse.llm.overlaps import link_within_blocks
from tillhouse.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.tasks import BLOCK_BYTES, annotate_texts, valid_utf8_text
from tillhouse.llm.texts import blocks, counts_to_offsets, to_list_array
from tillhouse.llm.union_find import map_to_roots, find_components
from tillhouse.operators.joins import lookup

# Mean block size in shingles. A document's weight is clamped to between 1/1024 and 1/8 of this.
BLOCK_SHINGLES = 1 << 19
_MOST_PER_BLOCK, _FEWEST_PER_BLOCK = 1024, 8
_SHARED_PER_BLOCK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings and the Jaccard threshold, `percent`, over shingles of `shingle_words` words.

    With the default bands, the probability that a pair shares no bucket is 5e-6 at exactly 75%
    similarity and 5e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingles, bands and their rows cannot be empty")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def mark_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest `doc_id` in the component) and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. Exactly one row per component is `kept`:
    the one with the smallest ID, nulls last. Duplicate rows count as separate documents. Null,
    empty or blank texts have no shingles, match nothing and are kept. Long texts are not truncated.
    Empty input produces empty output, and existing columns of the same names are replaced.
    `block_shingles` bounds per-task memory and does not affect the result.
    """
    corpus, buckets_col, canonical = _find_cluster_representatives(
        documents, similarity, block_shingles
    )
    canonical_col = unique_column_name(documents, "first")
    output_columns = {
        "component_id": coalesce(col(canonical_col)["doc_id"], "doc_id"),
        "kept": coalesce(col(canonical_col)["node"] == col(corpus.number), lit(True)),
    }
    return (
        corpus.rows.join(
            canonical.toDF(corpus.number, canonical_col), corpus.number, "left"
        )
        .withColumns(output_columns)
        .drop(corpus.number, buckets_col, canonical_col)
    )


def without_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows `mark_near_duplicates` keeps, with `n_shingles`, without shuffling them."""
    corpus, buckets_col, canonical = _find_cluster_representatives(
        documents, similarity, block_shingles
    )
    return corpus.without(canonical.filter("node <> first.node").select("node")).drop(
        buckets_col
    )


def _find_cluster_representatives(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> tuple[Numbered, str, DataFrame]:
    """Return the corpus, its bucket column name and each matched node's canonical row (`first`)."""
    buckets_col = unique_column_name(documents, "buckets")
    corpus = Numbered.store(_with_lsh_buckets(documents, buckets_col, similarity))
    roots = _ComponentSearch(
        corpus, buckets_col, similarity, block_shingles
    ).components()
    members = roots.join(
        corpus.rows.select(col(corpus.number).alias("node"), "doc_id"), "node"
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "node")
    canonical = with_group_aggregates(
        members, ["root"], "node", first=(F.min, sort_key)
    )
    return corpus, buckets_col, canonical.select("node", "first")


def _with_lsh_buckets(
    documents: DataFrame, buckets_col: str, similarity: SimilarityConfig
) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        sizes = np.diff(offsets)
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.rows_per_band
        )
        keys = compute_band_keys(signatures[sizes > 0], similarity.bands).ravel()
        return {
            "n_shingles": sizes,
            buckets_col: to_list_array(
                counts_to_offsets(sizes > 0) * similarity.bands, keys
            ),
        }

    return annotate_texts(
        documents, compute_buckets, f"n_shingles long, {buckets_col} array<long>"
    )


@dataclass(frozen=True)
class _ComponentSearch:
    """Finds connected components from a corpus's LSH buckets. `node` is a document's row ID."""

    corpus: Numbered
    buckets: str
    similarity: SimilarityConfig
    block_shingles: int

    def components(self) -> DataFrame:
        """Return the component `root` of every `node` that has an edge."""
        candidates = checkpoint(self._candidates())
        roots = find_components(self._links_within_blocks(candidates))

        multi_block = candidates.withColumn(
            "seats", F.filter("seats", lambda x: x.blocks > 1)
        )
        multi_block = multi_block.filter(F.size("seats") > 0)
        if multi_block.isEmpty():
            return roots
        unresolved = checkpoint(self._unsettled(multi_block, roots))
        if unresolved.filter("NOT is_main").isEmpty():
            return roots
        merges = find_components(self._links_between_blocks(unresolved))
        return checkpoint(map_to_roots(roots, "root", merges).union(merges).distinct())

    def _candidates(self) -> DataFrame:
        """Return the documents that share a bucket with another document.

        `seats` lists each document's neighbourhood memberships, at most one per band.
        """
        members = with_group_aggregates(
            self._neighbourhoods(), ["leader"], "node", weight=(F.sum, self._weight())
        )
        num_blocks = ceil(col("weight") / self.block_shingles).alias("blocks")
        membership = struct("leader", "fewest_shingles", num_blocks)
        nodes = checkpoint(
            members.groupBy("node").agg(collect_list(membership).alias("seats"))
        )
        texts = self.corpus.only(nodes.select("node"), "n_shingles", "text")
        # A shuffle hash join avoids sorting the texts. `seats` also compresses so well that Spark,
        # estimating from file size, would broadcast twenty times its broadcast threshold.
        return nodes.hint("shuffle_hash").join(
            texts.toDF("node", "n_shingles", "text"), "node"
        )

    def _neighbourhoods(self) -> DataFrame:
        entries = self.corpus.rows.select(
            self.corpus.number, "n_shingles", explode(self.buckets)
        )
        entries = entries.toDF("node", "n_shingles", "bucket")
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(
                F.min(struct("n_shingles", "node")).alias("least"),
                count("*").alias("size"),
            )
            .filter(col("size") > 1)
            .selectExpr(
                "bucket", "least.node AS leader", "least.n_shingles AS fewest_shingles"
            )
        )
        return checkpoint(
            lookup(entries, shared_buckets, "bucket").drop("bucket").distinct()
        )

    def _links_within_blocks(self, candidates: DataFrame) -> DataFrame:
        shingle_words = self.similarity.shingle_words

        def iter_shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for block in blocks(batch["text"], BLOCK_BYTES):
                shingles, offsets = build_shingle_sets(
                    batch["text"][block], shingle_words
                )
                yield from np.split(shingles, offsets[1:-1])

        # Replicate a few members of each block to a second block to connect a clique's blocks.
        replicate = (
            _deterministic_randint("visits", lit(self.block_shingles))
            < _SHARED_PER_BLOCK * self._weight()
        )
        primary = _deterministic_randint("home", col("blocks"))
        replica = _deterministic_randint("away", col("blocks"))
        block_ids = array_distinct(
            array(primary, when(replicate, replica).otherwise(primary))
        )
        assigned = candidates.select("*", inline("seats")).select(
            "leader",
            explode(block_ids).alias("block"),
            "node",
            "n_shingles",
            valid_utf8_text(),
        )
        return link_within_blocks(
            assigned, ["leader", "block"], iter_shingle_sets, self.similarity.percent
        )

    def _unsettled(self, multi_block: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members that could still match another component in their neighbourhood.

        `node` becomes the member's component root, and `shingles` keeps only those that occur in
        other components. The resulting rows are deduplicated. `is_main` flags the largest component
        in each neighbourhood.
        """
        members = multi_block.selectExpr(
            "node", "node AS root", "n_shingles", "inline(seats)"
        )
        members = map_to_roots(members, "root", roots)
        multi_component = (
            members.groupBy("leader", "root")
            .count()
            .groupBy("leader")
            .agg(
                F.max(struct("count", "root")).alias("main"),
                count("*").alias("components"),
            )
            .filter(col("components") > 1)
        )
        members = checkpoint(lookup(members, multi_component, "leader"))
        texts = members.select("node", "root").distinct().join(multi_block, "node")

        # A match needs an overlap of at least percent / (100 + percent) of the summed set sizes.
        percent = self.similarity.percent
        size = col("n_shingles")
        max_overlap = F.size("shingles").cast("long")
        can_match = (100 * max_overlap >= percent * size) & (
            (100 + percent) * max_overlap >= percent * (size + col("fewest_shingles"))
        )
        return (
            members.join(
                self._spanning_shingles(texts.select("node", "root", "text")), "node"
            )
            .filter(can_match)
            .selectExpr(
                "leader",
                "root AS node",
                "root = main.root AS is_main",
                "n_shingles",
                "shingles",
            )
            .distinct()
        )

    def _spanning_shingles(self, texts: DataFrame) -> DataFrame:
        """Return, for each `node`, its `shingles` that occur in more than one component."""
        shingle_words = self.similarity.shingle_words

        def compute_shingles(texts: pa.Array) -> dict:
            shingles, offsets = build_shingle_sets(texts, shingle_words)
            return {"shingles": to_list_array(offsets, shingles.view(np.int64))}

        sets = checkpoint(
            annotate_texts(texts, compute_shingles, "shingles array<long>").drop("text")
        )
        entries = sets.select("node", "root", explode("shingles").alias("shingle"))
        shared_shingles = (
            entries.groupBy("shingle")
            .agg((F.min("root") < F.max("root")).alias("spans"))
            .filter("spans")
        )
        return (
            lookup(entries, shared_shingles, "shingle", "semi")
            .groupBy("node")
            .agg(sort_array(collect_list("shingle")).alias("shingles"))
        )

    def _links_between_blocks(self, unresolved: DataFrame) -> DataFrame:
        """Find cross-block edges by hashing members into strips and comparing the strips pairwise.

        Each pair of strips forms a tile. Two strips of the main component are never paired.
        """
        row_hash = xxhash64("node", "shingles")
        weight = self._weight()
        is_main = col("is_main")
        weighted = with_group_aggregates(
            unresolved,
            ["leader"],
            row_hash,
            main_weight=(F.sum, when(is_main, weight).otherwise(0)),
            side_weight=(F.sum, when(is_main, 0).otherwise(weight)),
        )
        # Strips of the side (non-main) components are numbered first and paired with every strip.
        side_strips = ceil(col("side_weight") / self.block_shingles)
        main_strips = ceil(col("main_weight") / self.block_shingles)
        strip_id = when(is_main, side_strips + pmod(row_hash, main_strips))
        num_tiles = when(is_main, side_strips).otherwise(side_strips + main_strips)
        tiled = (
            weighted.filter(side_strips > 0)
            .withColumn("strip", strip_id.otherwise(pmod(row_hash, side_strips)))
            .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
            .select(
                "leader",
                least("strip", "partner").alias("low"),
                greatest("strip", "partner").alias("high"),
                "node",
                "n_shingles",
                "shingles",
            )
        )
        return link_within_blocks(
            tiled,
            ["leader", "low", "high"],
            lambda batch: (
                shingles.values.to_numpy() for shingles in batch["shingles"]
            ),
            self.similarity.percent,
        )

    def _weight(self) -> Column:
        """Return a document's contribution to block size: its clamped shingle count."""
        min_weight = max(1, self.block_shingles // _MOST_PER_BLOCK)
        max_weight = max(1, self.block_shingles // _FEWEST_PER_BLOCK)
        return least(greatest("n_shingles", lit(min_weight)), lit(max_weight))


def _deterministic_randint(salt: str, upper_bound: Column) -> Column:
    """Return a hash-based integer in `[0, upper_bound)` for each neighbourhood member."""
    return pmod(xxhash64(lit(salt), "leader", "node"), upper_bound)
