from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.made_up_corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, words
from tests.support import assert_rows_equal
from tillhouse.llm.near_dedup import (
    BLOCK_SHINGLES,
    mark_near_duplicates,
    without_near_duplicates,
)
from tillhouse.llm.superminhash import compute_signatures
from tillhouse.llm.texts import counts_to_offsets, mix64
from tillhouse.llm.union_find import find_components
from tillhouse.session import create_small_df


def brute_force(rows):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    for i, (doc_id, _) in enumerate(rows):
        representative = min(
            components[i], key=lambda j: (rows[j][0] is None, rows[j][0], j)
        )
        yield doc_id, len(shingle_sets[i]), rows[representative][0], representative == i


def make_edge_case_texts():
    rng = Random(1)

    def replace_random_tokens(tokens, n_edits):
        tokens = list(tokens)
        for i in rng.sample(range(len(tokens)), n_edits):
            tokens[i] = f"edit{rng.random()}"
        return tokens

    base = words(rng, 100)
    boilerplate = words(rng, 64)
    chain = [words(rng, 90)]
    for _ in range(40):
        chain.append(replace_random_tokens(chain[-1], 2))
    # Variants near the similarity threshold: only some pairs match, and not via a representative.
    texts = [replace_random_tokens(base, rng.randint(2, 3)) for _ in range(150)]
    texts += [boilerplate + words(rng, rng.randint(8, 40)) for _ in range(120)]
    texts += chain + [words(Random(2), 30)] * 150
    return [
        *map(" ".join, texts),
        "a b",
        "A\tb",
        "a b c",
        "É",
        "é",
        LONG_TEXT + " and more",
    ]


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 1500])
def test_components_match_brute_force_across_block_sizes(spark, block_shingles):
    rows = [*enumerate(make_edge_case_texts()), *EDGE_CASE_ROWS, (None, "a b")]
    marked_df = mark_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert_rows_equal(marked_df.drop("text"), brute_force(rows))


def test_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 75)),
        (3, make_text("b", 100)),
        (4, make_text("b", 74)),
    ]
    assert_rows_equal(
        mark_near_duplicates(documents(spark, rows)).drop("text"),
        [(1, 100, 1, True), (2, 75, 1, False), (3, 100, 3, True), (4, 74, 4, True)],
    )
    assert_rows_equal(
        without_near_duplicates(documents(spark, rows + rows))[["doc_id"]],
        zip([1, 3, 4]),
    )


def test_early_termination_does_not_change_signatures():
    size, counts = 16, np.array([1, 0, 3, 200, 12])
    elements = (
        np.random.default_rng(0).integers(1 << 62, size=counts.sum()).astype(np.uint64)
    )
    signatures = compute_signatures(elements, counts_to_offsets(counts), size)
    for set_elements, signature in zip(
        np.split(elements, np.cumsum(counts)), signatures
    ):
        min_hashes = [(1 << 64) - 1] * size
        for element in set_elements:
            permutation = list(range(size))
            steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(
                0x9E3779B97F4A7C15
            )
            for rank, hash_value in enumerate(mix64(element + steps).tolist()):
                swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], rank << 32 | hash_value % (1 << 32)
                )
        assert signature.tolist() == min_hashes


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, size = 500, 128
    unions = (
        np.random.default_rng(0).integers(1 << 62, size=(trials, 40)).astype(np.uint64)
    )
    offsets = counts_to_offsets(np.full(trials, 30))
    left_signatures, right_signatures = (
        compute_signatures(subsets.ravel(), offsets, size)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_union_find_merges_components_across_partitions(spark):
    edges = [(i, i + 1) for i in range(300)] + [(-1, 1000 + i) for i in range(100)]
    edges.append((-5, -6))
    components = defaultdict(set)
    for node, root in find_components(
        create_small_df(spark, edges, "a long, b long"), 80
    ).collect():
        components[root].add(node)
    expected = [{-5, -6}, {-1, *range(1000, 1100)}, set(range(301))]
    assert sorted(components.values(), key=len) == expected
