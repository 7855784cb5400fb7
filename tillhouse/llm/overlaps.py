"""Exact Jaccard similarity within blocks of sets, returned as a spanning forest.

A block of n similar sets produces n - 1 edges rather than one edge per pair.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.texts import run_start_mask
from tillhouse.llm.union_find import find_roots

_MAX_MATRIX_CELLS = 1 << 22
_LINKS_PER_BATCH = 10_000


def link_within_blocks(
    members: DataFrame,
    block_cols: Sequence[str],
    extract_sets: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    threshold_percent: int,
) -> DataFrame:
    """Return edges `(a, b)` that connect each `node` to all similar nodes in the same block.

    Grouping by `block_cols` must produce groups of bounded size. `extract_sets` returns one set per
    row of a batch. It may omit elements that cannot be shared, as `n_shingles` holds the full size.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *keys, nodes, sizes = (
                batch.select([*block_cols, "node", "n_shingles"]).to_pydict().values()
            )
            yield from zip(zip(*keys), nodes, sizes, extract_sets(batch))

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for _, block_rows in groupby(iter_rows(batches), itemgetter(0)):
            _, nodes, sizes, sets = zip(*block_rows)
            for node, root in zip(
                nodes, cluster_similar_sets(sets, np.array(sizes), threshold_percent)
            ):
                if node != nodes[root]:
                    src.append(nodes[root])
                    dst.append(node)
            if len(src) >= _LINKS_PER_BATCH:
                yield pa.record_batch({"a": src, "b": dst})
                src, dst = [], []
        if src:
            yield pa.record_batch({"a": src, "b": dst})

    sorted_members = members.repartition(*block_cols).sortWithinPartitions(
        *block_cols, "node"
    )
    return sorted_members.mapInArrow(link_partition, "a long, b long")


def cluster_similar_sets(
    sets: Sequence[np.ndarray], sizes: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Two sets share an edge if their Jaccard similarity is at least `threshold_percent`.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))

    # Prune sets with too few shared elements to reach the threshold.
    is_candidate = (
        100 * np.bincount(set_ids[is_shared], minlength=len(sets))
        >= threshold_percent * sizes
    )
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) < 2:
        return np.arange(len(sets))
    element_mask = is_shared & is_candidate[set_ids]
    intersection = _intersection_sizes(
        len(candidates),
        (np.cumsum(is_candidate) - 1)[set_ids[element_mask]],
        (np.cumsum(is_run_start & is_shared) - 1)[element_mask],
    )
    union = sizes[candidates, None] + sizes[candidates] - intersection
    src, dst = np.nonzero(np.triu(100 * intersection >= threshold_percent * union, 1))
    return find_roots(len(sets), candidates[src], candidates[dst])


def _intersection_sizes(
    num_sets: int, set_ids: np.ndarray, element_ids: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    The matrix is built in column chunks, so `element_ids` must be sorted.
    """
    intersection = np.zeros((num_sets, num_sets), np.int64)
    num_elements = element_ids[-1] + 1
    chunk_size = min(num_elements, max(1, _MAX_MATRIX_CELLS // num_sets))
    for start in range(0, num_elements, chunk_size):
        chunk = slice(*np.searchsorted(element_ids, [start, start + chunk_size]))
        incidence = np.zeros((num_sets, chunk_size), np.float32)
        incidence[set_ids[chunk], element_ids[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
