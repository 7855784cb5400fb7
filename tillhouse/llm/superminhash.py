"""Word shingling and SuperMinHash signatures (Ertl, 2017), vectorized over blocks of texts."""

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from tillhouse.llm.texts import (
    Words,
    counts_to_offsets,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    run_start_mask,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FRACTION_BITS = np.uint64(32)
_FRACTION_MASK = np.uint64((1 << 32) - 1)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    A text with fewer than `shingle_size` words has one shingle; a text with no words has none.
    """
    words = Words.of(texts)
    dict_encoded = words.values.dictionary_encode()
    word_hashes = hash_array(dict_encoded.dictionary.to_numpy(False), categorize=False)

    # Zero-pad each text so that short texts still produce a full shingle.
    word_counts = np.diff(words.bounds)
    starts = counts_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        dict_encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    counts = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of `size` slots for each set.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity.

    Each element generates its own Fisher-Yates permutation of the slots, and yields the candidate
    value `rank + fraction` for the slot at each rank. Each slot keeps its minimum. With only one
    candidate per rank, an element is rarely the minimum in many slots, which lowers the variance. A
    set terminates early once all its slots are filled, because later ranks only give larger values.
    """
    num_sets = len(offsets) - 1
    empty_sentinel = np.iinfo(np.uint64).max
    signatures = np.full((num_sets, size), empty_sentinel, np.uint64)
    set_ids = offsets_to_group_ids(offsets)
    active_sets = np.flatnonzero(np.diff(offsets))
    is_active = np.ones(num_sets, bool)
    shuffle_state = _FisherYatesState(size)
    for rank in range(size):
        if not len(elements):
            break
        elements = elements + _GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_offsets = (random_bits >> _FRACTION_BITS) * np.uint64(
            size - rank
        ) >> _FRACTION_BITS
        slots = shuffle_state.swap(rank, rank + swap_offsets.view(np.int64))
        candidates = np.uint64(rank) << _FRACTION_BITS | random_bits & _FRACTION_MASK
        np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)

        is_active[active_sets] = signatures[active_sets].max(axis=1) == empty_sentinel
        active_sets = active_sets[is_active[active_sets]]
        element_mask = is_active[set_ids]
        elements = elements[element_mask]
        set_ids = set_ids[element_mask]
        shuffle_state.keep(element_mask)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed hash per signature and LSH band, seeded by band index to separate bands."""
    num_sets, size = signatures.shape
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (num_sets, 1))
    for row in range(size // num_bands):
        keys = mix64(keys + signatures[:, row :: size // num_bands])
    return keys.view(np.int64)


class _FisherYatesState:
    """The state of an incremental Fisher-Yates shuffle for each element.

    Elements of large sets finish after one swap, so permutations are allocated only for the rest.
    """

    def __init__(self, size: int):
        self.identity = np.arange(size, dtype=np.min_scalar_type(size - 1))
        self.first_swaps = self.permutations = self.begins = None

    def swap(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Swap the slots at `rank` and `swap_indices`, and return the slots selected for `rank`."""
        if rank == 0:
            self.first_swaps = swap_indices
            return swap_indices
        slots = self.permutations[self.begins + swap_indices]
        self.permutations[self.begins + swap_indices] = self.permutations[
            self.begins + rank
        ]
        return slots

    def keep(self, element_mask: np.ndarray) -> None:
        """Keep tracking only the elements selected by `element_mask`."""
        if self.permutations is not None:
            self.begins = self.begins[element_mask]
            return
        swap_indices = self.first_swaps[element_mask]
        self.permutations = np.tile(self.identity, len(swap_indices))
        self.begins = np.arange(len(swap_indices)) * len(self.identity)
        self.permutations[self.begins + swap_indices] = 0
