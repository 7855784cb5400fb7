"""An FM-index over one shard's sequence of word IDs (Ferragina and Manzini, FOCS 2000).

All methods are vectorized over arrays of queries.
"""

import numpy as np

from tillhouse.llm.texts import counts_to_offsets, run_start_mask

SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level.

    Uses the wavelet matrix layout: the nodes of a level are contiguous, with the 0 branches first,
    so descending a level takes a single rank query and no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            left = symbols.compress(~bits)
            self.levels.append((1 << shift, BitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self.leaf_starts = np.zeros(alphabet_size, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for mask, bits, num_zeros in self.levels:
            num_ones = bits.rank(positions)
            positions = np.where(
                symbols & mask, num_zeros + num_ones, positions - num_ones
            )
        return positions - self.leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, bits, num_zeros in self.levels:
            is_set = bits[positions]
            num_ones = bits.rank(positions)
            symbols += mask * is_set
            positions = np.where(is_set, num_zeros + num_ones, positions - num_ones)
        return symbols, positions - self.leaf_starts[symbols]


class FmIndex:
    """Phrase search over a sequence of positive symbols. A *row* is a suffix array index."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = SAMPLE_INTERVAL):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(terminated)
        self.counts = np.bincount(terminated)
        self.first_rows = counts_to_offsets(self.counts)
        self.preceding = WaveletTree(terminated[suffix_array - 1], len(self.counts))
        is_sampled = suffix_array % sample_interval == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase `symbols[start:end]`.

        Uses backward search, and stops early for a phrase once its row range is empty.
        """
        is_known = (symbols > 0) & (symbols < len(self.counts))
        is_known[is_known] = self.counts[symbols[is_known]] > 0
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.first_rows[-1])
        active, offset = np.flatnonzero(ends > starts), 1
        while len(active):
            can_extend = is_known[ends[active] - offset]
            high[active[~can_extend]] = 0
            active = active[can_extend]
            symbol = symbols[ends[active] - offset]
            for bound in (low, high):
                bound[active] = self.first_rows[symbol] + self.preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (ends[active] - offset > starts[active])
            ]
            offset += 1
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            resolved = self.sampled[rows]
            positions[pending[resolved]] = (
                self.samples[self.sampled.rank(rows[resolved])] + steps
            )
            symbols, ranks = self.preceding.read(rows[~resolved])
            pending = pending[~resolved]
            rows = self.first_rows[symbols] + ranks
            steps = steps + 1
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round.

    The last symbol is unique, so no tied prefix runs past the end.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[sort_order]]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied.compress(is_tied)
        suffixes = suffixes.compress(is_tied)
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
