"""Vectorized text helpers that use flat NumPy arrays to avoid per-word or per-character loops."""

import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_ROW_OVERHEAD_BYTES = 64


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return slices for consecutive blocks of about `block_bytes`, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    block_ids = counts_to_offsets(sizes)[:-1] // block_bytes
    starts = np.flatnonzero(run_start_mask(block_ids)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of newline-terminated texts and their byte offsets. Nulls count as empty."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return b"\n".join([*encoded, b""]), counts_to_offsets(sizes + 1)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_utf8_buffer`, but return code points and code point offsets."""
    codepoints = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return codepoints, counts_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    )


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    return np.frombuffer(
        "".join(map(category, map(chr, range(sys.maxunicode + 1)))).encode(), "S2"
    )


@cache
def in_categories(*prefixes: str) -> np.ndarray:
    """Return a mask of the code points whose general category starts with any of `prefixes`."""
    category_bytes = unicode_categories().view(np.uint8).reshape(-1, 2)
    mask = np.zeros(len(category_bytes), bool)
    for prefix in prefixes:
        mask |= (category_bytes[:, : len(prefix)] == list(prefix.encode())).all(axis=1)
    return mask


@dataclass(frozen=True)
class Words:
    """The words in a block of texts, with ASCII letters lowercased.

    The words of text `i` are `values[bounds[i]:bounds[i + 1]]`. `starts` and `ends` are byte
    offsets into `data`, where text `i` begins at `text_starts[i]`.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on the ASCII `separators`, which must include the newline character."""
        data, text_starts = to_utf8_buffer(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        starts, ends = find_true_runs(np.frombuffer(data.translate(is_word_byte), bool))
        values = to_binary_array(
            counts_to_offsets(ends - starts),
            data.translate(_ASCII_LOWERCASE_TABLE, separators),
        )
        return cls(
            values,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            data,
            text_starts,
        )

    def in_code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets into `data` to code point offsets within each text."""
        if not len(byte_offsets):
            return byte_offsets
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[text_indices]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, starts)
        return byte_offsets - starts - num_continuations
