"""Password strength estimation based on zxcvbn (Wheeler, USENIX Security 2016).

An attacker tries dictionary words, dates, repeats and keyboard walks long before brute force. A
value's entropy is that of its minimum-cost segmentation into such patterns and brute-force spans.
Costs are in bits, the base-2 logarithm of the number of guesses, so segment costs are additive.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from math import inf, log2
from typing import NamedTuple

# Words commonly used in passwords, most likely first.
COMMON_WORDS = """
    password admin test secret pass root user login welcome letmein default guest master hello love
    iloveyou dragon monkey shadow sunshine princess football baseball soccer hockey superman batman
    summer winter spring autumn freedom whatever trustno access flower cookie cheese coffee orange
    banana purple silver golden tiger angel lucky happy magic money star super power computer
    internet server database postgres mysql oracle backup system service company office prod dev
    demo temp local private public token key api my the new
""".split()

# Leetspeak characters and the letters they replace.
LOOK_ALIKES, MEANT = "4@831!0$57", "aabeiiosst"

# Keyboard layouts as unshifted and shifted rows. Each row starts half a key right of the one above.
KEYBOARDS = (
    (
        ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
        ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"),
    ),
    ((string.ascii_lowercase,), (string.ascii_uppercase,)),
)
_DIRECTIONS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))

# Per-segment cost of guessing which of the five segment kinds it is.
SEGMENT_BITS = log2(5)
SHORTEST_WALK, LONGEST_WALK = 3, 26
# Repeat units up to this length are found with one regex scan per length, others by period search.
SHORT_UNIT = 16

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Maps each date pattern to the size of its search space.
_DATE_PATTERNS = {
    _YEAR: 200,
    rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}": 200 * 366 * 5,
    rf"{_DAY}([-/._]?){_MONTH}\2{_YEAR}": 200 * 366 * 5,
    rf"{_MONTH}([-/._]?){_DAY}\2{_YEAR}": 200 * 366 * 5,
    rf"(?:{_DAY}{_MONTH}|{_MONTH}{_DAY})\d\d": 100 * 366 * 2,
}
_NORMALIZATION_TABLE = str.maketrans(
    string.ascii_uppercase + LOOK_ALIKES, string.ascii_lowercase + MEANT
)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_OTHER_ALPHABET_SIZE = 100


class Segment(NamedTuple):
    """A matched span and its entropy. `kind` is word, date, repeat, walk or brute."""

    kind: str
    start: int
    end: int
    bits: float


class EntropyEstimator:
    """Estimates password entropy using a ranked word list, most likely first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        normalized = [word.translate(_NORMALIZATION_TABLE) for word in words]
        self.ranks = {
            word: rank for rank, word in reversed(list(enumerate(normalized, 1)))
        }
        self.beginnings = {
            word[:end] for word in normalized for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the entropy in bits and the segments of the minimum-cost segmentation."""
        return self._cheapest(value, {})

    def candidates(self, value: str) -> Iterator[Segment]:
        """Yield every word, date, repeat and keyboard walk in a value. Matches may overlap."""
        return self._candidates(value, {})

    def _cheapest(
        self, value: str, unit_bits: dict[str, float]
    ) -> tuple[float, list[Segment]]:
        segments_by_end = defaultdict(list)
        for segment in self._candidates(value, unit_bits):
            segments_by_end[segment.end].append(segment)
        bits_per_char = brute_force_bits(value)

        # `costs[end]` is the minimum cost of `value[:end]`; `backpointers[end]` its last segment.
        costs, backpointers = [0.0], [None]
        brute_start, brute_cost = 0, inf
        for end in range(1, len(value) + 1):
            if costs[-1] < brute_cost:
                brute_start, brute_cost = end - 1, costs[-1]
            brute_cost += bits_per_char
            brute_segment = Segment(
                "brute", brute_start, end, (end - brute_start) * bits_per_char
            )
            candidates = [*segments_by_end.get(end, ()), brute_segment]
            best = min(
                candidates,
                key=lambda candidate: costs[candidate.start] + candidate.bits,
            )
            costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return costs[-1], segments[::-1]

    def _candidates(self, value: str, unit_bits: dict[str, float]) -> Iterator[Segment]:
        yield from self._words(value)
        yield from _find_dates(value)
        yield from self._repeats(value, unit_bits)
        yield from _find_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self.beginnings
            ):
                if word in self.ranks:
                    bits = log2(self.ranks[word]) + _substitution_bits(
                        value[start:end], word
                    )
                    yield Segment("word", start, end, bits)
                end += 1

    def _repeats(self, value: str, unit_bits: dict[str, float]) -> Iterator[Segment]:
        """Yield repeat segments. Repeats can nest, so unit costs are memoized in `unit_bits`."""
        for start, unit, count in _find_repeats(value):
            if unit not in unit_bits:
                unit_bits[unit] = self._cheapest(unit, unit_bits)[0] - SEGMENT_BITS
            yield Segment(
                "repeat",
                start,
                start + count * len(unit),
                unit_bits[unit] + log2(count),
            )


def brute_force_bits(value: str) -> float:
    """Return the brute-force entropy per character, given the character classes in `value`."""
    chars = set(value)
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return log2(
        max(size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1)
    )


def _substitution_bits(token: str, word: str) -> float:
    """Count one bit for all caps or an initial capital, and one for each other change to `word`."""
    num_upper = sum(map(str.isupper, token))
    num_subs = sum(actual.lower() != expected for actual, expected in zip(token, word))
    return num_subs + (
        1 if token.isupper() else num_upper + (num_upper > token[0].isupper())
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, num_dates in _DATE_PATTERNS.items():
        for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
            yield Segment("date", *match.span(1), log2(num_dates))


def _find_repeats(value: str) -> Iterator[tuple[int, str, int]]:
    """Yield `(start, unit, count)` for tandem repeats with units of any length."""
    for period in range(1, min(SHORT_UNIT, len(value) // 2) + 1):
        for match in re.finditer(rf"(.{{{period}}})\1+", value, re.DOTALL):
            yield match.start(), match[1], len(match[0]) // period
    for (start, end), period in _find_periodic_runs(value, 0, len(value)).items():
        # A partial unit may come before or after the full repetitions.
        max_count, remainder = divmod(end - start, period)
        for unit_start in sorted({start, start + remainder}):
            unit = value[unit_start : unit_start + period]
            yield from ((unit_start, unit, count) for count in range(2, max_count + 1))


def _find_periodic_runs(value: str, low: int, high: int) -> dict[tuple[int, int], int]:
    """Map each maximal run of at least two periods in `low:high` to its smallest period.

    Only runs longer than `2 * SHORT_UNIT` are returned. Each lies in one half or touches the
    midpoint, so the search is O(n log n) (Main and Lorentz, Journal of Algorithms 1984).
    """
    if high - low <= 2 * SHORT_UNIT:
        return {}
    mid = (low + high) // 2
    runs = _find_periodic_runs(value, low, mid) | _find_periodic_runs(value, mid, high)
    left, right = value[low:mid], value[mid:high]
    prefix_lens = _common_prefix_lengths(right, left + right)
    suffix_lens = _common_prefix_lengths(left[::-1], (left + right)[::-1])[::-1]
    for position, suffix_len, prefix_len in zip(
        range(low, high + 1), suffix_lens, prefix_lens
    ):
        period = abs(position - mid)
        if not 0 < period <= suffix_len + prefix_len:
            continue
        start = min(position, mid) - suffix_len
        end = max(position, mid) + prefix_len
        extends_left = start > 0 and value[start - 1] == value[start - 1 + period]
        extends_right = end < len(value) and value[end] == value[end - period]
        if end - start > 2 * SHORT_UNIT and not (extends_left or extends_right):
            runs[start, end] = min(period, runs.get((start, end), period))
    return runs


def _common_prefix_lengths(pattern: str, text: str) -> list[int]:
    """Return the common prefix length with `pattern` at each offset from 0 through `len(text)`."""
    joined = [*pattern, None, *text, ""]
    lengths, start, end = [0] * len(joined), 0, 0
    for i in range(1, len(joined)):
        length = min(end - i, lengths[i - start]) if i < end else 0
        while joined[length] == joined[i + length]:
            length += 1
        lengths[i] = length
        if i + length > end:
            start, end = i, i + length
    return lengths[len(pattern) + 1 :]


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift toggles."""
    for num_keys, adjacency in _build_keyboard_graphs():
        steps = [adjacency.get(pair) for pair in zip(value, value[1:])]
        for start in range(len(steps)):
            bits, prev_direction = log2(num_keys), None
            for end in range(start + 2, min(start + LONGEST_WALK, len(value)) + 1):
                if not steps[end - 2]:
                    break
                direction, shift_changed = steps[end - 2]
                bits += (direction != prev_direction) * log2(
                    len(_DIRECTIONS)
                ) + shift_changed
                prev_direction = direction
                if end - start >= SHORTEST_WALK:
                    yield Segment("walk", start, end, bits + log2(end - start))


@cache
def _build_keyboard_graphs() -> list[tuple[int, dict]]:
    """Return each layout's key count and a map of adjacent keys to `(direction, shift_changed)`."""
    graphs = []
    for layers in KEYBOARDS:
        keys = {
            (shift, row, column): key
            for shift, rows in enumerate(layers)
            for row, row_keys in enumerate(rows)
            for column, key in enumerate(row_keys)
        }
        adjacency = {
            (key, keys[neighbour]): (
                (row_delta, column_delta),
                shift != neighbour_shift,
            )
            for (shift, row, column), key in keys.items()
            for row_delta, column_delta in _DIRECTIONS
            for neighbour_shift in (0, 1)
            if (neighbour := (neighbour_shift, row + row_delta, column + column_delta))
            in keys
        }
        graphs.append((len(keys), adjacency))
    return graphs
