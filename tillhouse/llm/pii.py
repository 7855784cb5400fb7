"""PII detection using four regex patterns and a conditional random field (CRF) over word shapes.

The patterns match PII with a fixed syntax: email and IP addresses, card numbers and international
phone numbers. The CRF tags every word of every line to add context-dependent PII, such as names,
street addresses and local phone numbers. Its features are word shapes (`Xx`, `(ddd)`, `ddd-dddd`)
and a few cue words, so it cannot memorise individuals in its training data.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.llm.crf import ChainModel, shift_within_chains
from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.spans import Span, sort_spans
from tillhouse.llm.tasks import annotate_texts
from tillhouse.llm.texts import (
    counts_to_offsets,
    to_binary_array,
    code_points,
    in_categories,
    find_true_runs,
)

MAX_EXAMPLES = 5000
PATTERN_KINDS = ("email", "ip", "card", "phone")

# Context words that indicate nearby PII, grouped by cue type.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "name": "name",
    "is": "is",
    "street": "street avenue road lane drive boulevard ave rd blvd",
    "rue": "rue calle",
    "phone": "call phone tel telephone fax mobile",
    "ssn": "ssn",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
}

# Word attributes and the relative word offsets at which the CRF uses them as features.
FEATURE_TEMPLATES = {
    "shape": (-2, -1, 0, 1, 2),
    "cue": (-2, -1, 0, 1, 2),
    "outline": (0,),
    "ending": (-1, 0),
}
_UNSEEN, _NO_WORD = 0, 1
_BLOCK_BYTES = 1 << 20
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_SHAPE_CORE_PATTERN = re.compile(rb"[(\[+]?[Xxd](?:.*[Xxd])?[)\]]?", re.DOTALL)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# Maps each kind to (prefilter, pattern, validator). To avoid rescanning long runs, the email pattern
# consumes a word whether or not an @ follows, and the IP pattern only starts at a run's first digit.
_PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[re.Match], object]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]\.[0-9]+\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
    ),
    "card": (r"[0-9]([ -]?[0-9]){11}", re.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
}


@dataclass(frozen=True)
class PiiTagger:
    """A BIO tagger: label 0 is outside, `2k + 1` begins a `kinds[k]` span, `2k + 2` is inside it."""

    kinds: tuple[str, ...]
    numbers: dict[bytes, int]
    field: ChainModel

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield `(text_index, span)` for each tagged span."""
        words = _ShapedWords.of(texts)
        labels = self.field.decode(words.features(self.numbers), words.line_lengths)
        kind_ids = (labels + 1) // 2
        is_continuation = (labels % 2 == 0) & (
            kind_ids == shift_within_chains(kind_ids, words.line_lengths, -1, -1)
        )
        first_words = np.flatnonzero((kind_ids > 0) & ~is_continuation)
        last_words = np.flatnonzero((kind_ids > 0) & ~np.roll(is_continuation, -1))
        for first, last in zip(first_words, last_words):
            if core := _SHAPE_CORE_PATTERN.search(
                words.classes, words.starts[first], words.ends[last]
            ):
                text_index = (
                    np.searchsorted(words.text_starts, core.start(), "right") - 1
                )
                start, end = (
                    int(offset - words.text_starts[text_index])
                    for offset in core.span()
                )
                yield text_index, (self.kinds[kind_ids[first] - 1], start, end)


def train_pii_tagger(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> PiiTagger:
    """Train a tagger on up to `max_examples` short texts with `spans` of `(kind, start, end)`.

    Each word takes the label of a span it overlaps. Null texts and null span lists are treated as
    empty, and incomplete spans are skipped. Empty input produces a tagger that finds nothing.
    """
    examples = labelled_df.select("text", "spans")
    sample = bounded_sample(examples, max_examples, xxhash64("text", "spans")).toArrow()
    words = _ShapedWords.of(sample["text"].combine_chunks())
    spans = [
        (
            span["kind"],
            text_start + span["start"],
            min(text_start + span["end"], text_end),
        )
        for text_spans, text_start, text_end in zip(
            sample["spans"].to_pylist(), words.text_starts, words.text_starts[1:]
        )
        for span in text_spans or ()
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    labels = np.zeros(len(words.starts), np.int64)
    for kind, start, end in spans:
        span_labels = labels[
            words.ends.searchsorted(start, "right") : words.starts.searchsorted(end)
        ]
        span_labels[:] = 2 * kinds.index(kind) + 2
        span_labels[:1] -= 1

    distinct_values = sorted(
        {value for values, _ in words.attributes.values() for value in values}
    )
    vocabulary = {
        value: value_id for value_id, value in enumerate(distinct_values, _NO_WORD + 1)
    }
    features = words.features(vocabulary)
    weights_shape = (
        features.shape[1] * (len(vocabulary) + _NO_WORD + 1),
        2 * len(kinds) + 1,
    )
    crf = ChainModel.fit(features, words.line_lengths, labels, weights_shape, l2=0.1)
    return PiiTagger(kinds, vocabulary, crf)


def find_pii(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add PII `spans` of `(kind, start, end)`, with code point offsets, sorted by position.

    Pattern matches are leftmost and non-overlapping within a kind; those that fail validation are
    dropped. Tagger spans are added unless a pattern match already covers them. Null and empty texts
    have no spans, and runtime is linear in text length. Duplicate rows get identical results, empty
    input produces empty output, and an existing `spans` column is overwritten.
    """

    def find_spans(texts: pa.Array) -> dict:
        pattern_spans = _find_pattern_spans(texts)
        tagger_spans = [[] for _ in pattern_spans]
        for text_index, span in tagger.spans(texts):
            tagger_spans[text_index].append(span)
        kinds = PATTERN_KINDS + tagger.kinds
        return {
            "spans": [
                _merge_spans(*spans, kinds)
                for spans in zip(pattern_spans, tagger_spans)
            ]
        }

    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return annotate_texts(documents, find_spans, schema, _BLOCK_BYTES)


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, validator) in _PATTERNS.items():
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            matches = filter(validator, pattern.finditer(texts[text_index].as_py()))
            spans_by_text[text_index] += [(kind, *match.span()) for match in matches]
    return spans_by_text


def _merge_spans(
    pattern_spans: list[Span], tagger_spans: list[Span], kinds: tuple[str, ...]
) -> list[Span]:
    pattern_spans = sort_spans(pattern_spans, kinds)
    starts = [start for _, start, _ in pattern_spans]
    running_max_end = [0, *accumulate((end for _, _, end in pattern_spans), max)]
    uncovered_spans = [
        span
        for span in tagger_spans
        if span[2] > running_max_end[bisect_right(starts, span[1])]
    ]
    return sort_spans(pattern_spans + uncovered_spans, kinds)


@dataclass(frozen=True)
class _ShapedWords:
    """The words in a block of texts, as offsets into `classes` (one byte per code point).

    Each attribute is dictionary-encoded as a list of values and a per-word index into that list.
    """

    classes: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: dict[str, tuple[list[bytes], np.ndarray]]

    @classmethod
    def of(cls, texts: pa.Array) -> "_ShapedWords":
        char_codes, text_starts = code_points(texts)
        classes, letters = (
            table.take(char_codes) for table in _build_character_tables()
        )
        starts, ends = find_true_runs(classes != ord(" "))
        line_lengths = np.diff(
            starts.searchsorted(np.flatnonzero(char_codes == ord("\n"))), prepend=0
        )

        # Collapse lowercase runs to "x" and uppercase runs to "XX" so shapes ignore run length.
        is_dropped = (classes == np.roll(classes, 1)) & (classes == ord("x"))
        is_upper = classes == ord("X")
        is_dropped |= is_upper & np.roll(is_upper, 1) & np.roll(is_upper, 2)
        shapes = _split_words(
            classes.compress(~is_dropped).tobytes()
        ).dictionary_encode()
        shape_features = [
            _extract_shape_features(shape) for shape in shapes.dictionary.to_pylist()
        ]
        attributes = {
            name: (
                [values[index] for values in shape_features],
                shapes.indices.to_numpy(),
            )
            for index, name in enumerate(("shape", "outline", "ending"))
        }

        trimmed_words = pc.ascii_trim(
            _split_words(letters.tobytes()).view(pa.large_string()), "."
        )
        cue_indices = pc.index_in(
            trimmed_words, pa.array(list(_CUE_BY_WORD))
        ).fill_null(len(_CUE_BY_WORD))
        attributes["cue"] = (
            [name.encode() for name in (*_CUE_BY_WORD.values(), "")],
            cue_indices.to_numpy(),
        )
        return cls(
            classes.tobytes(), text_starts, starts, ends, line_lengths, attributes
        )

    def features(self, vocabulary: dict[bytes, int]) -> np.ndarray:
        """Build the feature matrix: one column per template, each with its own feature id range."""
        columns = []
        for name, offsets in FEATURE_TEMPLATES.items():
            values, indices = self.attributes[name]
            value_ids = np.array(
                [vocabulary.get(value, _UNSEEN) for value in values], np.int32
            )[indices]
            for offset in offsets:
                base_id = len(columns) * (len(vocabulary) + _NO_WORD + 1)
                columns.append(
                    base_id
                    + shift_within_chains(
                        value_ids, self.line_lengths, offset, _NO_WORD
                    )
                )
        return np.stack(columns).T


def _extract_shape_features(shape: bytes) -> tuple[bytes, bytes, bytes]:
    """Return the core shape, the core with repeats collapsed, and the punctuation mark after it.

    The core is the shape stripped of its outer punctuation.
    """
    core = _SHAPE_CORE_PATTERN.search(shape)
    if not core:
        return b"-", b"-", b""
    return (
        core[0],
        re.sub(rb"(.)\1+", rb"\1", core[0]),
        shape[core.end() : core.end() + 1],
    )


def _split_words(data: bytes) -> pa.Array:
    starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != ord(" "))
    return to_binary_array(counts_to_offsets(ends - starts), data.translate(None, b" "))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping code points to shape classes and normalized cue characters."""
    is_letter = in_categories("L", "M")
    is_digit = in_categories("Nd")
    classes = np.full(len(is_letter), ord("*"), np.uint8)
    classes[:128] = np.arange(128)
    classes[is_letter], classes[in_categories("Lu")], classes[is_digit] = b"xXd"

    letters = np.full(len(is_letter), ord("."), np.uint8)
    letters[is_letter | is_digit] = ord("?")
    letters[ord("A") : ord("Z") + 1] = letters[ord("a") : ord("z") + 1] = np.arange(
        26
    ) + ord("a")
    for table in (classes, letters):
        table[in_categories("Z")] = table[: ord(" ")] = ord(" ")
    return classes, letters
