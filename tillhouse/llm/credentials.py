"""Detect secrets in text using three regex patterns and entropy scoring of credential values.

The patterns find long keys and tokens. They miss passwords that are short or contain punctuation,
so each value that follows a credential name is also scored by its minimum-entropy segmentation.
The segments distinguish placeholders such as `your_token_here` from real values, and the entropy
distinguishes human-chosen passwords from generated keys.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.guessing import COMMON_WORDS, EntropyEstimator, Segment
from tillhouse.llm.spans import sort_spans
from tillhouse.llm.tasks import annotate_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "weak", "strong")
STRONG_ENTROPY_BITS = 50.0

# Placeholder words, and the keywords they combine with in phrases such as `your_token_here`.
PLACEHOLDERS = """
    none null nil true false undefined empty required optional string str example sample dummy
    placeholder redacted hidden changeme todo your here insert enter
""".split()
_CREDENTIAL_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "api",
    "key",
    "my",
    "the",
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

_CREDENTIAL_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_CREDENTIAL_PATTERN = re.compile(
    rf"""
      {_CREDENTIAL_NAME_PATTERN}["']?\ *(?:=>|:=|[:=])\ *(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"',;]+))
    | --{_CREDENTIAL_NAME_PATTERN}\ +([^\s"'-]\S*)
    | bearer\ +([\w.~+/=-]{{16,}})
    | ://[^\s:/@]+:([^\s/@]+)@
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_REFERENCE_PATTERN = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|\{\{.*|<.*>|%\(?\w+\)?s?%?|[\w.]+[(\[]|[\w.]+\(.*\)"
)
# Texts that do not match this cannot match any secret pattern, so they are skipped.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|bearer )|://[^ :/@]+:|AKIA|[0-9a-f]{{16}}"
)


def find_secrets(
    documents: DataFrame,
    words: Sequence[str] = COMMON_WORDS,
    strong_bits: float = STRONG_ENTROPY_BITS,
) -> DataFrame:
    """Add a `spans` column of detected secrets, sorted by position.

    Each span is `(kind, start, end, guess_bits)`, with offsets in code points. `assign`, `access`
    and `hex` are regex matches, leftmost and non-overlapping within a kind. `weak` and `strong` are
    credential values with entropy below `strong_bits` and at or above it, respectively, assuming a
    dictionary attack that tries `words` in order. Only these two kinds have `guess_bits`.

    Null and empty texts have no spans. Long texts and values are not truncated. Runtime is linear
    in text length and about O(n log n) per value, plus the same again for each distinct repeated
    unit in the value. Duplicate rows get identical results, empty input gives empty output, and an
    existing `spans` column is overwritten.
    """
    estimator = EntropyEstimator([*words, *PLACEHOLDERS, *_CREDENTIAL_KEYWORDS])

    def scan_batch(texts: pa.Array) -> dict:
        spans_by_text = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[i].as_py()
            spans = [
                *_find_pattern_spans(text),
                *_score_credential_values(text, estimator, strong_bits),
            ]
            spans_by_text[i] = sort_spans(spans, KINDS)
        return {"spans": spans_by_text}

    schema = (
        "spans array<struct<kind: string, start: int, end: int, guess_bits: double>>"
    )
    return annotate_texts(documents, scan_batch, schema)


def _find_pattern_spans(text: str) -> Iterator[tuple]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span(), None
    for kind, pattern in _KEY_PATTERNS.items():
        for match in pattern.finditer(text):
            yield kind, *match.span(), None


def _score_credential_values(
    text: str, estimator: EntropyEstimator, strong_bits: float
) -> Iterator[tuple]:
    for match in _CREDENTIAL_PATTERN.finditer(text):
        value = match[match.lastindex]
        if _REFERENCE_PATTERN.fullmatch(value):
            continue
        entropy_bits, segments = estimator.cheapest(value)
        if not _is_placeholder(value, segments):
            yield "strong" if entropy_bits >= strong_bits else "weak", *match.span(
                match.lastindex
            ), entropy_bits


def _is_placeholder(value: str, segments: list[Segment]) -> bool:
    """Return whether a value has only placeholder words and `xxx` masks, ignoring keywords and punctuation."""
    parts = [value[segment.start : segment.end].lower() for segment in segments]
    parts = [part for part in parts if any(map(str.isalnum, part))]
    non_keywords = [part for part in parts if part not in _CREDENTIAL_KEYWORDS]
    # A value made up only of keywords, such as `password`, is a real (if very weak) credential.
    if parts and not non_keywords:
        return False
    return all(part in PLACEHOLDERS or set(part) == {"x"} for part in non_keywords)
