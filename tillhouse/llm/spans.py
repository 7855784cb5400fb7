"""Text spans: arrays of `(kind, start, end)` with code point offsets and exclusive ends."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_sort,
    concat_ws,
    length,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

Span = tuple[str, int, int]


def sort_spans(spans: Iterable[tuple], kinds: Sequence[str]) -> list[tuple]:
    """Sort spans by start offset, breaking ties by the order of `kinds`."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each contiguous range of `text` covered by `spans` with `replacement`.

    Spans must be sorted by start. They may overlap or be adjacent, and `kind` is not required.
    Null text stays null.
    """
    # Sorting the ends independently of the starts preserves the covered ranges, and hence the gaps.
    ends = array_sort(spans["end"])
    gaps = zip_with(
        array_prepend(ends, 0),
        array_append(spans["start"], length(text)),
        lambda begin, end: struct(begin.alias("begin"), (end - begin).alias("length")),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )
    segments = transform(
        retained_gaps, lambda gap: substring(text, gap["begin"] + 1, gap["length"])
    )
    return when(text.isNotNull(), array_join(segments, replacement))
