"""Find benchmark passages in a training corpus, with an FM-index per shard.

Each task splits its documents into size-bounded shards and builds a word-level index for one shard
at a time. Every benchmark window (word n-gram) is located by backward search, and overlapping or
adjacent matches are merged into spans to remove. The corpus is never shuffled, so a passage that
appears in many documents does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.fm_index import FmIndex
from tillhouse.llm.frames import checkpoint, unique_column_name
from tillhouse.llm.spans import replace_spans
from tillhouse.llm.tasks import annotate_texts
from tillhouse.llm.texts import (
    Words,
    counts_to_offsets,
    counted,
    to_list_array,
    offsets_to_group_ids,
    concat_ranges,
)

WINDOW_WORDS = 10
MIN_SHARD_BYTES = 1 << 20
BENCHMARK_BLOCK_BYTES = 1 << 24

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_ITEM_OVERHEAD_BYTES = 64
_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against a benchmark of `item_id` and `text` rows.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII punctuation and case. The following columns are added or overwritten:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a matching window;
    - `item_ids`, the distinct IDs of matching items as sorted strings, with null mapped to empty;
    - `spans`, the runs of matched words, as code point offsets (`start`, `end`) and word indices.

    Null and empty texts have no words. An oversized text gets its own shard. Duplicate documents
    get identical results, and duplicate items count once. An empty benchmark matches nothing, and
    an empty corpus gives an empty result. The benchmark is broadcast in blocks of about
    `benchmark_block_bytes`; each additional block requires another pass over the corpus. Unless
    `shard_bytes` is given, shards are sized to match the block, so that search and indexing cost
    about the same. Neither size affects the results.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    sc = documents.sparkSession.sparkContext

    def search_block(df: DataFrame, items: pa.Table) -> DataFrame:
        windows_bc = sc.broadcast(_Windows.of(items, window_words))
        shard_size = shard_bytes or max(MIN_SHARD_BYTES, items["text"].nbytes)
        return annotate_texts(
            df, lambda texts: windows_bc.value.find(texts), _FINDINGS_SCHEMA, shard_size
        )

    item_blocks = _iter_benchmark_blocks(benchmark, benchmark_block_bytes)
    annotated_df = search_block(documents, next(item_blocks))
    for items in item_blocks:
        previous_col = unique_column_name(annotated_df, "earlier")
        previous_df = checkpoint(
            annotated_df.withColumn(previous_col, struct("item_ids", "spans"))
        )
        annotated_df = _merge_findings(search_block(previous_df, items), previous_col)

    matched_word_count = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    return annotated_df.withColumn("n_hit", matched_word_count.cast("long"))


def remove_contamination(annotated_df: DataFrame) -> DataFrame:
    """Remove the `spans` found by `find_contamination` from each `text`."""
    return annotated_df.withColumn(
        "text", replace_spans(col("text"), col("spans"))
    ).drop("spans")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct items to the driver one block at a time. Always yields at least one block."""
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        coalesce("text", lit("")).alias("text"),
    )
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    block_count = ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
    return (
        items_df.filter(block_id == i).distinct().toArrow() for i in range(block_count)
    )


def _merge_findings(annotated_df: DataFrame, previous_col: str) -> DataFrame:
    """Merge the current block's findings with those accumulated in `previous_col`."""
    # Starts and ends are sorted independently; a merged span ends where the next start exceeds its end.
    merge_sql = """
        zip_with(
            filter({spans}, (span, at) -> at = 0 OR span.first_word > {ends}[at - 1].end_word),
            filter({ends}, (span, at) ->
                coalesce(get({spans}, at + 1).first_word > span.end_word, true)),
            (head, tail) -> named_struct(
                'start', head.start, 'end', tail.end,
                'first_word', head.first_word, 'end_word', tail.end_word))
    """
    previous_findings = col(previous_col)
    spans = concat("spans", previous_findings["spans"])
    ends = transform(spans, lambda span: span.dropFields("start", "first_word"))
    return (
        annotated_df.withColumns(
            {
                "item_ids": sort_array(
                    array_union("item_ids", previous_findings["item_ids"])
                ),
                "spans": sort_array(spans),
                previous_col: sort_array(ends),
            }
        )
        .withColumn("spans", expr(merge_sql.format(spans="spans", ends=previous_col)))
        .drop(previous_col)
    )


@dataclass(frozen=True)
class _Windows:
    """Benchmark n-grams. Window `i` is `words[starts[i]:ends[i]]`, from item `item_ids[items[i]]`."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Windows":
        words = Words.of(items["text"].combine_chunks(), SEPARATORS)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        item_ids, item_idx = np.unique(items["item_id"].to_numpy(), return_inverse=True)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            starts + np.repeat(widths, window_counts),
            np.repeat(item_idx, window_counts),
            pa.array(item_ids, pa.string()),
        )

    def find(self, texts: pa.Array) -> dict:
        """Index one shard of documents and search it for all windows."""
        words = Words.of(texts, SEPARATORS)
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        index = FmIndex(np.insert(symbols, words.bounds[1:], _END_OF_DOCUMENT))

        shard_word_ids = pc.index_in(self.vocabulary, encoded.dictionary).fill_null(
            -_FIRST_WORD
        )
        query_symbols = (shard_word_ids.to_numpy() + _FIRST_WORD)[self.words]
        first_row, match_counts = index.search(query_symbols, self.starts, self.ends)

        # Deduplicate identical windows into phrases so that each is located only once.
        matched_windows = np.flatnonzero(match_counts)
        search_results = np.stack(
            [first_row, match_counts, self.ends - self.starts], axis=1
        )[matched_windows]
        phrases, window_to_phrase = np.unique(
            search_results, axis=0, return_inverse=True
        )
        first_row, match_counts, widths = phrases.T
        phrase_idx = offsets_to_group_ids(counts_to_offsets(match_counts))
        positions = index.locate(concat_ranges(first_row, match_counts))
        doc_starts = words.bounds + np.arange(len(words.bounds))
        doc_idx = np.searchsorted(doc_starts, positions, "right") - 1
        first_word = positions - doc_idx

        phrase_item_pairs = _unique_pairs(
            window_to_phrase.ravel(), self.items[matched_windows]
        )
        return {
            "n_words": np.diff(words.bounds),
            "item_ids": self._item_lists(
                len(texts), *_unique_pairs(doc_idx, phrase_idx), *phrase_item_pairs
            ),
            "spans": _merge_spans(
                words, doc_idx, first_word, first_word + widths[phrase_idx]
            ),
        }

    def _item_lists(
        self,
        documents: int,
        doc_idx: np.ndarray,
        phrase_idx: np.ndarray,
        lookup_phrase_idx: np.ndarray,
        lookup_item_idx: np.ndarray,
    ) -> pa.Array:
        """Join (document, phrase) pairs to (phrase, item) pairs and return the item IDs per document."""
        starts, ends = (
            np.searchsorted(lookup_phrase_idx, phrase_idx, side)
            for side in ("left", "right")
        )
        doc_idx, item_idx = _unique_pairs(
            np.repeat(doc_idx, ends - starts),
            lookup_item_idx[concat_ranges(starts, ends - starts)],
        )
        return to_list_array(
            np.searchsorted(doc_idx, np.arange(documents + 1)),
            self.item_ids.take(item_idx),
        )


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in sorted order."""
    return np.divmod(counted((left << 32) + right)[0], 1 << 32)


def _merge_spans(
    words: Words, doc_idx: np.ndarray, first_word: np.ndarray, end_word: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans per document."""
    order = np.argsort(first_word)
    doc_idx = doc_idx[order]
    first_word = first_word[order]
    max_end = np.maximum.accumulate(end_word[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = (first_word[1:] > max_end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_start]
    first_word = first_word[is_start]
    end_word = max_end[np.roll(is_start, -1)]

    fields = {
        "start": words.in_code_points(doc_idx, words.starts[first_word]),
        "end": words.in_code_points(doc_idx, words.ends[end_word - 1]),
        "first_word": first_word - words.bounds[doc_idx],
        "end_word": end_word - words.bounds[doc_idx],
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(np.searchsorted(doc_idx, np.arange(len(words.bounds))), spans)
