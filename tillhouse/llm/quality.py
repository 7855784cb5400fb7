"""Document quality scoring using a conditional random field (CRF) over lines.

The CRF labels each line good or bad from language-independent metrics of the line and its two
neighbours. A document's score is the expected fraction of its characters that are in good lines.

Labels exist only at the document level, so each line inherits its document's label. The CRF would
therefore never see a label transition within a document, so it is trained on chains built by
concatenating runs of lines from different documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from tillhouse.llm.crf import ChainModel, shift_within_chains
from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.tasks import annotate_texts
from tillhouse.llm.texts import (
    Words,
    counts_to_offsets,
    to_binary_array,
    code_points,
    counted,
    in_categories,
    to_list_array,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
)

MAX_DOCUMENTS = 3000
MAX_RUNS = 8000
RUN_LINES = 8
RUNS_PER_CHAIN = 4
BAD, GOOD = 0, 1

# Line metrics and the bin edges used to discretize them into features.
_SHARE_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
BIN_EDGES = {
    "characters": (8, 16, 32, 64, 128, 256, 1024, 4096),
    "word_length": (3, 4, 5, 6, 7, 8, 10, 14),
    "capitals": _SHARE_EDGES,
    "digits": _SHARE_EDGES,
    "symbols": _SHARE_EDGES,
    "words_without_letters": _SHARE_EDGES,
    "words_said_before": _SHARE_EDGES,
    "words_just_said": _SHARE_EDGES,
    "ends_sentence": (1,),
    "copies_in_document": (2, 3, 5, 9),
}
_PADDING_BIN = 1 + max(map(len, BIN_EDGES.values()))
_OFFSETS = (0, -1, 1)
_NUM_FEATURES = len(_OFFSETS) * len(BIN_EDGES) * (_PADDING_BIN + 1)
_SENTENCE_END_PATTERN = r"""[\pL\pN][.!?。！？।؟]["'”»)]?$"""


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_runs: int = MAX_RUNS,
) -> ChainModel:
    """Train a quality model on documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Sample up to `max_documents` labels, then up to `max_runs` runs of lines from anywhere in those
    documents. Null and invalid labels are ignored, duplicates count once, and conflicting labels
    are both kept. With no labels, the model gives every line a probability of 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .select("doc_id", "quality")
        .distinct()
    )
    valid_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = bounded_sample(
        valid_labels, max_documents, xxhash64("doc_id", "quality")
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    runs = (
        annotate_texts(examples, _extract_line_runs, "runs array<binary>")
        .select("doc_id", "quality", posexplode("runs").alias("number", "bins"))
        .orderBy(xxhash64("number", "doc_id", "quality", "bins"))
        .limit(max_runs)
        .toArrow()
    )

    bins = np.frombuffer(b"".join(runs["bins"].to_pylist()), np.uint8).reshape(
        -1, len(BIN_EDGES)
    )
    run_lengths = pc.binary_length(runs["bins"]).to_numpy() // len(BIN_EDGES)
    chain_lengths = np.bincount(
        np.repeat(np.arange(len(runs)) // RUNS_PER_CHAIN, run_lengths)
    )
    line_labels = np.repeat(runs["quality"].to_numpy().astype(np.int64), run_lengths)
    return ChainModel.fit(
        _build_features(bins, chain_lengths),
        chain_lengths,
        line_labels,
        (_NUM_FEATURES, 2),
        l2=0.3,
    )


def score_quality(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Add `line_scores`, the probability that each non-blank line is good, and a document `score`.

    `score` is the mean line score, weighted by line length. A null, empty or blank text has no
    lines and scores 0; a very long text is still a single chain. Identical texts get the same
    score, empty input produces empty output, and existing columns with these names are overwritten.
    """

    def score_texts(texts: pa.Array) -> dict:
        bins, char_counts, line_offsets = _measure_lines(texts)
        chain_lengths = np.diff(line_offsets)
        text_ids = offsets_to_group_ids(line_offsets)
        line_scores = model.marginals(
            _build_features(bins, chain_lengths), chain_lengths
        )[:, GOOD].clip(0, 1)
        total_chars = np.maximum(np.bincount(text_ids, char_counts, len(texts)), 1)
        return {
            "score": np.bincount(text_ids, line_scores * char_counts, len(texts))
            / total_chars,
            "line_scores": to_list_array(line_offsets, line_scores.astype(np.float32)),
        }

    return annotate_texts(
        documents, score_texts, "score double, line_scores array<float>"
    )


def _extract_line_runs(texts: pa.Array) -> dict:
    """Return each text's binned line metrics, split into runs of up to `RUN_LINES` lines."""
    bins, _, line_offsets = _measure_lines(texts)
    run_counts = -(-np.diff(line_offsets) // RUN_LINES)
    starts = np.repeat(line_offsets[:-1], run_counts) + RUN_LINES * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    run_bytes = to_binary_array(
        np.append(starts, len(bins)) * len(BIN_EDGES), bins.tobytes()
    )
    return {"runs": to_list_array(counts_to_offsets(run_counts), run_bytes)}


def _build_features(bins: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
    window_bins = np.hstack(
        [
            shift_within_chains(bins, chain_lengths, offset, _PADDING_BIN)
            for offset in _OFFSETS
        ]
    )
    return window_bins + (_PADDING_BIN + 1) * np.arange(
        window_bins.shape[1], dtype=np.int16
    )


def _measure_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binned metrics and length of each non-blank line, and each text's line offsets."""
    words = Words.of(texts)
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    all_word_counts = np.diff(np.searchsorted(words.starts, line_feeds), prepend=0)
    has_words = all_word_counts > 0
    word_offsets = counts_to_offsets(all_word_counts[has_words])
    line_offsets = np.searchsorted(word_offsets, words.bounds)

    metrics = {
        name: values[has_words] for name, values in _measure_characters(texts).items()
    }
    metrics |= _compute_word_metrics(
        words, word_offsets, offsets_to_group_ids(line_offsets)
    )
    metrics["word_length"] = metrics["characters"] / np.diff(word_offsets)
    bins = [
        np.searchsorted(edges, metrics[name], "right")
        for name, edges in BIN_EDGES.items()
    ]
    return np.stack(bins, axis=1).astype(np.uint8), metrics["characters"], line_offsets


def _measure_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    char_codes = code_points(texts)[0].astype(np.intp)
    line_ends = np.flatnonzero(char_codes == ord("\n"))
    char_counts = np.diff(line_ends, prepend=-1) - 1

    def char_fraction(*categories: str) -> np.ndarray:
        positions = np.flatnonzero(in_categories(*categories).take(char_codes))
        return np.diff(np.searchsorted(positions, line_ends), prepend=0) / np.maximum(
            char_counts, 1
        )

    return {
        "characters": char_counts,
        "capitals": char_fraction("Lu"),
        "digits": char_fraction("N"),
        "symbols": char_fraction("P", "S"),
    }


def _compute_word_metrics(
    words: Words, word_offsets: np.ndarray, text_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word-level metrics for each line.

    `word_offsets` groups the words by line, and `text_ids` maps each line to its text.
    """
    encoded_words = words.values.cast(pa.large_string()).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    line_ids = offsets_to_group_ids(word_offsets)
    word_counts = np.diff(word_offsets)

    def match_vocabulary(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(encoded_words.dictionary, pattern).to_numpy(
            False
        )

    def word_fraction(matched_line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_line_ids, minlength=len(word_counts)) / word_counts

    line_word_keys = (line_ids << 32) + word_ids
    position_word_keys = (
        np.arange(len(word_ids)) - word_offsets[line_ids] << 32
    ) + word_ids
    line_hashes = np.add.reduceat(
        mix64(position_word_keys.view(np.uint64) + np.uint64(1)), word_offsets[:-1]
    )
    _, inverse, line_counts = np.unique(
        line_hashes + text_ids.view(np.uint64), return_inverse=True, return_counts=True
    )
    return {
        "words_without_letters": word_fraction(
            line_ids[~match_vocabulary(r"\pL")[word_ids]]
        ),
        "words_said_before": 1 - word_fraction(counted(line_word_keys)[0] >> 32),
        "words_just_said": word_fraction(
            line_ids[1:][line_word_keys[1:] == line_word_keys[:-1]]
        ),
        "ends_sentence": match_vocabulary(_SENTENCE_END_PATTERN)[
            word_ids[word_offsets[1:] - 1]
        ],
        "copies_in_document": line_counts[inverse],
    }
