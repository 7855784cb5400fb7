"""Language identification by logistic regression on TF-IDF character n-grams.

Texts are lowercased and reduced to alphabetic words. Their 1- to 3-grams are hashed into a fixed
number of features, so model size is independent of the corpus. Document frequencies are computed
over all labelled documents. The weights are fitted with FTRL on a bounded sample, part of which is
held out for temperature calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    isnotnull,
    pmod,
    posexplode,
    size,
    split,
    xxhash64,
)

from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.ftrl import Ftrl, fit_temperature, softmax
from tillhouse.llm.tasks import annotate_texts, valid_utf8_text, ship_library
from tillhouse.llm.texts import (
    blocks,
    code_points,
    counted,
    in_categories,
    to_list_array,
)

UNDETERMINED = "und"
MAX_EXAMPLES = 3000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = 8
# Small enough that a text index and a feature index pack into 32 bits and a block fits CPU cache.
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier in which `weights[rows[feature]]` holds one weight per language.

    Only features with a nonzero weight have their own row. All others map to the all-zero row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> dict:
        """Return the most likely language of each text and its calibrated probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        text_idx, features, values = _compute_tf_idf(texts, self.idf)
        terms = self.weights.take(self.rows[features], axis=0) * values[:, None]
        logits = np.stack(
            [np.bincount(text_idx, term, len(texts)) for term in terms.T], axis=1
        )
        probs = softmax(logits / self.temperature)
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            False
        )
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, probs.max(axis=1), 0.0),
        }


def train_language_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null language or no letters.

    The weights and temperature are fitted on at most `max_examples` distinct, untruncated texts,
    stratified evenly by language. Empty input produces a model with no languages.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(labelled)
    broadcast_idf = spark.sparkContext.broadcast(idf)

    def vectorize(texts: pa.Array) -> dict:
        text_idx, features, values = _compute_tf_idf(texts, broadcast_idf.value)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "features": to_list_array(offsets, features),
            "values": to_list_array(offsets, values),
        }

    hashed = labelled.withColumn("draw", xxhash64("text"))
    sample = bounded_sample(hashed, max_examples, col("draw"), even_in="lang")
    sample = _with_excerpts(sample.repartition(spark.sparkContext.defaultParallelism))
    schema = "features array<int>, values array<float>"
    examples = (
        annotate_texts(sample, vectorize, schema, _BLOCK_BYTES).drop("text").toArrow()
    )
    sort_keys = [(name, "ascending") for name in ("draw", "lang", "is_excerpt")]
    return _fit(examples.sort_by(sort_keys), idf, optimizer)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted from the full text alone.

    The result is `und` with score 0 if the text is null, empty or has no letters, or if the model
    has no languages. Ties go to the language that sorts first. Duplicate rows get identical
    results, empty input produces empty output, and existing columns of the same names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _BLOCK_BYTES,
    )


def _with_excerpts(sample: DataFrame) -> DataFrame:
    """Augment the sample with a short excerpt per text to avoid underconfidence on short inputs."""
    words = split("text", r"\s+")
    length = 1 + pmod(F.hash("draw"), _EXCERPT_WORDS)
    start = 1 + pmod(F.hash("draw", length), size(words))
    variants = array("text", array_join(F.slice(words, start, length), " "))
    return sample.select(
        "draw", "lang", posexplode(variants).alias("is_excerpt", "text")
    )


def _fit(examples: pa.Table, idf: np.ndarray, optimizer: Ftrl) -> LanguageModel:
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    active_features = pc.unique(pc.list_flatten(examples["features"])).sort().to_numpy()
    vectors = [
        (active_features.searchsorted(features.values), values.values.to_numpy())
        for features, values in zip(examples["features"], examples["values"])
    ]
    # A text and its excerpt share the `draw` hash, so they fall in the same split.
    is_holdout = examples["draw"].to_numpy() % _CALIBRATION_INTERVAL == 0
    is_holdout &= np.isin(labels, labels[~is_holdout])
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)

    shape = len(active_features), len(languages)
    weights = optimizer.fit([vectors[i] for i in train_idx], labels[train_idx], *shape)
    logits = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in holdout_idx])
    temperature = fit_temperature(logits, labels[holdout_idx])

    has_weight = weights.any(axis=1)
    feature_to_row = np.zeros(NUM_FEATURES, np.int32)
    feature_to_row[active_features[has_weight]] = 1 + np.arange(has_weight.sum())
    weights = np.pad(weights[has_weight], [(1, 0), (0, 0)]).astype(np.float32)
    return LanguageModel(tuple(languages), idf, feature_to_row, weights, temperature)


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task counts into one array, with the document total at the end."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[NUM_FEATURES] += len(batch)
            for block in blocks(batch["text"], _BLOCK_BYTES):
                np.add.at(counts, _count_ngrams(batch["text"][block])[1], 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_idx, "documents": counts[nonzero_idx]}
        )

    ship_library(documents.sparkSession)
    doc_freqs = (
        documents.select(valid_utf8_text())
        .mapInArrow(count_partition, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[doc_freqs["feature"].to_numpy()] = doc_freqs["documents"].to_numpy()
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature indices and L2-normalized TF-IDF values, using sublinear TF."""
    text_idx, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.bincount(text_idx, values * values, len(texts))).astype(
        np.float32
    )
    return text_idx, features, values / norms[text_idx]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, hashed n-gram feature indices and counts, sorted by text index."""
    chars, offsets = code_points(pc.utf8_lower(texts))
    is_word_char = in_categories("L", "M").take(chars)
    # Collapse the non-word characters after each word into a single zero separator.
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    symbols = (chars * is_word_char)[keep_mask]
    text_bits = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    text_keys = np.repeat(text_bits, np.diff(offsets))[keep_mask]

    # Hash the n-grams ending at each symbol, zero-padded at the start of each text.
    keys = []
    hashes = np.zeros(len(symbols), np.uint32)
    for lag in range(min(MAX_NGRAM_LENGTH, len(symbols))):
        end = len(symbols) - lag
        hashes[lag:] += symbols[:end] * (text_keys[:end] == text_keys[lag:])
        hashes = ((hashes ^ (hashes >> 15)) + 1) * _HASH_MULTIPLIER
        keys.append(text_keys | (hashes >> (32 - FEATURE_BITS)))
    unique_keys, counts = counted(np.concatenate(keys or [text_keys]))
    unique_keys = unique_keys.astype(np.int64)
    return unique_keys >> FEATURE_BITS, unique_keys & (NUM_FEATURES - 1), counts
