"""Encode blocks of texts as token IDs using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.texts import blocks, counts_to_offsets, to_list_array

CACHE_BYTES = 64 << 20

# `tokenizers` uses on the order of a hundred bytes per token, so keep each batch small.
_BYTES_PER_CALL = 1 << 14
_PROBE_TEXT = " It's  2 o'clock,\tsaid\r\nZoë:\n\n\v42 !? \f'll (a b) abcdefghijklmnopqrstuvwxyz. e.g. "
_TRAILING_PUNCTUATION_PATTERN = r"([a-z])([.,])$"
_PLAIN_WORD_PATTERN = r"^[a-z]+$"


class Encoder:
    """Produces the same IDs as the tokenizer, without special tokens, truncation or padding.

    Some tokenizers discard whitespace and encode each word and its trailing punctuation
    independently. For those, each distinct word is encoded once and cached, up to `cache_bytes`.
    This is several times faster than encoding whole texts, which is the fallback if the two
    methods disagree on a probe text.
    """

    def __init__(self, tokenizer_file: str, cache_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache_bytes = cache_bytes
        empty_words = pa.array([], pa.large_string())
        self.known = pa.table(
            {"word": empty_words, "ids": self._by_tokenizer(empty_words)}
        )
        self.uses = np.zeros(0, np.int32)
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        self.is_word_by_word = _split_and_encode(
            probe, self._by_words
        ) == self._by_tokenizer(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, treating nulls as empty strings."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.is_word_by_word:
            return self._by_tokenizer(texts)
        return _split_and_encode(texts, self._by_words)

    def _by_words(self, words: pa.Array) -> pa.ListArray:
        return _split_and_encode(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._by_cache,
        )

    def _by_model(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing those with only lowercase ASCII letters directly to the model.

        This skips normalization and pre-tokenization, which dominate the runtime.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
        tokenized = map(
            self.tokenizer.model.tokenize, words.filter(is_plain).to_pylist()
        )
        other_ids = self._by_tokenizer(words.filter(~is_plain))
        plain_ids = pa.array(
            [[token.id for token in tokens] for tokens in tokenized], other_ids.type
        )
        return pa.concat_arrays([other_ids, plain_ids]).take(
            is_plain.argsort(stable=True).argsort()
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for block in blocks(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[block].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _by_cache(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for `words`, which must be distinct, encoding and caching any misses."""
        word_indices = pc.index_in(self.known["word"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        is_miss = cache_indices < 0
        cache_indices[is_miss] = (
            len(self.known) + counts_to_offsets(is_miss)[:-1][is_miss]
        )

        new_words = words.filter(is_miss)
        new_entries = pa.table({"word": new_words, "ids": self._by_model(new_words)})
        cache = pa.concat_tables([self.known, new_entries]).combine_chunks()
        use_counts = np.append(
            self.uses + (word_indices >= 0), np.ones(len(new_words), np.int32)
        )
        ids = cache["ids"].take(cache_indices).combine_chunks()
        while cache.nbytes > self.cache_bytes and len(cache):
            most_used = np.argsort(-use_counts)[: len(use_counts) // 2]
            cache = cache.take(most_used)
            use_counts = use_counts[most_used] // 2
        self.known, self.uses = cache, use_counts
        return ids


def _split_and_encode(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split on whitespace, encode each distinct word once, and concatenate the IDs per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(ids.offsets.take(words.offsets), ids.values)
