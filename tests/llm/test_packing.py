import os
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.llm.packing import (
    Packing,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tillhouse.llm.queries import default_tokenizer_file
from tillhouse.llm.tokenizing import Encoder


def decode_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def test_every_token_is_packed_exactly_once(spark):
    rng = Random(1)
    config = Packing(end_id=1, capacity=256, pool_tokens=20_000)
    rows = [(i, prose(rng, rng.randint(1, 9))) for i in range(400)] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(3)
    packed_df = pack_documents(docs, default_tokenizer_file(), config)
    assert "Exchange" not in get_physical_plan(packed_df)

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokens_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for doc_id, text in rows
    }
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in tokens_by_doc.items()}
    sequences = defaultdict(list)
    for piece in packed_df.collect():
        token_span = slice(piece.start, piece.start + piece.length)
        assert (
            decode_token_ids(piece.token_ids) == tokens_by_doc[piece.doc_id][token_span]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        coverage[piece.doc_id][token_span] += 1
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert all(
        (coverage[doc_id] == count).all()
        for doc_id, count in Counter(doc_id for doc_id, _ in rows).items()
    )
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 256
    assert sum(map(sum, coverage.values())) > 0.99 * 256 * len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150), min_size=1, max_size=40), st.integers(1, 70))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(
    sizes, min_split_length
):
    config = Packing(1, capacity=64, attention_cost=0.25, shortest_cut=min_split_length)
    piece_lengths = {sequence: [] for sequence in range(-(-sum(sizes) // 64))}
    placements = place_pieces(sizes, config)
    for _, _, length, sequence, offset in placements:
        candidates = [
            i for i, lengths in piece_lengths.items() if sum(lengths) + length <= 64
        ]
        cheapest = min(
            candidates,
            key=lambda i: sum(map(config.cost, piece_lengths[i])),
            default=len(piece_lengths),
        )
        assert (sequence, offset) == (
            cheapest,
            sum(piece_lengths.setdefault(cheapest, [])),
        )
        piece_lengths[sequence].append(length)
    assert sum(piece[2] for piece in placements) == sum(sizes)


def test_placement_uses_cost_rather_than_token_count():
    # One 60-token piece costs 3660; pieces of 35 and 30 tokens are longer in total but cost 2190.
    placements = place_pieces(
        [10, 30, 60, 35], Packing(1, capacity=100, attention_cost=1)
    )
    assert placements == [
        (2, 0, 60, 0, 0),
        (3, 0, 35, 1, 0),
        (1, 0, 30, 1, 35),
        (0, 0, 10, 1, 65),
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    rng = Random(2)
    encoder = Encoder(tokenizer_path, cache_bytes=20_000)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    fragments = [
        *" \n\t\x1c\x85 ́​'sΣİe7.😀\x00",
        "The",
        "'ll",
        "<|endoftext|>",
        ", ",
        ". ",
    ]
    assert encoder.is_word_by_word == by_word
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array([*texts, None])).to_pylist() == [*expected, []]
        assert encoder.known.nbytes <= 20_000


@pytest.mark.parametrize("words, padded", [(2, 16), (3, 4), (4, 16)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, words, padded):
    docs = documents(spark, [(1, "a " * (words - 1)), (2, None)]).coalesce(1)
    pieces = pack_documents(
        docs, default_tokenizer_file(), Packing(end_id=1, capacity=16)
    )
    (sequence,) = assemble_sequences(pieces, capacity=16, pad_id=9).collect()
    assert decode_token_ids(sequence.token_ids)[words - 1 :] == [1, 1] + [9] * (
        padded - words - 1
    )
    assert (sequence.doc_ids, sequence.lengths) == ([1, 2], [words, 1])


def test_empty_input_yields_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), default_tokenizer_file(), Packing(1)
    ).isEmpty()
