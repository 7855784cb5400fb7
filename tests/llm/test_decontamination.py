import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, get_physical_plan
from tillhouse.llm.decontamination import find_contamination, remove_contamination
from tillhouse.llm.fm_index import FmIndex
from tillhouse.session import create_small_df

TEN_WORDS = "one two three four five six seven eight nine ten"


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def split(text):
    return [
        word.lower()
        for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force(text, items, ngram_size):
    words, hit_positions, matched_ids = split(text), set(), set()
    ngram_index = {}
    for item_id, item_text in items:
        item_words = split(item_text)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(item_id)
    for size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - size + 1):
            if ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions |= set(range(start, start + size))
                matched_ids |= {
                    "" if item_id is None else str(item_id) for item_id in ids
                }
    n_spans = sum(pos - 1 not in hit_positions for pos in hit_positions)
    return len(words), len(hit_positions), ",".join(sorted(matched_ids)), n_spans


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 5]), max_size=200),
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_every):
    index = FmIndex(np.array(text), sample_every)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 1000}]
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = Random(1)

    def generate_text(max_words):
        count = rng.randint(0, max_words)
        return "".join(
            rng.choice("aAbcdéÉ1") + rng.choice(" ,_\n") for _ in range(count)
        )

    items = [(i * 7, generate_text(9)) for i in range(25)]
    items += [items[3], (5, None), (None, "d d"), (6, LONG_TEXT[-80:])]
    rows = [(i, generate_text(60)) for i in range(200)] + EDGE_CASE_ROWS
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, **sizes
    )
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "size(spans)"
        ),
        [(doc_id, *brute_force(text, items, 4)) for doc_id, text in rows],
    )


def test_spans_are_merged_and_removed_by_code_point_offsets(spark):
    rows = [
        (1, f"😀 é [{TEN_WORDS.upper()}, eleven] kept ({TEN_WORDS}; {TEN_WORDS})"),
        (2, "one two three four five"),
        (3, "six seven eight nine ten"),
        (4, TEN_WORDS.removesuffix(" ten")),
        (5, TEN_WORDS),
        (6, None),
    ]
    benchmark_df = benchmark(spark, [(1, f"{TEN_WORDS} eleven")])
    result_df = find_contamination(documents(spark, rows).coalesce(1), benchmark_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(
        remove_contamination(result_df).select("doc_id", "text"),
        [(1, "😀 é [] kept ()"), *rows[1:4], (5, ""), (6, None)],
    )


def test_empty_benchmark_yields_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, TEN_WORDS)]), benchmark(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result.item_ids, result.spans) == (
        10,
        0,
        [],
        [],
    )
