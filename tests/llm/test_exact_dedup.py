from collections import defaultdict
from random import Random

import pytest

from tests.llm.made_up_corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal
from tillhouse.llm.exact_dedup import mark_exact_duplicates, without_exact_duplicates


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        dedup_key = b"".join((text or "").encode().split())
        groups[dedup_key].append((-len(text or ""), doc_id is None, doc_id))
    for members in map(sorted, groups.values()):
        for rank, (_, _, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0


@pytest.mark.parametrize("first_digit", [1, 64])
def test_duplicate_groups_match_brute_force(spark, first_digit):
    rng = Random(first_digit)
    texts = ["".join(rng.choices("aéè \n ", k=rng.randint(0, 5))) for _ in range(300)]
    # These differ by one byte just before, at or after a radix digit boundary.
    texts += [
        "x" * pos + char + "x" * (70 - pos)
        for pos in (32, 33, 63, 64, 70)
        for char in "aab"
    ]
    texts += ["a flood of copies"] * 200
    texts += [
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + " a",
        LONG_TEXT.replace(" ", "\t\t"),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "a flood of copies")]
    marked_df = mark_exact_duplicates(documents(spark, rows), first_digit)
    assert_rows_equal(marked_df.drop("text"), brute_force(rows))


def test_keeps_longest_text_then_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "AB")]
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows)).drop("text"),
        [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)],
    )
    assert_rows_equal(without_exact_duplicates(documents(spark, rows + rows)), rows[2:])
