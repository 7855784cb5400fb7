import pytest

from tests.support import assert_rows_equal, get_physical_plan
from tillhouse.llm import numbered


@pytest.mark.parametrize("words_per_slice", [numbered.WORDS_PER_SLICE, 6])
def test_filters_rows_without_shuffle_across_slice_sizes(
    spark, monkeypatch, words_per_slice
):
    monkeypatch.setattr(numbered, "WORDS_PER_SLICE", words_per_slice)
    corpus = numbered.Numbered.store(spark.range(1000, numPartitions=3))
    row_numbers = corpus.rows.filter("id % 7 = 0 AND id < 900").select(corpus.number)
    selected_df = corpus.only(row_numbers, "id").select("id")
    remaining_df = corpus.without(row_numbers)
    assert "hashpartitioning" not in get_physical_plan(selected_df) + get_physical_plan(
        remaining_df
    )
    assert_rows_equal(selected_df, zip(range(0, 900, 7)))
    assert_rows_equal(remaining_df, zip(set(range(1000)) - set(range(0, 900, 7))))
