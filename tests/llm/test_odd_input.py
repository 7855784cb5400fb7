"""Edge-case tests shared by all operators that add columns."""

from collections import Counter
from random import Random

import pytest

from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.credentials import find_secrets
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import mark_exact_duplicates
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.near_dedup import mark_near_duplicates
from tillhouse.llm.pii import find_pii, train_pii_tagger
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.sharding import Ring, assign_shards
from tillhouse.session import create_small_df

ADDED_COLUMNS = {
    "language": ["lang_pred", "score"],
    "contamination": ["n_words", "item_ids", "spans", "n_hit"],
    "shards": ["shard", "slot"],
    "secrets": ["spans"],
    "exact": ["keep_id", "group_size", "kept"],
    "quality": ["score", "line_scores"],
    "pii": ["spans"],
    "near": ["n_shingles", "component_id", "kept"],
}


@pytest.fixture(scope="module")
def operators(spark):
    rows = [(1, 1, prose(Random(1)), "en", 1)]
    reference_df = create_small_df(
        spark, rows, "doc_id long, item_id long, text string, lang string, quality int"
    )
    language_model = train_language_model(reference_df)
    quality_model = train_quality_model(reference_df, reference_df)
    tagger = train_pii_tagger(generate_labelled_examples(spark, 50))
    return {
        "language": lambda df: identify_languages(df, language_model),
        "contamination": lambda df: find_contamination(df, reference_df),
        "shards": lambda df: assign_shards(df, Ring(2), together="text"),
        "secrets": find_secrets,
        "exact": mark_exact_duplicates,
        "quality": lambda df: score_quality(df, quality_model),
        "pii": lambda df: find_pii(df, tagger),
        "near": mark_near_duplicates,
    }


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_preserves_rows_and_overwrites_only_output_columns(spark, operators, name):
    result = operators[name](
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).toArrow()
    assert sorted(result.column_names) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMN_NAMES, *ADDED_COLUMNS[name]}
    )
    columns = result.to_pydict()
    assert Counter(zip(columns["doc_id"], columns["text"])) == Counter(EDGE_CASE_ROWS)
    for column in CONFLICTING_COLUMN_NAMES:
        assert (columns[column] == ["mine"] * len(EDGE_CASE_ROWS)) == (
            column not in ADDED_COLUMNS[name]
        )


@pytest.mark.parametrize(
    "name", [name for name in ADDED_COLUMNS if name not in ("shards", "exact")]
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, operators, name):
    # Deliberately malformed UTF-8: an invalid byte and a truncated multibyte sequence.
    invalid_utf8 = b"Mail caf\xff a@b.example, pwd=madeup1 or \xe2\x82"
    contents = [invalid_utf8, invalid_utf8.decode(errors="replace").encode()]
    df = create_small_df(
        spark, [(1, content) for content in contents], "doc_id long, text binary"
    )
    result_df = operators[name](df.withColumn("text", df["text"].cast("string"))).drop(
        "kept"
    )
    first_row, second_row = result_df.withColumn(
        "text", result_df["text"].cast("binary")
    ).collect()
    assert sorted([first_row.text, second_row.text]) == sorted(contents)
    assert first_row[2:] == second_row[2:]


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_empty_input_yields_empty_result(spark, operators, name):
    result_df = operators[name](documents(spark, []))
    assert result_df.columns == ["doc_id", "text", *ADDED_COLUMNS[name]]
    assert result_df.collect() == []
