from random import Random

import pytest

import corpus_pipeline
from tests.llm.made_up_corpus import LONG_TEXT, prose, with_conflicting_columns
from tillhouse.session import create_small_df
from tillhouse.sources.storage import store

QUESTION = prose(Random(9), 2)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_small_df(spark, [(1, QUESTION)], "item_id long, text string")
    store(benchmark, f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def corpus(spark, rows):
    return create_small_df(spark, rows, "doc_id long, text string, lang string")


def test_each_stage_drops_only_expected_rows(spark, folder):
    rng = Random(1)
    clean_rows = [
        (i, prose(rng, 6, lang), lang) for i, lang in enumerate(["en", "de"] * 30)
    ]
    clean_rows += [(60, LONG_TEXT, None), (None, prose(rng), "en")]
    drops_by_stage = {
        "language_id": [(100, None, "en"), (101, "", None), (102, "12 + 34", "de")],
        "exact_dedup": [(110, clean_rows[0][1].replace(" ", ""), "en"), clean_rows[1]],
        "near_dedup": [(120, clean_rows[2][1] + " the end", "en")],
        "decontamination": [(130, f"{prose(rng)} {QUESTION.upper()}", "en")],
    }
    docs = with_conflicting_columns(
        corpus(spark, sum(drops_by_stage.values(), clean_rows))
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), f"{folder}/{name}")
        del drops_by_stage[name]
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert sorted(repr(row[:3]) for row in output_rows) == sorted(
            map(repr, sum(drops_by_stage.values(), clean_rows))
        )
        assert {value for row in output_rows for value in row[3:]} == {"mine"}

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert token_counts.keys() == {row[0] for row in clean_rows}
    assert sum(piece.length for piece in pieces) == sum(token_counts.values())


def test_language_id_and_packing_handle_invalid_utf8(spark, folder):
    # Deliberately malformed UTF-8.
    binary_df = create_small_df(
        spark, [(1, b"the caf\xff", "en")], "doc_id long, text binary, lang string"
    )
    docs = binary_df.withColumn("text", binary_df["text"].cast("string"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    (piece,) = corpus_pipeline.pack_sequences(spark, filtered_df, folder).collect()
    sanitized_df = corpus(spark, [(1, "the caf\ufffd", "en")])
    assert (
        piece.token_ids
        == corpus_pipeline.pack_sequences(spark, sanitized_df, folder).head().token_ids
    )


def test_empty_corpus_yields_no_pieces(spark, folder):
    store(corpus(spark, []), f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert "token_ids" in pieces.columns and pieces.isEmpty()
