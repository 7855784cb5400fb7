from random import Random

import numpy as np
import pytest

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, prose, words
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.session import create_small_df


def junk(random, lines=3):
    """Generate low-quality text with all caps, symbol noise or repeated words."""
    corrupt_word = random.choice(
        [
            lambda word: f"{word.upper()}?!",
            lambda word: f"{word} ~~ >>",
            lambda word: f"{word} " * 9,
        ]
    )
    return "\n".join(
        " ".join(map(corrupt_word, words(random, 12))) for _ in range(lines)
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    rows = [
        (i, (prose if i % 4 else junk)(random, random.randint(1, 12)))
        for i in range(400)
    ]
    valid_labels = [(i, int(i % 4 > 0)) for i in range(400)]
    edge_case_labels = [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (901, 1),
        (902, 0),
        (5555, 0),
    ]
    return train_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, valid_labels + edge_case_labels),
        300,
    )


def test_classifies_unseen_documents_in_another_language(spark, model):
    random = Random(2)
    rows = [(i, prose(random, 4, "ru") if i % 2 else junk(random)) for i in range(100)]
    for row in score_quality(documents(spark, rows), model).collect():
        assert row.score > 0.9 if row.doc_id % 2 else row.score < 0.1


def test_score_is_length_weighted_average_of_line_scores(spark, model):
    random = Random(3)
    text = "\n\n".join([prose(random, 4), junk(random, 3), prose(random, 3)])
    result = score_quality(documents(spark, [(1, text)]), model).first()
    assert [round(score) for score in result.line_scores] == [1] * 4 + [0] * 3 + [1] * 3
    lengths = [len(line) for line in text.split("\n") if line]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=lengths)
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert [scores[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert scores[906] > 0.9
    assert all(0 <= score <= 1 for score in scores.values())


def test_score_is_one_half_without_training_labels(spark):
    df = documents(spark, [(1, "Some text.")])
    assert (
        score_quality(df, train_quality_model(df, labels(spark, []))).first().score
        == 0.5
    )
