from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, SYLLABLES, documents, prose, words
from tillhouse.llm.ftrl import Ftrl, fit_temperature, softmax
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.session import create_small_df


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (prose(rng, 2, lang), lang) for lang in ["en"] * 600 + ["de"] * 60 + ["ru"] * 30
    ]
    invalid_rows = [(None, "xx"), ("123", "yy"), ("text without a label", None)]
    return train_language_model(
        make_labelled_df(spark, rows + invalid_rows), max_examples=120
    )


def test_identifies_common_and_rare_languages_in_held_out_texts(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 40
    rows = [(i, prose(rng, 1, lang).upper()) for i, lang in enumerate(languages)]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("de", "en", "ru")
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_short_texts_are_classified_confidently(model):
    rng, languages = Random(4), list(SYLLABLES) * 50
    predictions = model.predict(
        pa.array([" ".join(words(rng, 3, lang)) for lang in languages])
    )
    assert (
        np.mean((predictions["lang_pred"] == languages) & (predictions["score"] > 0.5))
        > 0.95
    )


def test_idf_uses_all_rows_despite_training_sample_limit(model):
    assert model.idf.max() == pytest.approx(1 + np.log(1 + 690))
    assert model.idf.min() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = Random(3)
    text = prose(rng, 20, "en") + prose(rng, 2000, "ru")
    assert list(model.predict(pa.array([text]))["lang_pred"]) == ["ru"]
    unbatched_score = model.predict(pa.array(["Der ei"]))["score"][0]
    assert (
        model.predict(pa.array(["the", None, "Der ei", "мы"]))["score"][2]
        == unbatched_score
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    }
    assert {
        (predictions[i].lang_pred, predictions[i].score) for i in (901, 902, 903, 904)
    } == {("und", 0)}
    assert predictions[905].lang_pred in model.languages
    assert predictions[906].lang_pred == "en"


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_labelled_df(spark, []))
    prediction = identify_languages(documents(spark, [(1, "some text")]), model).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)


def test_single_ftrl_step_matches_manual_calculation():
    example = (np.array([0]), np.array([1.0]))
    weights = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1).fit([example], [1], 2, 2)
    # Gradient magnitude is 0.5, so weight magnitude is (0.5 - l1) / ((beta + 0.5) / alpha + l2).
    assert weights == pytest.approx(np.array([[-0.1, 0.1], [0, 0]]))


def test_l1_penalty_zeroes_uninformative_features():
    labels = [0, 1] * 100
    examples = [
        (np.array([label, 2 + i]), np.ones(2)) for i, label in enumerate(labels)
    ]
    weights = Ftrl(l1=1.0).fit(examples, labels, 202, 2)
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = [rng.choice(3, p=probs) for probs in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
