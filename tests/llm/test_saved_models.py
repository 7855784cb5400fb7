from dataclasses import astuple
from random import Random

import numpy as np
import pytest

from tests.llm.made_up_corpus import SYLLABLES, prose
from tillhouse.llm import saved_models
from tillhouse.llm.crf import ChainModel
from tillhouse.llm.language import LanguageModel, train_language_model
from tillhouse.llm.pii import train_pii_tagger
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.quality import train_quality_model
from tillhouse.llm.saved_models import load_model, save_model
from tillhouse.session import create_small_df

TRAINERS = {
    "language": train_language_model,
    "quality": lambda df: train_quality_model(df, df),
    "pii": lambda df: train_pii_tagger(
        generate_labelled_examples(df.sparkSession, 30).limit(df.count())
    ),
}


@pytest.mark.parametrize("size", [0, 30])
@pytest.mark.parametrize("name", TRAINERS)
def test_model_round_trips_exactly(spark, tmp_path, name, size):
    random, languages = Random(1), [*SYLLABLES] * size
    rows = [
        (i, prose(random, lang=languages[i]), languages[i], i % 2) for i in range(size)
    ]
    train_df = create_small_df(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    model = TRAINERS[name](train_df)
    path = f"{tmp_path}/model"
    save_model(spark, model, path)
    np.testing.assert_equal(
        astuple(load_model(spark, path, type(model))), astuple(model)
    )


def test_load_rejects_mismatched_model_type_or_version(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/model"
    save_model(spark, ChainModel(np.ones((3, 2)), np.eye(2)), path)
    with pytest.raises(
        ValueError, match="holds ChainModel version 1, not LanguageModel"
    ):
        load_model(spark, path, LanguageModel)
    monkeypatch.setattr(saved_models, "FORMAT_VERSION", 2)
    with pytest.raises(ValueError, match="not ChainModel version 2"):
        load_model(spark, path, ChainModel)
