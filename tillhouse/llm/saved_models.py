"""Save and load trained models so they can be reused on later batches of a corpus.

Models are stored as NumPy archives of plain arrays on any file system that Spark can write to.
Nothing is pickled, so loading a model does not execute code.
"""

import io
from collections.abc import Mapping
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.llm.crf import ChainModel
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.pii import PiiTagger
from tillhouse.sources.storage import read_file, write_file

# Bump this whenever feature extraction changes, since that invalidates previously saved weights.
FORMAT_VERSION = 1

Model = TypeVar("Model", LanguageModel, ChainModel, PiiTagger)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a language model, quality model or PII tagger to a new file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, format=_format_tag(type(model)), **_to_arrays(model))
    write_file(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, path: str, kind: type[Model]) -> Model:
    """Load a saved model, raising `ValueError` if its `kind` or format version does not match."""
    with np.load(io.BytesIO(read_file(spark, path)), allow_pickle=False) as arrays:
        saved_format = str(arrays.get("format", "no model"))
        if saved_format != _format_tag(kind):
            raise ValueError(f"{path} holds {saved_format}, not {_format_tag(kind)}")
        return _from_arrays(arrays, kind)


def _format_tag(kind: type) -> str:
    return f"{kind.__name__} version {FORMAT_VERSION}"


def _to_arrays(model: Model) -> dict:
    if not isinstance(model, PiiTagger):
        return vars(model)
    # Hex-encode attributes because NumPy byte strings drop trailing null bytes.
    return {
        "kinds": model.kinds,
        "attributes": [attribute.hex() for attribute in model.numbers],
        "numbers": list(model.numbers.values()),
        **vars(model.field),
    }


def _from_arrays(arrays: Mapping[str, np.ndarray], kind: type[Model]) -> Model:
    if kind is LanguageModel:
        return LanguageModel(
            tuple(arrays["languages"].tolist()),
            arrays["idf"],
            arrays["rows"],
            arrays["weights"],
            float(arrays["temperature"]),
        )
    crf = ChainModel(arrays["weights"], arrays["transitions"])
    if kind is ChainModel:
        return crf
    vocabulary = zip(
        map(bytes.fromhex, arrays["attributes"].tolist()), arrays["numbers"].tolist()
    )
    return PiiTagger(tuple(arrays["kinds"].tolist()), dict(vocabulary), crf)
