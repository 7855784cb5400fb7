"""Predict cart conversion with logistic regression on cart size, guest status and creation time."""

from datetime import date
from math import tau

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    hour,
    isnotnull,
    isnull,
    log1p,
    sin,
    sqrt,
    weekday,
)

from tillhouse.functions.amounts import unit_sum
from tillhouse.functions.dates import utc, utc_midnight
from tillhouse.session import create_small_df
from tillhouse.sources.storage import materialize, store

FEATURES = (
    "is_guest",
    "is_empty",
    "lines",
    "units",
    "hour_sine",
    "hour_cosine",
    "is_weekend",
)
REGULARIZATION = 0.001


def build_cart_features(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Build each cart's features and `label` (1 if converted, 0 if abandoned, otherwise null).

    To avoid target leakage, no feature uses the cart's status or last activity.
    """
    item_totals = cart_items.groupBy("cart_id").agg(
        count("*").alias("lines"), unit_sum("qty", col("qty") > 0).alias("units")
    )
    created_at_utc = utc("created_at")
    hour_angle = hour(created_at_utc) * (tau / 24)
    features = {
        "is_guest": isnull("user_id"),
        "is_empty": col("lines") == 0,
        "lines": sqrt("lines"),
        "units": log1p("units"),
        "hour_sine": sin(hour_angle),
        "hour_cosine": cos(hour_angle),
        "is_weekend": weekday(created_at_utc) >= 5,
        "label": F.expr(
            "CASE status WHEN 'converted' THEN 1 WHEN 'abandoned' THEN 0 END"
        ),
    }
    return (
        carts.filter(isnotnull("created_at"))
        .join(item_totals, "cart_id", "left")
        .fillna(0, ["lines", "units"])
        .select(
            "cart_id",
            "created_at",
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        )
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the model to the labelled carts.

    Carts with identical features and labels are aggregated into one weighted row, so the optimizer
    iterates over a small table. One all-zero row per class acts as a prior and keeps the fit
    well-defined for a shop with no training data.
    """
    weighted = (
        features.filter(isnotnull("label"))
        .groupBy(*FEATURES, "label")
        .agg(count("*").alias("carts"))
    )
    zeros = [0.0] * len(FEATURES)
    prior = create_small_df(
        features.sparkSession,
        [(*zeros, 0.0, 1), (*zeros, 1.0, 1)],
        weighted.schema.toDDL(),
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="carts", regParam=REGULARIZATION, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted.unionByName(prior)))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each `cart_id` with its `conversion_probability` and, if known, its `label`."""
    probability = vector_to_array(col("probability"))[1].alias("conversion_probability")
    return model.transform(features).select("cart_id", probability, "label")


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row of calibration metrics and ROC AUC for the labelled carts."""
    labelled = scores.filter(isnotnull("label"))
    num_carts, conversion_rate, mean_probability = labelled.agg(
        count("*"), avg("label"), avg("conversion_probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="conversion_probability")
    auc = (
        evaluator.evaluate(labelled) if num_carts and 0 < conversion_rate < 1 else None
    )
    return create_small_df(
        scores.sparkSession,
        [(num_carts, conversion_rate, mean_probability, auc)],
        "carts bigint, converted_share double, mean_probability double, area_under_roc double",
    )


def run(
    carts: DataFrame, cart_items: DataFrame, cutoff: date, target: str
) -> DataFrame:
    """Train on carts created before `cutoff` and score those created on or after it."""
    features = materialize(build_cart_features(carts, cart_items))
    is_train = col("created_at") < utc_midnight(cutoff)
    model = train(features.filter(is_train))
    model.save(f"{target}/model")
    scores = store(score(model, features.filter(~is_train)), f"{target}/scores")
    store(evaluate(scores), f"{target}/quality")
    return scores.drop("label")
