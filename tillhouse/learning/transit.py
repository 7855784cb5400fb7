"""Predict parcel transit times at dispatch from the carrier and destination.

The effects are multiplicative, so the model is a ridge regression on log hours. The log transform
also limits the influence of outliers such as lost parcels. Feature hashing keeps the model size
fixed as the data grows, and an unseen carrier or country falls back on the other feature's effect.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    trim,
    upper,
    when,
)

from tillhouse.analytics.partners import get_parcels_with_destination
from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between, utc_midnight
from tillhouse.sources.storage import materialize, store

FEATURES = ("carrier", "country", "route")
NUM_HASHED_FEATURES = 1024
REGULARIZATION = 0.01

# Added as one pseudo-observation, which is the only training data for a shop with no deliveries.
PRIOR_HOURS = 96.0


def build_parcel_features(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build features for each shipped parcel, with its transit `hours` if it has been delivered."""
    hours = micros_between("shipped_at", "delivered_at") / MICROS_PER_HOUR
    carrier = col("carrier_id").cast("string")
    country = upper(trim("ship_country_code"))
    return get_parcels_with_destination(shipments, orders).select(
        "shipment_id",
        "shipped_at",
        "delivered_at",
        carrier.alias("carrier"),
        country.alias("country"),
        concat(carrier, lit(" to "), country).alias("route"),
        when(hours >= 0, hours).alias("hours"),
    )


def train(deliveries: DataFrame) -> PipelineModel:
    """Fit the model on per-route means and parcel counts, which are sufficient for least squares."""
    prior = deliveries.sparkSession.range(1, numPartitions=1).select(
        lit(PRIOR_HOURS).alias("hours")
    )
    route_stats = (
        deliveries.unionByName(prior, allowMissingColumns=True)
        .groupBy(*FEATURES)
        .agg(avg(log1p("hours")).alias("label"), count("*").alias("parcels"))
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LinearRegression(weightCol="parcels", regParam=REGULARIZATION, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(materialize(route_stats))


def predict(model: PipelineModel, parcels: DataFrame) -> DataFrame:
    """Return each `shipment_id` with its `predicted_hours` and, if known, its actual `hours`."""
    predicted_hours = greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours")
    return model.transform(parcels).select("shipment_id", predicted_hours, "hours")


def evaluate(predictions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and a training-median baseline."""
    median = deliveries.select(percentile_approx("hours", 0.5)).scalar()
    return predictions.withColumn("median_hours", median).agg(
        count("hours").alias("parcels"),
        avg(F.abs(col("predicted_hours") - col("hours"))).alias("error_hours"),
        avg(F.abs(col("median_hours") - col("hours"))).alias("baseline_error_hours"),
    )


def run(
    shipments: DataFrame, orders: DataFrame, cutoff: date, target: str
) -> DataFrame:
    """Train on parcels delivered before `cutoff` and predict for those shipped on or after it."""
    parcels = materialize(build_parcel_features(shipments, orders))
    cutoff_ts = utc_midnight(cutoff)
    deliveries = parcels.filter(isnotnull("hours") & (col("delivered_at") < cutoff_ts))
    model = train(deliveries)
    model.save(f"{target}/model")
    test_parcels = parcels.filter(col("shipped_at") >= cutoff_ts)
    predictions = store(predict(model, test_parcels), f"{target}/predictions")
    store(evaluate(predictions, deliveries), f"{target}/quality")
    return predictions.drop("hours")
