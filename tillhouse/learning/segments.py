"""Segment customers with k-means on order frequency, volume and recency.

Volume is measured in units to avoid mixing currencies. The features contain no personal data.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log1p

from tillhouse.functions.amounts import unit_sum
from tillhouse.functions.dates import utc_date
from tillhouse.sources.storage import materialize, store

MEASURES = ("order_count", "units", "recency_days")
NUM_SEGMENTS = 5


def compute_customer_measures(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the order count, units and recency for each `customer_key`.

    Recency is the number of days from the customer's last order to the latest order by any customer.
    """
    order_units = (
        lines.filter(col("qty") > 0)
        .groupBy("order_id")
        .agg(F.sum("qty").alias("units"))
    )
    customers = materialize(
        orders.dropna(subset=["user_id", "ordered_at"])
        .join(order_units, "order_id", "left")
        .groupBy(col("user_id").alias("customer_key"))
        .agg(
            count("*").alias("order_count"),
            unit_sum("units").alias("units"),
            F.max(utc_date("ordered_at")).alias("last_day"),
        )
    )
    (as_of_date,) = customers.select(F.max("last_day")).first()
    recency = datediff(lit(as_of_date), "last_day")
    return customers.withColumn("recency_days", recency).drop("last_day")


def train(customers: DataFrame, num_segments: int = NUM_SEGMENTS) -> PipelineModel:
    """Fit the feature scaler and the k-means model."""
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=1, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(customers))


def assign(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign each customer, including unseen ones, to the `segment` with the nearest centroid."""
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "segment"
    )


def run(orders: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Segment all customers. No model is saved if there are no customers."""
    customers = compute_customer_measures(orders, lines)
    if customers.isEmpty():
        return store(customers.withColumn("segment", lit(0)), f"{target}/segments")
    model = train(customers)
    model.save(f"{target}/model")
    return store(assign(model, customers), f"{target}/segments")


def _with_log_features(customers: DataFrame) -> DataFrame:
    """Add log features so outliers such as marketplace accounts do not form their own segment."""
    return customers.withColumn("logs", array_to_vector(array(*map(log1p, MEASURES))))
