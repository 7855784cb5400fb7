"""Streaming jobs for stock movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.amounts import unit_sum
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.schemas import LAKE, to_ddl
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.lake import conform_to_lake
from tillhouse.streaming.jobs import StreamJob, upsert_changes


class MovementIngest(StreamJob):
    """Append each movement exactly once to a Parquet lake table, partitioned by UTC date `dt`.

    The file sink's metadata log makes a batch visible only once it is committed.
    """

    sources = ("inventory_movements",)

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.path = f"{target}/inventory_movements"

    def writer(self, movements: DataFrame) -> DataStreamWriter:
        partition_date = coalesce(utc_date("created_at").cast("string"), lit("unknown"))
        df = conform_to_lake("inventory_movements", movements).withColumn(
            "dt", partition_date
        )
        return (
            df.writeStream.format("parquet").partitionBy("dt").option("path", self.path)
        )

    def read(self) -> DataFrame:
        schema = to_ddl({**LAKE["inventory_movements"], "dt": "string"})
        return self.spark.read.schema(schema).parquet(self.path)


class StockLevels(StreamJob):
    """Maintain each variant's current stock level and flag sold-out variants.

    The state holds one row per variant, and each batch upserts only variants with new movements.
    """

    sources = ("inventory_movements",)

    def __init__(self, spark: SparkSession, target: str, inventory: DataFrame):
        super().__init__(spark, target)
        reservations = inventory.filter(col("quantity_reserved") != 0)
        self.reserved = reservations.select("variant_id", "quantity_reserved")
        columns = {
            "variant_id": "bigint",
            "stock_level": "bigint",
            "movement_count": "bigint",
            "last_moved_at": "timestamp",
            "available_quantity": "bigint",
            "is_sold_out": "boolean",
        }
        self.levels = UpsertTable(
            spark, f"{target}/stock_levels", columns, ["variant_id"]
        )

    def writer(self, movements: DataFrame) -> DataStreamWriter:
        stock_levels = (
            movements.filter(isnotnull("variant_id"))
            .groupBy("variant_id")
            .agg(
                unit_sum("quantity_delta").alias("stock_level"),
                count("*").alias("movement_count"),
                F.max("created_at").alias("last_moved_at"),
            )
        )
        return upsert_changes(stock_levels, self.levels, self._with_availability)

    def read(self) -> DataFrame:
        return self.levels.read()

    def _with_availability(self, stock_levels: DataFrame) -> DataFrame:
        available_qty = col("stock_level") - coalesce("quantity_reserved", lit(0))
        return (
            lookup(stock_levels, self.reserved, "variant_id", "left")
            .withColumns(
                {"available_quantity": available_qty, "is_sold_out": available_qty <= 0}
            )
            .drop("quantity_reserved")
        )
