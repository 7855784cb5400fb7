"""Reports that run on the lake and are exported for downstream tools."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.analytics.orders import aggregate_order_totals
from tillhouse.session import run_in_parallel
from tillhouse.shop import Origin, Shop
from tillhouse.sources.lake import Lake
from tillhouse.sources.results import FORMAT_OPTIONS, ResultStore
from tillhouse.sources.storage import materialize, new_folder
from tillhouse.tables import union_all


def lake_query_export(spark: SparkSession, origin: Origin) -> DataFrame:
    """Snapshot the orders, aggregate them by destination and currency, and export the report.

    Returns the union of the reports read back from each format, labeled by `file_format`.
    """
    lake = Lake(spark, new_folder(spark, "lake"))
    today = datetime.now(UTC).date()
    lake.write("orders", Shop.open(spark, origin).sources["orders"], today)
    report_df = materialize(
        aggregate_order_totals(
            lake.read("orders", today), by=["ship_country_code", "ship_city"]
        )
    )
    result_store = ResultStore(spark, new_folder(spark, "results"))

    def export_and_read_back(file_format: str) -> DataFrame:
        result_store.export("orders_by_destination", report_df, file_format)
        exported_df = result_store.read(
            "orders_by_destination", report_df.schema, file_format
        )
        return exported_df.select(lit(file_format).alias("file_format"), "*")

    return union_all(
        run_in_parallel(spark, export_and_read_back, FORMAT_OPTIONS).values()
    )
