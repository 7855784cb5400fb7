"""End-to-end jobs on an export directory. Each writes to a new directory and reports its output."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tillhouse.models.silver import view_name
from tillhouse.operators.profiles import profile_columns, count_rows_by_table
from tillhouse.plans.build import run_build
from tillhouse.plans.quarantine import get_order_dispositions, publish_valid_orders
from tillhouse.plans.repair import repair_sources
from tillhouse.plans.reruns import compute_main_totals
from tillhouse.schemas import GOLD
from tillhouse.session import run_in_parallel, create_small_df
from tillhouse.shop import Origin, Shop
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import new_folder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import union_all


def daily_gated_build(spark: SparkSession, origin: Origin) -> DataFrame:
    """Run the daily build until a layer fails its checks. Return one row per layer."""
    return run_build(Warehouse.fresh(spark), Shop.open(spark, origin).sources).summary(
        spark
    )


def daily_advisory_build(spark: SparkSession, origin: Origin) -> DataFrame:
    """Run the daily build with non-blocking checks. Return one row per published table or view."""
    warehouse = Warehouse.fresh(spark)
    run = run_build(warehouse, Shop.open(spark, origin).sources, gated=False)
    row_counts = run_in_parallel(
        spark,
        lambda layer: count_rows_by_table(warehouse.published(layer)).collect(),
        run.layers,
    )
    relations = []
    for layer, result in run.layers.items():
        checks_run = Counter(check.table_name for check in result.checks)
        checks_failed = Counter(check.table_name for check in result.failed_checks)
        for table, row_count in row_counts[layer]:
            name = view_name(table) if layer == "silver" else table
            relations.append(
                (layer, name, row_count, checks_run[table], checks_failed[table])
            )
    return create_small_df(
        spark,
        relations,
        "layer string, relation_name string, row_count bigint, checks_run bigint, "
        "checks_failed bigint",
    )


def silver_layer_build(spark: SparkSession, origin: Origin) -> DataFrame:
    """Load Bronze, publish and check Silver in a separate run, and profile every Silver column."""
    warehouse = Warehouse.fresh(spark)
    run_build(warehouse, Shop.open(spark, origin).sources, layers=["bronze"])
    run_build(warehouse, layers=["silver"], gated=False)
    views = {
        view_name(source): df for source, df in warehouse.published("silver").items()
    }
    return profile_columns(views, with_values=True).withColumnRenamed(
        "table_name", "view_name"
    )


def gold_layer_build(spark: SparkSession, origin: Origin) -> DataFrame:
    """Write and check Gold. Return each table's row count and main amount per currency."""
    silver = Shop.open(spark, origin, needs=GOLD).silver
    run = run_build(Warehouse.fresh(spark), layers=["gold"], gated=False, silver=silver)
    gold = run.layers["gold"]
    checks_failed = lit(len(gold.failed_checks)).cast("bigint")
    return compute_main_totals(gold.tables).withColumn("checks_failed", checks_failed)


def source_repair_cascade(spark: SparkSession, origin: Origin) -> DataFrame:
    """Quarantine invalid rows and their dependents. Return row counts by source and `verdict`."""
    sources = Shop.open(spark, origin).sources
    return repair_sources(spark, sources, new_folder(spark, "repair")).summary()


def build_after_source_repair(spark: SparkSession, origin: Origin) -> DataFrame:
    """Publish Gold from repaired sources, then run the raw sources through the same quality gates.

    Return the row count of each published Gold table after each of the two runs.
    """
    sources = Shop.open(spark, origin).sources
    repaired = repair_sources(spark, sources, new_folder(spark, "repair")).kept
    warehouse = Warehouse.fresh(spark)
    run_summaries = []
    for input_tables in (repaired, sources):
        run = run_build(warehouse, input_tables)
        run_summaries.append(
            count_rows_by_table(warehouse.published("gold")).select(
                lit(run.number).alias("run_number"),
                "table_name",
                lit(run.status).alias("run_status"),
                lit(run.failed_layer).cast("string").alias("failed_layer"),
                "row_count",
            )
        )
    return union_all(run_summaries)


def order_quarantine_build(spark: SparkSession, origin: Origin) -> DataFrame:
    """Publish the facts from valid orders only. Return each order's disposition and reason."""
    warehouse = Warehouse.fresh(spark)
    silver = Shop.open(
        spark, origin, ["users", "product_variants", "fct_order_items"]
    ).silver
    quarantined = publish_valid_orders(
        warehouse, silver, f"{warehouse.root}/quarantine", dimensions=()
    )
    return get_order_dispositions(warehouse.published("gold"), quarantined)
