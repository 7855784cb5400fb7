"""Control totals for Gold. Rebuilding from unchanged input must produce the same totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.amounts import money_sum, unit_sum
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Tables, union_all

SUMMED_COLUMNS = {
    "fct_orders": ("grand_total", "recognized_revenue", "refunded_amount"),
    "fct_order_items": ("qty", "line_total"),
}


def compute_control_totals(gold: Tables) -> DataFrame:
    """Return control totals as rows of `table_name`, `currency`, `measure` and `value`.

    Dimensions report their row_count with a null currency. Facts report their row_count and the
    sums of their `SUMMED_COLUMNS` per currency.
    """

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        row_count = count("*").cast(MONEY_SUM).alias("row_count")
        if table in SUMMED_COLUMNS:
            sums = [money_sum(name).alias(name) for name in SUMMED_COLUMNS[table]]
            wide_df = df.groupBy("currency").agg(row_count, *sums)
        else:
            wide_df = df.select(lit(None).cast("string").alias("currency"), row_count)
        long_df = wide_df.unpivot("currency", None, "measure", "value")
        return long_df.select(lit(table).alias("table_name"), "*")

    return union_all(compute_table_totals(table, df) for table, df in gold.items())


def compute_main_totals(gold: Tables) -> DataFrame:
    """Return each table's `row_count` and, for facts, the main `amount`, per `currency`."""

    def get_measure_value(*measures: str) -> Column:
        return F.max(when(col("measure").isin(*measures), col("value")))

    return (
        compute_control_totals(gold)
        .groupBy("table_name", "currency")
        .agg(
            get_measure_value("row_count").cast("bigint").alias("row_count"),
            get_measure_value("recognized_revenue", "line_total").alias("amount"),
        )
    )


def count_row_changes(earlier: Tables, later: Tables) -> DataFrame:
    """Return `compute_main_totals(later)` with the `added_rows` and `removed_rows` since `earlier`.

    Rows are compared on all columns and duplicates are counted, so an updated row counts as one
    added and one removed. A currency that is no longer present is listed with zero totals.
    """

    def diff_table(table: str) -> DataFrame:
        signed_df = later[table].withColumn("sign", lit(1))
        signed_df = signed_df.unionByName(earlier[table].withColumn("sign", lit(-1)))
        currency = (
            col("currency") if table in SUMMED_COLUMNS else lit(None).cast("string")
        )
        return (
            signed_df.groupBy(later[table].columns)
            .agg(F.sum("sign").alias("growth"))
            .filter("growth <> 0")
            .select(
                lit(table).alias("table_name"), currency.alias("currency"), "growth"
            )
        )

    is_fact = col("table_name").isin(*SUMMED_COLUMNS)
    return (
        compute_main_totals(later)
        .unionByName(union_all(map(diff_table, later)), allowMissingColumns=True)
        .groupBy("table_name", "currency")
        .agg(
            unit_sum("row_count").alias("row_count"),
            when(is_fact, money_sum("amount")).alias("amount"),
            unit_sum("growth", col("growth") > 0).alias("added_rows"),
            (-unit_sum("growth", col("growth") < 0)).alias("removed_rows"),
        )
    )


def record_control_totals(warehouse: Warehouse, release: int) -> DataFrame:
    """Return a published release's control totals, computed once from its tables and saved."""
    totals = compute_control_totals(warehouse.gold_release(release))
    return warehouse.keep_evidence("totals", totals, release=release)


def pivot_totals_by_run(runs: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot control totals into one value column per named run. Missing groups default to 0."""
    labelled_df = union_all(
        totals.withColumn("run", lit(run)) for run, totals in runs.items()
    )
    return labelled_df.groupBy("table_name", "currency", "measure").agg(
        *(money_sum("value", col("run") == run).alias(run) for run in runs)
    )


def find_release_drift(warehouse: Warehouse, earlier: int, later: int) -> DataFrame:
    """Return the control totals that differ between two releases; empty for an idempotent rerun."""
    releases = {"earlier": earlier, "later": later}
    totals = {
        name: record_control_totals(warehouse, number)
        for name, number in releases.items()
    }
    return pivot_totals_by_run(totals).filter(col("earlier") != col("later"))
