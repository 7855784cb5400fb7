"""Classify check failures as new, known or resolved, using the results stored by each build."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, least

from tillhouse.functions.amounts import or_zero

_CHECK_KEY_COLUMNS = ("layer", "table_name", "kind", "column_name")


def compute_failure_trend(results_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Return the total, new, known and resolved failure counts for each run and check.

    `results_df` has one row per check and `run`; `failures_df` has their `failures` by `identity`.
    Each run is compared with the previous run of the same check. Failures count as known up to
    their identity's count in that run, so a failure that recurs after a clean run is new.
    """
    # A check has one result per run.
    run_window = Window.partitionBy(*_CHECK_KEY_COLUMNS).orderBy("run")
    runs_df = results_df.withColumns(
        {
            "previous_run": lag("run").over(run_window),
            "previous_failures": lag("failures", default=0).over(run_window),
        }
    )
    run_pairs_df = runs_df.select("layer", "run", "previous_run").distinct()
    previous_failures_df = failures_df.withColumnsRenamed(
        {"run": "previous_run", "failures": "earlier_failures"}
    )
    known_failures_df = (
        failures_df.join(broadcast(run_pairs_df), ["layer", "run"])
        .join(previous_failures_df, ["previous_run", *_CHECK_KEY_COLUMNS, "identity"])
        .groupBy("run", *_CHECK_KEY_COLUMNS)
        .agg(F.sum(least("failures", "earlier_failures")).alias("known_failures"))
    )
    known_failures = or_zero("known_failures")
    return runs_df.join(known_failures_df, ["run", *_CHECK_KEY_COLUMNS], "left").select(
        col("run").alias("run_number"),
        *_CHECK_KEY_COLUMNS,
        "failures",
        (col("failures") - known_failures).alias("new_failures"),
        known_failures,
        (col("previous_failures") - known_failures).alias("resolved_failures"),
    )
