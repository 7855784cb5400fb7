from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from tests.support import assert_rows_equal, collect_tuples
from tillhouse.llm.frames import (
    bounded_sample,
    repartition_if_small,
    with_group_aggregates,
)


def test_group_aggregates_match_window_functions(spark):
    df = spark.range(900).withColumn(
        "key", when(col("id") < 600, col("id") % 70).otherwise(-1)
    )
    window = Window.partitionBy("key")
    assert_rows_equal(
        with_group_aggregates(
            df, ["key"], "id", first=(F.min, "id"), size=(F.sum, lit(1))
        ),
        collect_tuples(
            df.select("key", "id", F.min("id").over(window), count("*").over(window))
        ),
    )


def test_sample_is_bounded_stratified_and_deduplicated(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 6000, id, 0) AS id", "if(id % 60 = 1, 'b', 'a') AS kind"
    )
    duplicates_first = when(col("id") > 0, xxhash64("id")).otherwise(0)
    sample = collect_tuples(bounded_sample(df, 100, duplicates_first, even_in="kind"))
    assert len(set(sample)) == len(sample) <= 100
    assert min(Counter(kind for _, kind in sample)[kind] for kind in "ab") >= 20
    with pytest.raises(ValueError, match="more values"):
        bounded_sample(df, 100, duplicates_first, even_in="id")


def test_duplicates_do_not_affect_sample(spark):
    df = spark.range(9000).selectExpr("if(id < 6000, id, 0) AS id")
    df = df.withColumn("kind", expr("if(id < 30, 'rare', 'common')"))
    sample_df = bounded_sample(df, 100, xxhash64("id"), even_in="kind")
    assert_rows_equal(
        sample_df.filter("kind = 'rare'"), [(i, "rare") for i in range(30)]
    )
    assert_rows_equal(
        sample_df,
        collect_tuples(bounded_sample(df.distinct(), 100, xxhash64("id"), "kind")),
    )


def test_only_small_tables_are_repartitioned(spark):
    small_df, large_df = (
        spark.range(n).selectExpr("id AS doc_id", "'' AS text") for n in (10, 10**12)
    )
    assert (
        repartition_if_small(large_df) is large_df
        and repartition_if_small(small_df) is not small_df
    )
