"""Tests for the compression used when writing a table and its quarantine."""

import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from tests.support import assert_rows_equal
from tillhouse.sources.screened import store_screened


def test_valid_and_quarantined_rows_use_zstd_compression(spark, tmp_path):
    stored = store_screened(
        spark.range(0, 4, 1, 1), expr("id % 2 = 1"), f"{tmp_path}/t", []
    )
    assert_rows_equal(stored.kept, [(0,), (2,)])
    assert_rows_equal(stored.quarantine, [(1,), (3,)])
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2
