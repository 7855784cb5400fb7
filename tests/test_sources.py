from datetime import date, datetime
from decimal import Decimal as D
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull, raise_error

from tests import made_up_shop
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    get_physical_plan,
    make_source_df,
    collect_tuples,
)
from tillhouse.analytics.queries import cart_conversion_funnel, stockout_intervals
from tillhouse.operators.contracts import ContractError
from tillhouse.operators.joins import build_batch_key_filter
from tillhouse.session import create_small_df
from tillhouse.sources import storage
from tillhouse.sources.batches import AppendTable, UpsertTable
from tillhouse.sources.lake import Lake, UnfinishedDayError
from tillhouse.sources.payment_files import load_payment_files
from tillhouse.sources.results import FORMAT_OPTIONS, ResultStore

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    '"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\\",
    "\\N",
    "#x",
    "null",
    "é😀",
]


def carriers(spark, *ids):
    return make_source_df(
        spark, "carriers", *({"carrier_id": carrier_id} for carrier_id in ids)
    )


def test_lake_overwrites_only_target_partition_even_with_empty_input(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    days = [date(2026, 1, day) for day in (1, 2, 3, 4)]
    for day in days:
        lake.write("carriers", carriers(spark, day.day), day)
    lake.write("carriers", carriers(spark), days[1])
    lake.write("carriers", carriers(spark, 30), days[2])

    scanned = lake.read_range("carriers", days[0], days[2])
    assert_rows_equal(
        scanned.select("dt", "carrier_id"), [("2026-01-01", 1), ("2026-01-03", 30)]
    )
    assert not [file for file in scanned.inputFiles() if "dt=2026-01-04" in file]
    assert lake.read_range("carriers", date(2027, 1, 1), date(2027, 2, 1)).isEmpty()

    table = lake.register(f"lake_{uuid4().hex}", ["carriers"])["carriers"]
    last_partition = table.filter("dt = '2026-01-04'").select("carrier_id")
    assert_rows_equal(last_partition, [(4,)])
    assert "PartitionFilters: [isnotnull(dt" in get_physical_plan(last_partition)


def test_latest_day_requires_complete_partition_for_every_source(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    sources = {"carriers": carriers(spark, 1), "carts": make_source_df(spark, "carts")}
    lake.write_snapshot(sources, date(2026, 1, 1))
    lake.write("carriers", carriers(spark, 2), date(2026, 1, 2))
    (tmp_path / "bronze/carts/dt=2026-01-02/_temporary").mkdir(parents=True)
    assert lake.latest_day(sources) == date(2026, 1, 1)
    assert lake.read_snapshot(sources=sources)["carriers"].first().carrier_id == 1
    with pytest.raises(FileNotFoundError):
        lake.latest_day(["users"])


def test_failed_overwrite_leaves_snapshot_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    day = date(2026, 1, 1)
    carts = make_source_df(spark, "carts", {"cart_id": 5})
    lake.write_snapshot({"carriers": carriers(spark, 1), "carts": carts}, day)
    failing_carts = lake.read("carts", day).withColumn(
        "status", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        lake.write_snapshot(
            {"carriers": carriers(spark, 2), "carts": failing_carts}, day
        )
    assert_rows_equal(lake.read_range("carts", day, day).select("cart_id"), [(5,)])
    assert_rows_equal(
        lake.read_range("carriers", day, day).select("carrier_id"), [(1,)]
    )


@pytest.mark.parametrize("moves", [1, 2])
def test_reads_fail_after_interrupted_partition_swap_until_rewritten(
    spark, tmp_path, monkeypatch, moves
):
    lake = Lake(spark, str(tmp_path))
    day = date(2026, 1, 1)
    allowed_moves = [storage.move] * moves
    lake.write("carriers", carriers(spark, 1), day)
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "move", lambda *paths: allowed_moves.pop()(*paths))
        lake.write("carriers", carriers(spark, 2), day)
    for read in (
        lambda: lake.read("carriers", day),
        lambda: lake.read_range("carriers", day, day),
    ):
        with pytest.raises(UnfinishedDayError):
            read()
    lake.write("carriers", carriers(spark, 3), day)
    assert_rows_equal(
        lake.read_range("carriers", day, day).select("carrier_id"), [(3,)]
    )


@pytest.mark.parametrize("query", [cart_conversion_funnel, stockout_intervals])
def test_naive_timestamps_are_read_as_utc(spark, exports, tmp_path, monkeypatch, query):
    monkeypatch.setitem(made_up_shop.ARROW_TYPES, "timestamp", pa.timestamp("us"))
    ntz_export = made_up_shop.write_export(made_up_shop.generate_valid_shop(), tmp_path)
    assert_rows_equal(
        query(spark, ntz_export), collect_tuples(query(spark, exports["sound"]))
    )


def test_lake_rejects_files_with_missing_column(spark, tmp_path):
    carriers(spark, 1).drop("phone").write.parquet(
        f"{tmp_path}/bronze/carriers/dt=2026-01-01"
    )
    with pytest.raises(ContractError, match="missing_column phone"):
        Lake(spark, str(tmp_path)).read("carriers", date(2026, 1, 1))


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_overwrites_and_round_trips_exactly(spark, tmp_path, file_format):
    timestamps = utc_timestamp("2018-02-18 02:30:00.000001"), datetime(
        2018, 11, 4, 0, 30, 0, 1
    )
    rows = [(text, D("-0.10"), *timestamps) for text in EDGE_CASE_STRINGS] + [
        (None,) * 4
    ]
    df = create_small_df(
        spark, rows, "a string, b decimal(38,2), c timestamp, d timestamp_ntz"
    )
    store = ResultStore(spark, str(tmp_path))
    store.export("report", df, file_format)
    store.export("report", df, file_format)
    assert_rows_equal(store.read("report", df.schema, file_format), rows)


def test_export_replaces_previous_version_only_on_success(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    store.export("report", spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        store.export(
            "report", spark.range(1).filter(isnull(raise_error("made-up failure")))
        )
    previous = store.read("report", "id long")
    assert_rows_equal(previous, [(0,), (1,)])

    store.export("report", previous.selectExpr("id + 10 AS id"))
    assert_rows_equal(store.read("report", "id long"), [(10,), (11,)])
    (backup_dir,) = (
        path for path in (tmp_path / "report/_replaced").iterdir() if path.is_dir()
    )
    assert_rows_equal(spark.read.parquet(str(backup_dir)), [(0,), (1,)])


def test_reading_uncommitted_export_raises(spark, tmp_path):
    spark.range(2).write.options(**storage.STAGING_OPTIONS).parquet(
        f"{tmp_path}/report/parquet"
    )
    with pytest.raises(FileNotFoundError, match="unfinished"):
        ResultStore(spark, str(tmp_path)).read("report", "id long")


def test_every_payment_line_is_loaded_or_quarantined(spark, tmp_path):
    # Synthetic lines, most of them deliberately invalid or malformed.
    valid_line = (
        '{"payment_id":1,"order_id":2,"amount":0.10,"currency":" ","status":"captured"}'
    )
    outcomes = {
        valid_line.replace("0.10", "-1"): "invalid",
        valid_line.replace("captured", "Captured"): "invalid",
        "{}": "invalid",
        valid_line[:-1]: "malformed",
        valid_line + valid_line: "malformed",
        valid_line.replace("0.10", '"ten"'): "malformed",
        f"[{valid_line}]": "malformed",
        valid_line + '],"ended":true}': "malformed",
        valid_line + '],"x":[1': "malformed",
        "null": "malformed",
        "": "malformed",
    }
    (tmp_path / "payments.json").write_text("\n".join([*outcomes, valid_line]))
    stored = load_payment_files(
        spark, f"{tmp_path}/payments.json", f"{tmp_path}/loaded"
    )
    assert_rows_equal(
        stored.kept, [(1, 2, D("0.10"), " ", None, None, "captured", None)]
    )
    assert_rows_equal(stored.quarantine.select("raw_line", "outcome"), outcomes.items())
    assert stored.quarantine.filter(
        "outcome = 'malformed' AND payment_id IS NOT NULL"
    ).isEmpty()


def test_payment_amounts_load_without_precision_loss(spark, tmp_path):
    # Synthetic lines. Amounts that cannot be represented exactly in cents must be quarantined.
    exact = ["0", "7", "3.5", "3.500", '"12.50"', "9999999999.99", "0.01", "1000000000"]
    inexact = ['"1,5"', "3.005", "-0.004", "10000000000", "1e-9", "3." + "0" * 50 + "1"]
    inexact += ['"1\\n"', '""', "true", "[1]"]
    lines = [
        f'{{"payment_id":{payment_id},"order_id":1,"currency":"USD","amount":{amount}}}'
        for payment_id, amount in enumerate([*exact, "null", *inexact])
    ]
    (tmp_path / "payments.json").write_text("\n".join(lines))
    stored = load_payment_files(
        spark, f"{tmp_path}/payments.json", f"{tmp_path}/loaded"
    )
    amounts = [*(D(amount.strip('"')) for amount in exact), None]
    assert_rows_equal(stored.kept.select("payment_id", "amount"), enumerate(amounts))
    assert_rows_equal(stored.quarantine.select("raw_line"), zip(lines[len(amounts) :]))


def test_uncommitted_batch_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], max_folders=2)
    table.write(0, spark.range(2))
    with monkeypatch.context() as patch:
        patch.setattr(storage.Journal, "add", lambda *_: None)
        table.write(1, spark.range(50))
    assert (table.read().count(), len(table.unused_folders())) == (2, 1)

    for batch_id, start in [(1, 2), (1, 90), (2, 2)]:
        table.write(batch_id, spark.range(start, start + 1))
    assert_rows_equal(table.read(), [(0,), (1,), (2,), (2,)])
    with pytest.raises(ValueError, match="needs batch 3"):
        table.write(4, spark.range(1))


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"k": "int", "v": "int"}, ["k"], max_folders=3
    )
    batches = [range(2_000), [1, 1, None], [1, 2], [None], [], [2, 2, 5_000], [3], [1]]
    expected = {}
    for batch_id, keys in enumerate(batches):
        rows = [(key, batch_id) for key in keys]
        table.write(batch_id, create_small_df(spark, rows, "k int, v int").coalesce(1))
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
    assert_rows_equal(table.read(), [row for rows in expected.values() for row in rows])
    files = table.read().inputFiles()
    assert len(files) == 3 and set(table.read_batch(0).inputFiles()) < set(files)

    filtered = table.read(
        only=build_batch_key_filter(create_small_df(spark, [(2,), (4,)], "k int"), "k")
    )
    assert_rows_equal(filtered, [(2, 5), (2, 5), (4, 0)])
    assert "GreaterThanOrEqual(k,2), LessThanOrEqual(k,4)" in get_physical_plan(
        filtered
    )


def test_journal_counts_records_and_rejects_overwrites(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    for index in range(10):
        assert len(journal) == index
        journal.add(index, {"é": index})
    with pytest.raises(FileExistsError):
        journal.add(9, {})
    assert journal.last() == {"é": 9}


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_folder(SimpleNamespace(sparkContext=context, conf={}), "work")
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_folder(configured_spark, "work").startswith(
        "hdfs:///shared/work_"
    )
