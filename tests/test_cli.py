from uuid import uuid4

import pytest

from tests.made_up_shop import generate_valid_shop, write_export
from tillhouse.cli import main, discover_queries
from tillhouse.plans.incremental import IncrementalOrderFact

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_failed_build_exits_with_1_and_violations_can_be_listed(
    exports, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path), "--name", f"shop_{uuid4().hex}"]
    assert (
        main(
            ["build", "--export", exports["flawed"], "--keep-failures", *warehouse_args]
        )
        == 1
    )
    assert "skipped" in capsys.readouterr().out
    assert main(["trend", *warehouse_args]) == 1
    assert "new_failures" in capsys.readouterr().out
    assert (
        main(
            [
                "violations",
                "silver",
                "unique",
                "payments",
                "payment_id",
                *warehouse_args,
            ]
        )
        == 1
    )
    assert "occurrences" in capsys.readouterr().out
    assert main(["violations", "gold", "audit_pii_columns", *warehouse_args]) == 0


def test_lake_snapshot_builds_and_rebuilds_without_drift(exports, tmp_path, capsys):
    lake = f"{tmp_path}/lake"
    warehouse_args = [
        "--warehouse",
        f"{tmp_path}/my warehouse",
        "--name",
        f"shop_{uuid4().hex}",
    ]
    shops_by_day = {"2026-01-01": "empty", "2026-01-02": "sound"}
    for day, shop in shops_by_day.items():
        assert (
            main(
                ["snapshot", "--export", exports[shop], "--target", lake, "--day", day]
            )
            == 0
        )
    assert (
        main(
            [
                "changes",
                "orders",
                *shops_by_day,
                "--lake",
                lake,
                "--target",
                f"{tmp_path}/feed",
            ]
        )
        == 0
    )
    assert "inserted|  150" in capsys.readouterr().out
    assert main(["verify", "--lake", lake]) == 0
    assert main(["build", "--lake", lake, *warehouse_args]) == 0
    assert main(["build", "--layers", "gold", *warehouse_args]) == 0
    assert main(["drift", *warehouse_args]) == 0
    assert main(["query", "orders_by_status", "--lake", lake]) == 0
    assert "delivered" in capsys.readouterr().out


def test_query_results_are_exported(spark, exports, tmp_path):
    output_args = ["--results", str(tmp_path), "--format", "json"]
    assert (
        main(["query", "orders_by_status", "--export", exports["sound"], *output_args])
        == 0
    )
    assert spark.read.json(f"{tmp_path}/orders_by_status/json").count() == 6


def test_source_argument_is_required():
    with pytest.raises(SystemExit, match="--export"):
        main(["verify"])


def test_changes_are_merged_and_streamed(spark, exports, tmp_path, capsys):
    export_args = ["--export", exports["sound"]]
    warehouse_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--name",
        f"shop_{uuid4().hex}",
    ]
    assert main(["merge-customers", *export_args, *warehouse_args]) == 0
    assert "inserted|   30" in capsys.readouterr().out

    assert (
        main(["track-orders", "0", *export_args, "--target", f"{tmp_path}/fact"]) == 0
    )
    assert IncrementalOrderFact(spark, f"{tmp_path}/fact").read().count() == 150

    movements_df = spark.read.parquet(f"{exports['sound']}/inventory_movements.parquet")
    movements_df.write.parquet(f"{tmp_path}/landing/inventory_movements")
    path_args = ["--landing", f"{tmp_path}/landing", "--target", f"{tmp_path}/stock"]
    assert main(["stream", "stock-levels", *export_args, *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/stock/stock_levels/rows_*").count() == 24


def test_payment_files_are_loaded(tmp_path, capsys):
    # Two synthetic records; the second is intentionally truncated.
    (tmp_path / "in.json").write_text(
        '{"payment_id":1,"order_id":1,"currency":"USD"}\n{"pay'
    )
    assert (
        main(["load-payments", f"{tmp_path}/in.json", "--target", f"{tmp_path}/out"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "loaded|    1" in stdout and "malformed|    1" in stdout


def test_model_output_is_written_to_target_dir(spark, exports, tmp_path):
    options = [
        "--export",
        exports["sound"],
        "--target",
        str(tmp_path),
        "--cutoff",
        "2026-10-05",
    ]
    assert main(["learn", "category_demand_forecast", *options]) == 0
    first_week = (
        spark.read.parquet(f"{tmp_path}/forecasts")
        .selectExpr("min(week_start)")
        .first()
    )
    assert str(first_week[0]) == "2026-10-05"
