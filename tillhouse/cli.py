"""The command line. A command exits with 1 when it finds faults, so a scheduler can act on it."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import queries as learning
from tillhouse.models.gold import GOLD_INPUTS, build_gold_tables
from tillhouse.models.silver import build_silver_tables
from tillhouse.operators.contracts import ContractError
from tillhouse.plans.build import RestartError, run_build
from tillhouse.plans.incremental import (
    IncrementalOrderFact,
    upsert_customers,
    write_change_feed,
)
from tillhouse.plans.quarantine import publish_valid_orders
from tillhouse.plans.refresh import refresh_gold
from tillhouse.plans.repair import repair_sources
from tillhouse.plans.reruns import find_release_drift
from tillhouse.quality.report import build_report_df
from tillhouse.quality.rules import find_check
from tillhouse.quality.trend import compute_failure_trend
from tillhouse.quality.verification import verify_sources
from tillhouse.schemas import SOURCES, identity
from tillhouse.session import build_session
from tillhouse.shop import Origin, Shop
from tillhouse.sources.changes import Change, read_changes
from tillhouse.sources.database import Database
from tillhouse.sources.export import read_export
from tillhouse.sources.lake import Lake, UnfinishedDayError
from tillhouse.sources.payment_files import load_payment_files
from tillhouse.sources.results import FORMAT_OPTIONS, ResultStore
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import LAYERS, ReleaseError, Warehouse
from tillhouse.streaming.carts import CartSessions
from tillhouse.streaming.orders import LatestOrderStatus, OrderLineValidation
from tillhouse.streaming.payments import CapturedRevenue, OrderPaymentMatch
from tillhouse.streaming.stock import MovementIngest, StockLevels
from tillhouse.tables import Tables

Query = Callable[[SparkSession, Origin], DataFrame]

QUERY_PACKAGES = (
    "models",
    "quality",
    "plans",
    "sources",
    "analytics",
    "streaming",
    "learning",
)

# Each streaming job, and the static sources that it looks rows up in.
STREAM_JOBS = {
    "movement-ingest": (MovementIngest, ()),
    "stock-levels": (StockLevels, ("inventory",)),
    "captured-revenue": (CapturedRevenue, ()),
    "order-payment-match": (OrderPaymentMatch, ()),
    "order-status": (LatestOrderStatus, ()),
    "line-validation": (OrderLineValidation, ("orders", "product_variants")),
    "cart-sessions": (CartSessions, ()),
}

MAX_DISPLAY_ROWS = 200


def build(spark: SparkSession, args: Namespace) -> bool:
    """Load Bronze, publish Silver and build Gold, stopping at the first layer that fails."""
    sources = _sources(spark, args) if "bronze" in args.layers else None
    if sources and args.repair_into:
        sources = repair_sources(spark, sources, args.repair_into).kept
    warehouse = Warehouse(spark, args.warehouse, args.name)
    run = run_build(
        warehouse,
        sources,
        args.layers,
        gated=not args.advisory,
        keep_failures=args.keep_failures,
    )
    _show(run.summary(spark))
    if failed := [
        check for layer in run.layers.values() for check in layer.failed_checks
    ]:
        _show(build_report_df(spark, failed))
    return args.advisory or not failed


def violations(spark: SparkSession, args: Namespace) -> bool:
    """List the rows behind one line of a build's quality report."""
    check = find_check(args.layer, args.kind, args.table, args.column)
    warehouse = Warehouse(spark, args.warehouse, args.name)
    warehouse.attach()
    tables = warehouse.published("bronze" if args.layer == "bronze" else "silver")
    if args.layer == "gold":
        # Gold that failed its checks was never published, so it is derived again.
        tables = {**tables, **build_gold_tables(tables)}
    found = materialize(check.violations(tables))
    _export_or_show(spark, args, "violations", found)
    return found.isEmpty()


def drift(spark: SparkSession, args: Namespace) -> bool:
    """Show the counts and sums per currency that differ between two Gold releases."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    later = args.later or warehouse.latest_release()
    earlier = args.earlier or later - 1
    if not 1 <= earlier < later <= warehouse.latest_release():
        raise SystemExit("drift needs an earlier and a later published release")
    differences = find_release_drift(warehouse, earlier, later)
    _export_or_show(
        spark, args, "drift", differences.orderBy("table_name", "currency", "measure")
    )
    return differences.isEmpty()


def trend(spark: SparkSession, args: Namespace) -> bool:
    """Tell new faults from known and resolved ones, over builds that ran with --keep-failures."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    if not (runs := warehouse.runs_with_evidence("failures")):
        raise SystemExit("trend needs a build that ran with --keep-failures")
    results, identities = map(warehouse.evidence, ("checks", "failures"))
    changed = compute_failure_trend(
        results.filter(results["run"].isin(runs)), identities
    )
    changed = materialize(changed.filter("failures > 0 OR resolved_failures > 0"))
    _export_or_show(
        spark,
        args,
        "trend",
        changed.orderBy("run_number", "new_failures", ascending=False),
    )
    return changed.filter(f"run_number = {runs[-1]} AND new_failures > 0").isEmpty()


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Apply the changes of one export to Bronze and to all of published Gold."""
    changed = read_changes(spark, args.changes, args.export_number)
    warehouse = Warehouse(spark, args.warehouse, args.name)
    print(f"release {refresh_gold(warehouse, changed, args.export_number)}")
    return True


def roll_back(spark: SparkSession, args: Namespace) -> bool:
    """Make an earlier Gold release the current one again."""
    Warehouse(spark, args.warehouse, args.name).roll_back(args.release)
    return True


def unused(spark: SparkSession, args: Namespace) -> bool:
    """List the folders of superseded loads and releases, for a retention job to remove."""
    for folder in Warehouse(spark, args.warehouse, args.name).unused_folders(
        args.keep_releases
    ):
        print(folder)
    return True


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Run the six integrity checks on the operational tables."""
    report = materialize(verify_sources(_sources(spark, args)))
    _show(report)
    return report.filter("mismatches > 0").isEmpty()


def repair(spark: SparkSession, args: Namespace) -> bool:
    """Split the sources into rows that pass every check, and a quarantine."""
    _show(repair_sources(spark, _sources(spark, args), args.target).summary())
    return True


def publish_sound(spark: SparkSession, args: Namespace) -> bool:
    """Publish the facts from sound orders only, and quarantine the others in --target."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    held = publish_valid_orders(
        warehouse, build_silver_tables(_sources(spark, args)), args.target
    )
    _show(held["orders"].groupBy("reason").count())
    return True


def merge_orders(spark: SparkSession, args: Namespace) -> bool:
    """Merge sources that hold only new or changed orders, lines and payments into Gold."""
    sources = _sources(spark, args)
    changed = {
        name: Change.upsert(name, sources[name])
        for name in GOLD_INPUTS["fct_order_items"]
    }
    print(
        f"release {refresh_gold(Warehouse(spark, args.warehouse, args.name), changed)}"
    )
    return True


def track_orders(spark: SparkSession, args: Namespace) -> bool:
    """Keep an order fact in --target current by batches, writing only the rows that change."""
    silver = build_silver_tables(_sources(spark, args))
    IncrementalOrderFact(spark, args.target).merge(
        args.batch, silver["orders"], silver["payments"]
    )
    return True


def merge_customers(spark: SparkSession, args: Namespace) -> bool:
    """Merge sources that hold only changed users into the published customer dimension."""
    warehouse = Warehouse(spark, args.warehouse, args.name)
    sources = _sources(spark, args)
    if "sources" in warehouse.release_record():
        # Bronze takes the change too, so that later refreshes and rebuilds keep it.
        changed = {"users": Change.upsert("users", sources["users"])}
        print(f"release {refresh_gold(warehouse, changed)}")
    else:
        merged = upsert_customers(warehouse, build_silver_tables(sources)["users"])
        _show(merged.groupBy("merge_action").count())
    return True


def snapshot(spark: SparkSession, args: Namespace) -> bool:
    """Write all sources to a lake as one day's snapshot."""
    lake = Lake(spark, args.target)
    lake.write_snapshot(_sources(spark, args), args.day or datetime.now(UTC).date())
    if args.register:
        lake.register(args.register)
    return True


def changes(spark: SparkSession, args: Namespace) -> bool:
    """Write the rows that were inserted, updated or deleted between two days of a lake."""
    feed = write_change_feed(
        Lake(spark, args.lake), args.source, *args.days, args.target
    )
    _show(feed.groupBy("change_type").count())
    return True


def load_payments(spark: SparkSession, args: Namespace) -> bool:
    """Load JSON-lines files of payments, setting bad lines aside."""
    _show(
        load_payment_files(spark, args.files, args.target)
        .rows.groupBy("outcome")
        .count()
    )
    return True


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job on the files that land in <landing>/<source>/."""
    job, static = STREAM_JOBS[args.job]
    sources = _sources(spark, args) if static else {}
    job(spark, args.target, *(sources[name] for name in static)).run(
        args.landing, args.every
    )
    return True


def learn(spark: SparkSession, args: Namespace) -> bool:
    """Train a model, and store it with its output and its quality in --target."""
    cutoff = {"cutoff": args.cutoff} if args.cutoff else {}
    _show(
        get_module_queries(learning)[args.model](
            spark, _load_shop(spark, args), target=args.target, **cutoff
        )
    )
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query on an export folder, on published Gold or on a day of a lake."""
    _export_or_show(
        spark,
        args,
        args.query,
        discover_queries()[args.query](spark, _load_shop(spark, args)),
    )
    return True


def discover_queries() -> dict[str, Query]:
    """The queries of every package, by name."""
    modules = (
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a module defines, in their order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        return 0 if args.action(spark, args) else 1
    except (ContractError, ReleaseError, RestartError, UnfinishedDayError) as refusal:
        raise SystemExit(str(refusal)) from refusal


def _sources(spark: SparkSession, args: Namespace) -> Tables:
    if args.export:
        return read_export(spark, args.export)
    if args.lake:
        return Shop.in_lake(Lake(spark, args.lake), args.day).sources
    if args.database:
        return Database(**json.loads(args.database.read_text())).read_tables(spark)
    raise SystemExit("name the sources with --export, --lake or --database")


def _load_shop(spark: SparkSession, args: Namespace) -> Shop:
    if args.warehouse:
        return Shop.in_warehouse(Warehouse(spark, args.warehouse))
    return Shop(_sources(spark, args))


def _export_or_show(
    spark: SparkSession, args: Namespace, name: str, rows: DataFrame
) -> None:
    if args.results:
        print(ResultStore(spark, args.results).export(name, rows, args.format))
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_origin_parser(with_warehouse: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    origin = parser.add_mutually_exclusive_group(required=with_warehouse)
    origin.add_argument("--export", help="folder with a Parquet export of the shop")
    origin.add_argument("--lake", help="root of a lake")
    origin.add_argument(
        "--database", type=Path, help="JSON file with url, schema and properties"
    )
    if with_warehouse:
        origin.add_argument(
            "--warehouse", help="root of a warehouse with published Gold"
        )
    parser.add_argument(
        "--day", type=date.fromisoformat, help="lake day, as yyyy-mm-dd"
    )
    return parser


def _build_parser() -> ArgumentParser:
    reads = _build_origin_parser(with_warehouse=False)
    reports = _build_origin_parser(with_warehouse=True)

    stored = ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument("--name", default="shop", help="prefix of its catalog schemas")

    delivers = ArgumentParser(add_help=False)
    delivers.add_argument(
        "--results", help="write all rows here instead of showing the first"
    )
    delivers.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")

    writes = ArgumentParser(add_help=False)
    writes.add_argument("--target", required=True, help="folder to write to")

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(action: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        command.set_defaults(action=action)
        return command

    command = add(build, reads, stored)
    command.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    command.add_argument(
        "--advisory", action="store_true", help="let failed checks only warn"
    )
    command.add_argument(
        "--repair-into", help="first repair the sources into this new folder"
    )
    command.add_argument(
        "--keep-failures", action="store_true", help="store what failed, too"
    )

    command = add(violations, stored, delivers)
    command.add_argument("layer", choices=LAYERS)
    command.add_argument("kind")
    command.add_argument("table", nargs="?", default="")
    command.add_argument("column", nargs="?", default="")

    command = add(drift, stored, delivers)
    command.add_argument(
        "--earlier", type=int, help="by default the one before --later"
    )
    command.add_argument("--later", type=int, help="by default the latest release")

    command = add(refresh, stored)
    command.add_argument("export_number", type=int)
    command.add_argument("--changes", required=True, help="folder with the change logs")

    add(trend, stored, delivers)
    add(roll_back, stored).add_argument("release", type=int)
    add(unused, stored).add_argument("--keep-releases", type=int, default=2)
    add(verify, reads)
    add(repair, reads, writes)
    add(publish_sound, reads, stored, writes)
    add(merge_orders, reads, stored)
    add(track_orders, reads, writes).add_argument(
        "batch", type=int, help="counts from 0"
    )
    add(merge_customers, reads, stored)
    add(snapshot, reads, writes).add_argument(
        "--register", help="catalog schema for the tables"
    )
    add(load_payments, writes).add_argument("files")

    command = add(changes, writes)
    command.add_argument(
        "source", choices=[name for name in SOURCES if len(identity(name)) == 1]
    )
    command.add_argument("days", nargs=2, type=date.fromisoformat, metavar="day")
    command.add_argument("--lake", required=True, help="root of a lake")

    command = add(stream, reads, writes)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    command.add_argument(
        "--every", help='such as "1 minute"; by default stop when caught up'
    )

    command = add(learn, reports, writes)
    command.add_argument("model", choices=get_module_queries(learning))
    command.add_argument(
        "--cutoff", type=date.fromisoformat, help="train on the days before it"
    )

    command = add(query, reports, delivers)
    command.add_argument("query", choices=discover_queries(), metavar="query")
    return parser
