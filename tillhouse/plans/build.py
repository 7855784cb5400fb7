"""The daily pipeline: load Bronze, publish Silver and build Gold, validating each layer in turn.

Each layer is logged as started, then as passed or failed based on its data quality checks, or as
stopped if an exception is raised. Layers downstream of a failed or stopped layer are skipped.
Nothing is retried or repaired.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.gold import write_gold
from tillhouse.models.silver import build_silver_tables
from tillhouse.operators.profiles import count_total_rows
from tillhouse.quality.report import (
    CheckResult,
    check_layer,
    find_layer_failures,
    build_report_df,
    summarize_failures,
)
from tillhouse.schemas import SOURCES
from tillhouse.session import create_small_df
from tillhouse.sources.warehouse import COMPLETED_STATUSES, LAYERS, Warehouse
from tillhouse.tables import Tables


class RestartError(RuntimeError):
    """Raised when a run cannot start because an upstream layer is incomplete or has failed."""


@dataclass(frozen=True)
class LayerResult:
    """The outcome of building one layer. `tables` holds the built tables, published or not."""

    status: str
    tables: Tables = field(default_factory=dict)
    checks: Sequence[CheckResult] = ()

    @property
    def failed_checks(self) -> list[CheckResult]:
        return [check for check in self.checks if not check.passed]


@dataclass(frozen=True)
class Run:
    """A single pipeline run, with the result of each requested layer."""

    number: int
    layers: dict[str, LayerResult]

    @property
    def failed_layer(self) -> str | None:
        """The first layer with a failed check."""
        return next(
            (name for name, layer in self.layers.items() if layer.failed_checks), None
        )

    @property
    def status(self) -> str:
        return "failed" if self.failed_layer else "passed"

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per layer with its status and its table, row and check counts."""
        rows = [
            (
                name,
                layer.status,
                len(layer.tables),
                count_total_rows(layer.tables),
                len(layer.checks),
                len(layer.failed_checks),
                sum(check.failures for check in layer.checks),
            )
            for name, layer in self.layers.items()
        ]
        return create_small_df(
            spark,
            rows,
            "layer string, status string, relations bigint, row_count bigint, "
            "checks_run bigint, checks_failed bigint, failures bigint",
        )


def run_build(
    warehouse: Warehouse,
    sources: Tables | None = None,
    layers: Sequence[str] = LAYERS,
    gated: bool = True,
    silver: Tables | None = None,
    keep_failures: bool = False,
) -> Run:
    """Build consecutive `layers` and persist the result of every check.

    In a `gated` run, a failed check skips downstream layers and leaves the published Gold
    unchanged; otherwise the failure is only recorded. `sources` is required only for Bronze. A run
    that starts at a later layer reads the stored upstream layers, which must be complete and, if
    gated, must have passed. A Gold-only run can also use the supplied `silver` tables. Exceptions
    are logged and re-raised. `keep_failures` also persists the identifier of every failure, for
    use by `quality.trend`.
    """
    _validate_inputs(warehouse, tuple(layers), gated, sources, silver)
    run = Run(warehouse.next_run(), {})
    try:
        for layer in layers:
            if gated and run.failed_layer:
                break
            run.layers[layer] = LayerResult("started")
            warehouse.log(run.number, layer, "started")
            run_checks = partial(
                _run_layer_checks, warehouse, run.number, layer, keep_failures
            )
            run.layers[layer] = _build_layer(
                warehouse, run_checks, layer, gated, sources, silver
            )
            warehouse.log(run.number, layer, run.layers[layer].status)
    except BaseException as error:
        # Log only the exception type: messages can contain row data or connection strings.
        warehouse.log(run.number, layer, "stopped", type(error).__name__)
        raise
    finally:
        for skipped_layer in layers[len(run.layers) :]:
            run.layers[skipped_layer] = LayerResult("skipped")
            warehouse.log(run.number, skipped_layer, "skipped")
    return run


def rebuild_gold(warehouse: Warehouse, silver: Tables | None = None) -> int:
    """Rebuild and publish the star schema without running data quality checks.

    Builds from Bronze unless `silver` tables are supplied, for example from a daily lake snapshot.
    Schema contracts are still enforced. Returns the new release number.
    """
    release = warehouse.new_release()
    write_gold(
        warehouse.spark,
        silver or build_silver_tables(warehouse.read_bronze()),
        release.stage,
    )
    return release.publish(**_build_lineage(warehouse, silver))


def _build_lineage(warehouse: Warehouse, silver_override: Tables | None) -> dict:
    """Return the Bronze lineage needed to refresh a release; empty if Silver was supplied."""
    return {} if silver_override else {"sources": warehouse.bronze_folders()}


def _build_layer(
    warehouse: Warehouse,
    run_checks: Callable[..., LayerResult],
    layer: str,
    gated: bool,
    sources: Tables | None,
    silver: Tables | None,
) -> LayerResult:
    if layer == "bronze":
        return run_checks(warehouse.load_bronze(sources))
    if layer == "silver":
        return run_checks(warehouse.publish_silver())

    lineage = _build_lineage(warehouse, silver)
    silver = silver or warehouse.published("silver")
    release = warehouse.new_release()
    gold = write_gold(warehouse.spark, silver, release.stage)
    result = run_checks(gold, silver)
    if result.status == "passed" or not gated:
        release.publish(**lineage)
    return result


def _run_layer_checks(
    warehouse: Warehouse,
    run: int,
    layer: str,
    keep_failures: bool,
    tables: Tables,
    *upstream: Tables,
) -> LayerResult:
    available_tables = ChainMap(tables, *upstream)
    if keep_failures:
        failures = find_layer_failures(warehouse.spark, layer, available_tables)
        checks = summarize_failures(
            layer, warehouse.keep_evidence("failures", failures, run=run, layer=layer)
        )
    else:
        checks = check_layer(warehouse.spark, layer, available_tables)
    report = build_report_df(warehouse.spark, checks).drop("layer")
    warehouse.keep_evidence("checks", report, run=run, layer=layer)
    status = "passed" if all(check.passed for check in checks) else "failed"
    return LayerResult(status, tables, checks)


def _validate_inputs(
    warehouse: Warehouse,
    layers: tuple[str, ...],
    gated: bool,
    sources: Tables | None,
    silver: Tables | None,
) -> None:
    """Validate the arguments and upstream layer statuses before the run writes anything."""
    start_index = LAYERS.index(layers[0]) if layers and layers[0] in LAYERS else 0
    if not layers or layers != LAYERS[start_index : start_index + len(layers)]:
        raise ValueError(f"layers must be consecutive ones of {', '.join(LAYERS)}")
    if silver is not None:
        if layers != ("gold",):
            raise ValueError(
                "Silver tables can be given only to a run that builds Gold alone"
            )
    elif start_index == 0:
        if missing := [name for name in SOURCES if name not in (sources or {})]:
            raise ValueError(f"Bronze needs all sources; missing: {', '.join(missing)}")
    else:
        statuses = warehouse.layer_statuses()
        for layer in LAYERS[:start_index]:
            status = statuses.get(layer, "not built")
            if status not in (("passed",) if gated else COMPLETED_STATUSES):
                raise RestartError(
                    f"cannot start from {layers[0]}: {layer} is {status}"
                )
        warehouse.attach()
