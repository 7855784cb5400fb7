"""Warehouse storage: the three medallion layers and each run's audit data under one root folder.

    layers/bronze/<load>/<source>/   immutable; readers see only committed loads
    layers/gold/<release>/<table>/   immutable; readers see only published releases
    loads/                           the location of each Bronze table
    releases/                        the location and lineage of each Gold table
    runs/                            the status log for each layer in each run
    evidence/<kind>/...              audit data: check results, their failures and control totals

Nothing is overwritten or deleted, so a failed job cannot corrupt published data. Silver consists of
views and stores no data. The catalog has the schemas `<name>_bronze`, `<name>_silver` and
`<name>_gold`. Only one run may write to a warehouse at a time.
"""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.silver import build_select_exprs, view_name
from tillhouse.operators.contracts import enforce_contract
from tillhouse.schemas import GOLD, SOURCES, to_ddl
from tillhouse.session import run_in_parallel
from tillhouse.sources.catalog import create_namespace, register_table
from tillhouse.sources.export import drop_secrets, with_utc_timestamps
from tillhouse.sources.storage import (
    COMPRESSION,
    Journal,
    exists,
    get_folder_size,
    list_names,
    move,
    new_folder,
    validate_identifier,
    qualify_path,
    store,
)
from tillhouse.tables import LazyTables, Tables

LAYERS = ("bronze", "silver", "gold")

# Statuses of a layer whose build and checks ran to completion.
COMPLETED_STATUSES = ("passed", "failed")

_RUN_LOG_SCHEMA = (
    "run int, layer string, status string, logged_at timestamp, error string"
)


class ReleaseError(RuntimeError):
    """Raised when a required Gold release is missing or unusable."""


class Warehouse:
    """Stores and publishes layers. Build orchestration is handled by `plans.build`."""

    def __init__(self, spark: SparkSession, root: str, name: str = "shop"):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = validate_identifier(name)
        self._runs = Journal(spark, f"{self.root}/runs")
        self._loads = Journal(spark, f"{self.root}/loads")
        self._releases = Journal(spark, f"{self.root}/releases")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the session's shared folder."""
        root = new_folder(spark, "warehouse")
        return cls(spark, root, name=root.rpartition("/")[2])

    def relation(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a Gold table, or of a source in Bronze or Silver."""
        return f"{self.name}_{layer}.{view_name(table) if layer == 'silver' else table}"

    def published(self, layer: str) -> Tables:
        """Return a layer's published tables. Gold tables all come from the same release."""
        if layer == "gold":
            return self.gold_release()
        names = [name for name in SOURCES if self._is_registered(layer, name)]
        return LazyTables(
            names, lambda name: self.spark.table(self.relation(layer, name))
        )

    def load_bronze(self, sources: Tables) -> Tables:
        """Replace the Bronze data and schema of each given source, dropping secret columns.

        The load is atomic across tables. Tables that are not among the 16 sources are ignored.
        """
        folders = self.stage_bronze(sources)
        bronze_tables = {
            name: self.spark.read.schema(
                drop_secrets(name, sources[name]).schema
            ).parquet(f"{self.root}/{folder}")
            for name, folder in folders.items()
        }
        self._loads.add(self.latest_load(), self.bronze_folders() | folders)
        self._register_bronze(bronze_tables)
        return bronze_tables

    def stage_bronze(self, sources: Tables) -> dict[str, str]:
        """Write sources to new, unpublished folders and return their relative paths."""
        load_path = _new_version_path("bronze")
        folders = {name: f"{load_path}/{name}" for name in SOURCES if name in sources}

        def write_source(name: str) -> None:
            df = drop_secrets(name, sources[name])
            df.write.parquet(f"{self.root}/{folders[name]}", compression=COMPRESSION)

        run_in_parallel(self.spark, write_source, folders)
        return folders

    def align_bronze(self) -> None:
        """Point Bronze at the latest release's sources, if it records them as the next load."""
        record = self.release_record()
        if record.get("load") == self.latest_load() + 1:
            self._loads.add(self.latest_load(), record["sources"])
        if record.get("load") == self.latest_load():
            self._register_bronze(self._read_stored(record["sources"]))

    def latest_load(self) -> int:
        """Return the ID of the latest committed Bronze load, or 0 if there is none."""
        return len(self._loads)

    def bronze_folders(self) -> dict[str, str]:
        """Return the path of each current Bronze table, relative to the root."""
        return self._loads.last() or {}

    def read_bronze(self, folders: dict[str, str] | None = None) -> Tables:
        """Read Bronze tables (the current ones by default) as sources, bypassing the catalog."""
        bronze_tables = self._read_stored(folders or self.bronze_folders())
        return LazyTables(
            bronze_tables, lambda name: with_utc_timestamps(bronze_tables[name])
        )

    def publish_silver(self) -> Tables:
        """Create or replace the 16 views over the stored Bronze tables."""
        self._create_namespace("silver")

        def create_view(name: str) -> DataFrame:
            table = self.relation("bronze", name)
            view = self.relation("silver", name)
            columns = ", ".join(build_select_exprs(name, self.spark.table(table)))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}"
            )
            return self.spark.table(view)

        return run_in_parallel(self.spark, create_view, SOURCES)

    def new_release(self) -> "Release":
        """Start a release of Gold tables that will be published atomically."""
        return Release(self)

    def publish_gold(self, folders: dict[str, str], **metadata) -> int:
        """Atomically point the given tables at new folders and return the release ID.

        `metadata` is saved in the release record, e.g. the Bronze folders used as `sources`.
        """
        folders = self._gold_folders() | folders
        sizes = {
            name: get_folder_size(self.spark, f"{self.root}/{folders[name]}")
            for name in folders
        }
        return self._add_release({**folders, "bytes": sizes, **metadata})

    def roll_back(self, release_id: int) -> None:
        """Roll Gold back to an earlier release without writing or deleting table data.

        Bronze, Silver and audit data are unaffected. Raises `ReleaseError` unless all five tables
        still exist at their published size. Does nothing if the release is already current.
        """
        if not 1 <= release_id <= self.latest_release():
            raise ReleaseError(f"release {release_id} was never published")
        record = self.release_record(release_id)
        for name in GOLD:
            folder = f"{self.root}/{record.get(name)}"
            table_exists = name in record and exists(self.spark, folder)
            if (
                not table_exists
                or get_folder_size(self.spark, folder) != record["bytes"][name]
            ):
                raise ReleaseError(
                    f"release {release_id} is incomplete: {name} is not whole"
                )
        restored_id = record.get("restores", release_id)
        if restored_id != self.current_release():
            self._add_release({**record, "restores": restored_id, "load": None})
            self.log(self.next_run(), "gold", "rolled_back")
        self._register_gold()

    def latest_release(self) -> int:
        """Return the latest release ID, or 0 if there is none. A rollback counts as a release."""
        return len(self._releases)

    def current_release(self) -> int:
        """Return the ID of the release that built the currently published data."""
        return self.release_record().get("restores", self.latest_release())

    def release_record(self, release_id: int | None = None) -> dict:
        """Return a release's folders and metadata (default: latest; empty if there is none)."""
        release_id = self.latest_release() if release_id is None else release_id
        return self._releases[release_id - 1] if release_id else {}

    def gold_release(self, release_id: int | None = None) -> Tables:
        """Return the Gold tables of a release, by default the latest."""
        folders = self._gold_folders(release_id)

        def read_table(name: str) -> DataFrame:
            return self.spark.read.schema(to_ddl(GOLD[name])).parquet(
                f"{self.root}/{folders[name]}"
            )

        return LazyTables(folders, read_table)

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List table folders not referenced by Bronze or recent releases, for a retention job."""
        referenced = set(self.bronze_folders().values())
        for release_id in range(self.latest_release(), 0, -1)[: max(keep_releases, 1)]:
            referenced |= set(self._gold_folders(release_id).values())
            referenced |= set(
                self.release_record(release_id).get("sources", {}).values()
            )

        def list_subfolders(folder: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in list_names(self.spark, f"{self.root}/{folder}")
            ]

        versions = [*list_subfolders("layers/bronze"), *list_subfolders("layers/gold")]
        table_folders = [
            folder for version in versions for folder in list_subfolders(version)
        ]
        return [
            f"{self.root}/{folder}"
            for folder in table_folders
            if folder not in referenced
        ]

    def attach(self) -> None:
        """Register published tables and views in the session catalog, which may be empty or stale."""
        self._register_bronze(self._read_stored(self.bronze_folders()))
        has_silver = any(
            entry["layer"] == "silver" and entry["status"] in COMPLETED_STATUSES
            for entry in reversed(self._runs)
        )
        if has_silver and len(self.published("silver")) < len(SOURCES):
            self.publish_silver()
        self._register_gold()

    def next_run(self) -> int:
        """Return the next run ID."""
        entry = self._runs.last()
        return entry["run"] + 1 if entry else 1

    def log(
        self, run_id: int, layer: str, status: str, error: str | None = None
    ) -> None:
        """Append an entry to the run log."""
        now = datetime.now(UTC).isoformat()
        entry = {
            "run": run_id,
            "layer": layer,
            "status": status,
            "logged_at": now,
            "error": error,
        }
        self._runs.add(len(self._runs), entry)

    def run_log(self) -> DataFrame:
        """Read the full run log."""
        return self.spark.read.schema(_RUN_LOG_SCHEMA).json(self._runs.folder)

    def layer_statuses(self) -> dict[str, str]:
        """Return the latest status of Bronze and of each layer attempted since then."""
        statuses: dict[str, str] = {}
        for entry in reversed(self._runs):
            statuses.setdefault(entry["layer"], entry["status"])
            if entry["layer"] == "bronze":
                break
        return statuses

    def keep_evidence(
        self, kind: str, df: DataFrame, **partition_values: int | str
    ) -> DataFrame:
        """Write a run's audit data to the partition given by `partition_values` and read it back.

        Audit data is never overwritten: if the partition exists, `df` is not evaluated.
        """
        partition = "/".join(
            f"{name}={value}" for name, value in partition_values.items()
        )
        folder = f"{self.root}/evidence/{validate_identifier(kind)}/{partition}"
        if not exists(self.spark, folder):
            staging_path = f"{self.root}/evidence/_drafts/{uuid4().hex}"
            df.write.parquet(staging_path)
            move(self.spark, staging_path, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def evidence(self, kind: str) -> DataFrame:
        """Read all audit data of the given kind, including its partition columns."""
        return self.spark.read.parquet(
            f"{self.root}/evidence/{validate_identifier(kind)}"
        )

    def runs_with_evidence(self, kind: str) -> list[int]:
        """Return the sorted IDs of runs that wrote audit data of the given kind, even if empty."""
        names = list_names(
            self.spark, f"{self.root}/evidence/{validate_identifier(kind)}"
        )
        return sorted(int(name.removeprefix("run=")) for name in names)

    def _read_stored(self, folders: dict[str, str]) -> Tables:
        paths = {name: f"{self.root}/{folder}" for name, folder in folders.items()}
        return LazyTables(paths, lambda name: self.spark.read.parquet(paths[name]))

    def _gold_folders(self, release_id: int | None = None) -> dict[str, str]:
        record = self.release_record(release_id)
        return {name: record[name] for name in GOLD if name in record}

    def _add_release(self, record: dict) -> int:
        previous_id = self.latest_release()
        self._releases.add(previous_id, record)
        self._register_gold()
        return previous_id + 1

    def _is_registered(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.relation(layer, name))

    def _create_namespace(self, layer: str) -> None:
        create_namespace(
            self.spark, f"{self.name}_{layer}", f"{self.root}/layers/{layer}"
        )

    def _register_bronze(self, bronze_tables: Tables) -> None:
        self._create_namespace("bronze")
        folders = self.bronze_folders()

        def register(name: str) -> None:
            table = self.relation("bronze", name)
            folder = f"{self.root}/{folders[name]}"
            register_table(self.spark, table, dict(bronze_tables[name].dtypes), folder)

        run_in_parallel(self.spark, register, bronze_tables)

    def _register_gold(self) -> None:
        self._create_namespace("gold")
        for name, folder in self._gold_folders().items():
            table = self.relation("gold", name)
            register_table(self.spark, table, GOLD[name], f"{self.root}/{folder}")


class Release:
    """Staged Gold tables that can be validated before `publish` makes them visible to readers."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = _new_version_path("gold")
        self._staged: dict[str, str] = {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, failing if it violates its data contract."""
        validated_df = enforce_contract(name, df, GOLD[name])
        folder = f"{self._folder}/{name}"
        staged_df = store(validated_df, f"{self._warehouse.root}/{folder}")
        self._staged[name] = folder
        return staged_df

    def publish(self, **metadata) -> int:
        """Replace published tables with their staged versions, leaving the others unchanged."""
        return self._warehouse.publish_gold(self._staged, **metadata)


def _new_version_path(layer: str) -> str:
    return f"layers/{layer}/{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid4().hex[:8]}"
