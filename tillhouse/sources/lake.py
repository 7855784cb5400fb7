"""A data lake of full daily Parquet snapshots of each source, at `bronze/<source>/dt=<day>/`.

Each partition is staged under `drafts/` and promoted once complete, so a failed write leaves the
existing partition intact. The previous version is archived under `replaced/`. A `_SUCCESS` marker,
written last, marks a partition as complete; reading a partition without one raises an error.
"""

from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.contracts import require_columns
from tillhouse.schemas import LAKE, SOURCES, to_ddl
from tillhouse.session import run_in_parallel, create_small_df
from tillhouse.sources.catalog import create_namespace, register_table
from tillhouse.sources.export import with_utc_timestamps
from tillhouse.sources.storage import (
    STAGING_OPTIONS,
    is_write_complete,
    list_names,
    validate_identifier,
    qualify_path,
    promote_staging_folder,
)
from tillhouse.tables import LazyTables, Tables


class UnfinishedDayError(FileNotFoundError):
    """Raised when a requested snapshot is missing or only partially written."""


def conform_to_lake(source: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to the lake schema, dropping sensitive and generated columns."""
    require_columns(source, df, list(LAKE[source]))
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in LAKE[source].items()
    )
    return with_utc_timestamps(df).selectExpr(*casts)


def restore_decimal_types(source: str, df: DataFrame) -> DataFrame:
    """Cast a lake table back to its source types, rounding doubles to the nearest decimal."""
    return df.select(*(df[name].cast(SOURCES[source][name]) for name in LAKE[source]))


class Lake:
    """Writes and reads daily snapshots. Reads list and open only the requested partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def write(self, source: str, df: DataFrame, day: date) -> None:
        """Overwrite a single daily partition of a source. Empty input writes an empty partition."""
        self.write_snapshot({source: df}, day)

    def write_snapshot(self, sources: Tables, day: date) -> None:
        """Overwrite each source's `day` partition. None is promoted if any staging write fails."""
        attempt_id = uuid4().hex

        def stage_partition(source: str) -> str:
            folder = f"{self._folder(source, day, 'drafts')}_{attempt_id}"
            conform_to_lake(source, sources[source]).write.options(
                **STAGING_OPTIONS
            ).parquet(folder)
            return folder

        def promote_partition(source: str) -> None:
            archive = f"{self._folder(source, day, 'replaced')}/{attempt_id}"
            promote_staging_folder(
                self.spark, staged[source], self._folder(source, day), archive
            )

        staged = run_in_parallel(self.spark, stage_partition, sources)
        run_in_parallel(self.spark, promote_partition, sources)

    def days(self, source: str) -> list[date]:
        """List a source's partition dates in ascending order, including interrupted overwrites."""
        folders = (self._table_folder(source, area) for area in ("bronze", "replaced"))
        names = {name for folder in folders for name in list_names(self.spark, folder)}
        return sorted(
            date.fromisoformat(name[3:]) for name in names if name.startswith("dt=")
        )

    def latest_day(self, sources: Iterable[str] = LAKE) -> date:
        """Return the latest date for which every source has a complete partition."""
        sources = list(sources)
        common_days = set.intersection(*(set(self.days(source)) for source in sources))
        for day in sorted(common_days, reverse=True):
            if all(self._is_finished(source, day) for source in sources):
                return day
        raise FileNotFoundError(
            f"{self.root} has no day with all of {', '.join(sources)}"
        )

    def read(self, source: str, day: date) -> DataFrame:
        """Read a source's daily partition without `dt`. Raise if a declared column is missing."""
        folder = self._finished_folder(source, day)
        # An explicit read schema alone would silently fill missing columns with nulls.
        require_columns(source, self.spark.read.parquet(folder), list(LAKE[source]))
        return self.spark.read.schema(to_ddl(LAKE[source])).parquet(folder)

    def read_snapshot(
        self, day: date | None = None, sources: Iterable[str] = LAKE
    ) -> Tables:
        """Read the sources for one date (the latest by default) as consistent input for Silver."""
        sources = list(sources)
        snapshot_day = day or self.latest_day(sources)
        return LazyTables(sources, lambda source: self.read(source, snapshot_day))

    def read_range(self, source: str, start: date, end: date) -> DataFrame:
        """Read snapshots from `start` to `end` inclusive, with the date as string column `dt`."""
        schema = to_ddl({**LAKE[source], "dt": "string"})
        days = [day for day in self.days(source) if start <= day <= end]
        folders = [self._finished_folder(source, day) for day in days]
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._table_folder(source)
        )
        return reader.parquet(*folders)

    def register(self, namespace: str, sources: Iterable[str] = LAKE) -> Tables:
        """Register each source as an external table with all of its `dt` partitions."""
        create_namespace(
            self.spark, validate_identifier(namespace), f"{self.root}/bronze"
        )

        def register_source(source: str) -> DataFrame:
            for day in self.days(source):
                self._finished_folder(source, day)
            table = f"{namespace}.{source}"
            columns = {**LAKE[source], "dt": "string"}
            register_table(self.spark, table, columns, self._table_folder(source), "dt")
            return self.spark.table(table)

        return run_in_parallel(self.spark, register_source, sources)

    def _table_folder(self, source: str, area: str = "bronze") -> str:
        return f"{self.root}/{area}/{validate_identifier(source)}"

    def _folder(self, source: str, day: date, area: str = "bronze") -> str:
        return f"{self._table_folder(source, area)}/dt={day:%Y-%m-%d}"

    def _is_finished(self, source: str, day: date) -> bool:
        return is_write_complete(self.spark, self._folder(source, day))

    def _finished_folder(self, source: str, day: date) -> str:
        if not self._is_finished(source, day):
            raise UnfinishedDayError(
                f"{self._folder(source, day)} is missing or unfinished"
            )
        return self._folder(source, day)
