"""Parquet tables with exactly-once batch writes. Batch IDs are sequential and start at 0.

Each batch is written to its own folder and then committed to a journal. Readers see only committed
folders, so an interrupted write is safe to retry, and replaying a committed batch is a no-op.
Smaller folders are periodically compacted so that readers never open more than `max_folders`.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.operators.contracts import enforce_contract
from tillhouse.schemas import Columns, to_ddl
from tillhouse.session import create_small_df
from tillhouse.sources.storage import Journal, get_folder_size, list_names

Filter = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table. Files are sorted by `keys` to enable data skipping on key lookups."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        self.max_folders = max_folders
        self._journal = Journal(spark, f"{path}/_journal")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Raise `ValueError` if an earlier one is missing."""
        next_batch_id = len(self._journal)
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.path} needs batch {next_batch_id} before batch {batch_id}"
            )
        return batch_id < next_batch_id

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch, skipping it if it is already committed."""
        if self.has(batch_id):
            return
        df = enforce_contract(self.path, df, self.columns).withColumn(
            "batch", lit(batch_id)
        )
        folders = self._folders()
        if len(folders) >= self.max_folders:
            start = self._first_outgrown(folders)
            compacted_df = self._rows(folders[start:], lambda df: df)
            folders[start:] = [
                self._store(compacted_df.repartitionByRange(*self._sort_order()))
            ]
        self._journal.add(batch_id, {"folders": [*folders, self._store(df)]})

    def read(self, only: Filter = lambda df: df) -> DataFrame:
        """Read the current rows, pushing the optional key filter `only` down to the file scan."""
        return self._rows(self._folders(), only).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(self._journal[batch_id]["folders"][-1:]).drop("batch")

    def unused_folders(self) -> list[str]:
        """List folders not in the latest commit, for a retention job to delete between runs."""
        active_folders = {"_journal", *self._folders()}
        names = list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in active_folders]

    def _rows(self, folders: list[str], only: Filter) -> DataFrame:
        return only(self._scan(folders))

    def _folders(self) -> list[str]:
        return (self._journal.last() or {"folders": []})["folders"]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{to_ddl(self.columns)}, batch int"
        if not folders:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _store(self, df: DataFrame) -> str:
        folder = f"rows_{uuid4().hex}"
        df.sortWithinPartitions(*self.keys).write.parquet(f"{self.path}/{folder}")
        return folder

    def _sort_order(self) -> list[str]:
        """Return the keys, then the other columns so that a hot key can span several files."""
        return [
            *self.keys,
            *(name for name in self.columns if name not in self.keys),
            "batch",
        ]

    def _first_outgrown(self, folders: list[str]) -> int:
        """Return the index at which to start compaction.

        Picks the oldest folder no larger than all newer ones combined, or else the second to last.
        """
        sizes = [get_folder_size(self.spark, f"{self.path}/{name}") for name in folders]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(folders) - 2)


class UpsertTable(AppendTable):
    """A table where each batch replaces all earlier rows with the same `keys` (null-safe).

    Uses merge-on-read: a batch writes only changed rows, and readers select each key's latest rows.
    """

    def _rows(self, folders: list[str], only: Filter) -> DataFrame:
        df = super()._rows(folders, only)
        if len(folders) <= 1:
            return df
        # Skip the oldest folder: it is the largest and cannot supersede any rows.
        latest_df = super()._rows(folders[1:], only).groupBy(*self.keys).max("batch")
        latest_df = latest_df.toDF(
            *(f"_latest_{name}" for name in (*self.keys, "batch"))
        )
        key_condition = " AND ".join(f"{key} <=> _latest_{key}" for key in self.keys)
        return df.join(
            latest_df, expr(f"{key_condition} AND batch < _latest_batch"), "anti"
        )
