"""Utilities for folders and small metadata files on cluster-wide shared storage."""

import json
import re
import tempfile
from bisect import bisect_left
from contextlib import closing
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# The marker file for a completed write, and the writer option that suppresses it while staging.
SUCCESS_MARKER = "_SUCCESS"
STAGING_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Codec for full source snapshots; Spark's default produces much larger files.
COMPRESSION = "zstd"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def validate_identifier(name: str) -> str:
    """Return `name` if it is a safe folder name and SQL identifier, else raise `ValueError`."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} must consist of letters, digits and underscores")
    return name


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path inside the shared folder that the session names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_fallback_folder()
    return f"{root.rstrip('/')}/{validate_identifier(label)}_{uuid4().hex}"


@cache
def _local_fallback_folder() -> str:
    """Return the temporary folder used in local mode when no shared folder is configured."""
    return f"file:{tempfile.mkdtemp(prefix='tillhouse-')}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_intermediate_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = new_folder(spark, "intermediate")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate result once and truncate its lineage.

    The result is written to Parquet on shared storage, so it survives executor loss, supports
    column pruning and gives the optimizer accurate size statistics. It is deleted when the
    application exits.
    """
    return store(df, f"{create_intermediate_folder(df.sparkSession)}/rows")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that every reader resolves it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they are missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def promote_staging_folder(
    spark: SparkSession, draft: str, folder: str, replaced: str
) -> None:
    """Replace `folder` with the completed staging folder `draft`, backing it up to `replaced`."""
    # Object stores move folders file by file, so remove the marker first and write it last.
    if is_write_complete(spark, folder):
        move(spark, f"{folder}/{SUCCESS_MARKER}", f"{replaced}{SUCCESS_MARKER}")
    if exists(spark, folder):
        move(spark, folder, replaced)
    move(spark, draft, folder)
    write_file(spark, f"{folder}/{SUCCESS_MARKER}", b"")


class Journal:
    """An append-only commit log of immutable JSON records, written atomically and indexed from 0.

    Jobs write their data before committing a record, so readers that follow the journal never see
    files from an interrupted attempt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __len__(self) -> int:
        """Count records by binary search, since listing a year of records would be slow."""

        def is_missing(index: int) -> bool:
            return not exists(self.spark, self._path(index))

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_missing)

    def __getitem__(self, index: int) -> dict:
        return json.loads(read_file(self.spark, self._path(index)))

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        length = len(self)
        return self[length - 1] if length else None

    def add(self, index: int, record: dict) -> None:
        """Append the next record. Raises `FileExistsError` if another writer committed `index`."""
        staging_path = f"{self.folder}/_draft_{uuid4().hex}"
        write_file(self.spark, staging_path, json.dumps(record).encode())
        move(self.spark, staging_path, self._path(index))

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index:012d}.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path`, which support any scheme Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
