"""Base class and helpers for streaming jobs: landing zone input, startup and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.schemas import SOURCES, to_ddl
from tillhouse.session import SHUFFLE_PARTITIONS_CONF, settings, get_shuffle_partitions
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.storage import list_names, make_folder

# Caps the micro-batch size, including when a job processes a backlog after long downtime.
MAX_BATCH_BYTES = 32 * 2**30

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    source: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `<landing_path>/<source>/` using the declared schema."""
    folder = f"{landing_path}/{source}"
    make_folder(spark, folder)
    return (
        spark.readStream.schema(to_ddl(SOURCES[source]))
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
        # By default, Spark ignores files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def upsert_changes(
    aggregates: DataFrame,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Upsert the updated groups of a streaming aggregation into a table on each micro-batch.

    Evaluating the batch updates the state store, so `transform` must consume it exactly once.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # After a crash, the table can be one batch ahead of the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, transform(batch_df))

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def foreach_cached_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Apply `foreachBatch` with each batch cached, so repeated actions scan its files only once."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.foreachBatch(process_cached_batch)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `target`."""

    sources: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from one input stream per entry in `sources`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as "1 minute" or until caught up.

        The first run fixes the number of state `partitions`, which defaults to the session's
        shuffle partition count. State never expires, so it is kept off-heap in RocksDB unless the
        session configures a state store provider.
        """
        if (names := list_names(self.spark, self.target)) and "checkpoint" not in names:
            # Batch IDs would restart at 0, and the tables would skip those batches as replays.
            raise FileNotFoundError(
                f"{self.target} is not empty, but has no checkpoint"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.target}/checkpoint"
        )
        query_conf = {
            _STATE_STORE_PROVIDER_CONF: self.spark.conf.get(
                _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
            ),
            SHUFFLE_PARTITIONS_CONF: str(
                partitions or get_shuffle_partitions(self.spark)
            ),
        }
        # A query copies the session configuration when it starts.
        with settings(self.spark, query_conf):
            return writer.trigger(**trigger).start()

    def run(
        self, landing_path: str, every: str | None = None, partitions: int | None = None
    ) -> None:
        """Start the job on the files under `landing_path` and block until it terminates."""
        streams = [
            read_landing_stream(self.spark, landing_path, source)
            for source in self.sources
        ]
        query = self.start(*streams, every=every, partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
