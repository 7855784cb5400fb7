"""Backfill a streaming job from full tables, using the same ingestion path as live data.

The tables are moved to the landing zone in a few chunks. The job catches up and stops after each,
which leaves its tables and checkpoint as if it had been running continuously.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand, spark_partition_id

from tillhouse.operators.profiles import count_total_rows
from tillhouse.schemas import SOURCES, record_key
from tillhouse.session import run_in_parallel
from tillhouse.sources.storage import exists, move
from tillhouse.streaming.jobs import StreamJob
from tillhouse.tables import Tables

ROWS_PER_PARTITION = 50_000_000


def replay(
    job: StreamJob,
    tables: Tables,
    landing_path: str,
    num_chunks: int = 3,
    order_by: str | None = None,
) -> DataFrame:
    """Replay all rows of the job's sources through `landing_path` and return the job's output.

    Rows are assigned to chunks at random, or range-partitioned on `order_by` if it is given.
    """
    spark = job.spark
    replay_id = f"replay_{uuid4().hex}"
    staging_path = f"{landing_path}/_{replay_id}"
    # Stateful queries do not adapt their partition count, and each partition commits every batch.
    total_rows = count_total_rows({source: tables[source] for source in job.sources})
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // ROWS_PER_PARTITION
    )

    def stage_source(source: str) -> None:
        df = tables[source].select(*SOURCES[source])
        chunk_expr = rand(seed=0) * num_chunks
        if order_by:
            # The record key spreads rows with the same `order_by` value across several files.
            df = df.repartitionByRange(
                num_chunks * num_partitions, order_by, record_key(source)
            )
            chunk_expr = spark_partition_id() / num_partitions
        writer = df.withColumn("delivery", floor(chunk_expr)).write
        writer.partitionBy("delivery").parquet(f"{staging_path}/{source}")

    run_in_parallel(spark, stage_source, job.sources)
    for chunk_id in range(num_chunks):
        for source in job.sources:
            chunk_path = f"{staging_path}/{source}/delivery={chunk_id}"
            if exists(spark, chunk_path):
                move(
                    spark, chunk_path, f"{landing_path}/{source}/{replay_id}_{chunk_id}"
                )
        job.run(landing_path, partitions=num_partitions)
    return job.read()
