"""Write valid rows to a table and quarantine rejected rows in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tillhouse.sources.storage import COMPRESSION


@dataclass(frozen=True)
class ValidatedRows:
    """All stored `rows`, partitioned by `area`. `notes` lists the rejection reason columns."""

    rows: DataFrame
    notes: Sequence[str]

    @property
    def kept(self) -> DataFrame:
        """The valid rows, without the rejection reason columns."""
        return self.rows.filter("area = 'kept'").drop("area", *self.notes)

    @property
    def quarantine(self) -> DataFrame:
        """The quarantined rows, with their rejection reason columns."""
        return self.rows.filter("area = 'quarantine'").drop("area")


def store_screened(
    df: DataFrame, is_rejected: Column, folder: str, reason_cols: Sequence[str]
) -> ValidatedRows:
    """Write rejected rows to `folder/area=quarantine` and the rest to `folder/area=kept`.

    `folder` must not exist yet. A single job commits both partitions, so each row is evaluated
    once and written to exactly one of them.
    """
    labeled_df = df.withColumn(
        "area", when(is_rejected, "quarantine").otherwise("kept")
    )
    labeled_df.write.partitionBy("area").parquet(folder, compression=COMPRESSION)
    return ValidatedRows(
        df.sparkSession.read.schema(labeled_df.schema).parquet(folder), reason_cols
    )
