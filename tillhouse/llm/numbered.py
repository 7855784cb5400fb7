"""A checkpointed corpus with unique row IDs, for filtering rows without shuffling any text."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillhouse.llm.frames import checkpoint, unique_column_name
from tillhouse.tables import union_all

# Target number of 64-bit words per bitmap slice. A slice always has fewer than twice this many.
WORDS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class Numbered:
    """Checkpointed `rows` with a row ID column, named by `number`, unique even for duplicates."""

    rows: DataFrame
    number: str

    @classmethod
    def store(cls, df: DataFrame) -> "Numbered":
        """Add row IDs and checkpoint. IDs increase across files and are consecutive within each."""
        id_col = unique_column_name(df, "row")
        return cls(
            checkpoint(df.withColumn(id_col, monotonically_increasing_id())), id_col
        )

    def only(self, numbers: DataFrame, *columns: str) -> DataFrame:
        """Return the row ID and `columns` of rows whose ID is in the single-column `numbers`."""
        return self._pick(self.rows.select(self.number, *columns), numbers, listed=True)

    def without(self, numbers: DataFrame) -> DataFrame:
        """Return the rows whose ID is not in `numbers`, with their original columns."""
        return self._pick(self.rows, numbers, listed=False).drop(self.number)

    def _pick(self, df: DataFrame, numbers: DataFrame, listed: bool) -> DataFrame:
        """Filter by a bitmap of the row IDs in `numbers`, broadcast one bounded slice at a time.

        Each slice covers a range of IDs, so its scan skips all files outside that range.
        """
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        listed_id = col(numbers.columns[0])
        row_id = col(self.number)
        bitmap = checkpoint(
            numbers.groupBy(_word(listed_id).alias(word_col)).agg(
                bit_or(_bit_mask(listed_id)).alias(bits_col)
            )
        )
        num_slices = ceil(bitmap.count() / WORDS_PER_SLICE)
        quantiles = [i / num_slices for i in range(1, num_slices)]
        bounds = (
            bitmap.approxQuantile(word_col, quantiles, 0.25 / num_slices)
            if quantiles
            else []
        )

        is_listed = coalesce(bits_col, lit(0)).bitwiseAND(_bit_mask(row_id)) != 0
        *leading_slices, last_slice = (
            df.filter((row_id >= 64 * low) & (row_id < 64 * high))
            .join(
                broadcast(bitmap.filter(col(word_col).between(low, high - 1))),
                _word(row_id) == col(word_col),
                "left",
            )
            .filter(is_listed == listed)
            .drop(word_col, bits_col)
            for low, high in pairwise([0, *map(int, bounds), 1 << 56])
        )
        return union_all([*map(checkpoint, leading_slices), last_slice])


def _word(row_id: Column) -> Column:
    return shiftright(row_id, 6)


def _bit_mask(row_id: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), (row_id % 64).cast("int"))
