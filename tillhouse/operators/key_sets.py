"""Test a large table's rows for membership in a key set, avoiding a shuffle where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import BROADCAST_KEYS
from tillhouse.sources.storage import materialize

# An integer's 64-bit word index and bit mask in the bitmap. Null maps to a word no integer uses.
_WORD_INDEX_SQL = f"coalesce(shiftright(CAST({{}} AS bigint), 6), {2**57}L)"
_BIT_MASK_SQL = "shiftleft(1L, CAST(coalesce(CAST({} AS bigint) & 63, 0) AS int))"


class KeySet:
    """A deduplicated, materialized set of `keys`. Null is treated as a regular key.

    Single-column integer keys are packed into a bitmap, with up to 64 adjacent values per row.
    Small sets are broadcast and larger ones use a shuffle join. For large composite-key sets, rows
    are prefiltered on the first column where possible, so that only candidate matches are shuffled.
    `in_place` is true if no rows other than those candidates need a shuffle.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        first_col = self.columns[0]
        starts_with_integer = isinstance(keys.schema[first_col].dataType, IntegralType)
        self._is_packed = starts_with_integer and len(self.columns) == 1
        if self._is_packed:
            words = keys.groupBy(expr(_WORD_INDEX_SQL.format(first_col)).alias("_word"))
            self._stored = materialize(
                words.agg(expr(f"bit_or({_BIT_MASK_SQL.format(first_col)}) AS _bits"))
            )
        else:
            self._stored = materialize(keys.distinct())
        self._size = self._stored.count()
        self._is_small = self._size <= BROADCAST_KEYS
        self._firsts = None
        if starts_with_integer and not self._is_packed and not self._is_small:
            prefix_keys = KeySet(self._stored.select(first_col))
            self._firsts = prefix_keys if prefix_keys.in_place else None
        self.in_place = self._is_small or self._firsts is not None

    def flag(self, df: DataFrame, flag_col: str, on: Sequence[str] = ()) -> DataFrame:
        """Add a non-null boolean `flag_col` indicating whether each row's key is in the set.

        `on` names the key columns of `df` and defaults to the set's own columns.
        """
        on = list(on or self.columns)
        if not self._size:
            return df.withColumn(flag_col, lit(False))
        if self._firsts is None:
            return self._join(df, flag_col, on)
        prefix_flagged = self._firsts.flag(df, flag_col, on[:1])
        candidates = self._join(
            prefix_flagged.filter(flag_col).drop(flag_col), flag_col, on
        )
        return prefix_flagged.filter(f"NOT {flag_col}").unionByName(candidates)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (a null-safe anti join)."""
        return self.flag(df, "_is_member").filter("NOT _is_member").drop("_is_member")

    def _join(self, df: DataFrame, flag_col: str, on: list[str]) -> DataFrame:
        lookup_df = broadcast(self._stored) if self._is_small else self._stored
        if not self._is_packed:
            members = lookup_df.toDF(*on).withColumn(flag_col, lit(True))
            joined = lookup(df, members, on, "left", nulls_match=True)
            return joined.withColumn(flag_col, isnotnull(flag_col))
        word_index = expr(_WORD_INDEX_SQL.format(*on))
        joined = lookup(df.withColumn("_word", word_index), lookup_df, "_word", "left")
        is_member = expr(f"(coalesce(_bits, 0L) & {_BIT_MASK_SQL.format(*on)}) != 0")
        return joined.withColumn(flag_col, is_member).drop("_word", "_bits")
