"""Collections of named tables passed between pipeline layers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
Table = TypeVar("Table")


class LazyTables(Mapping[str, Table]):
    """Mapping that loads tables on first access, so a job loads only the ones it needs.

    Each table is loaded once and reused, even when multiple threads access it concurrently.
    """

    def __init__(self, names: Iterable[str], open_table: Callable[[str], Table]):
        self._locks = {name: Lock() for name in names}
        self._open_table = open_table
        self._opened: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
            return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
