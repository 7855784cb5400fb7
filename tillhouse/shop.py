"""Storage-independent access to a shop's source, Silver and Gold layers."""

from collections import ChainMap
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.gold import GOLD_INPUTS, build_gold_tables
from tillhouse.models.silver import build_silver_tables
from tillhouse.models.summaries import (
    SUMMARY_INPUTS,
    build_summaries_from_gold,
    build_summaries_from_silver,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.export import read_export
from tillhouse.sources.lake import Lake, restore_decimal_types
from tillhouse.sources.warehouse import ReleaseError, Warehouse
from tillhouse.tables import LazyTables, Tables


class Shop:
    """The operational `sources` and the `silver`, `gold` and `summaries` derived from them.

    Unless `stored_gold` is given, nothing is persisted or validated: a query on `gold` scans only
    the source columns it needs. `sources` and `silver` are keyed by source name.
    """

    def __init__(self, sources: Tables, stored_gold: Tables | None = None):
        self.sources = sources
        self.silver = build_silver_tables(sources)
        self.has_stored_gold = stored_gold is not None
        if stored_gold is None:
            self.gold, self.summaries = build_gold_tables(
                self.silver
            ), build_summaries_from_silver(self.silver)
        else:
            self.gold = stored_gold
            self.summaries = build_summaries_from_gold(stored_gold)

    @classmethod
    def open(
        cls, spark: SparkSession, origin: "Origin", needs: Iterable[str] = ()
    ) -> "Shop":
        """Open the Parquet export at `origin`, or return `origin` if it is already a `Shop`.

        Opening an export table lists its files and reads a Parquet footer. The sources of the
        tables in `needs` are opened eagerly in parallel; all others are opened on first use.
        """
        if isinstance(origin, Shop):
            return origin
        shop = cls(read_export(spark, origin))
        dependencies = GOLD_INPUTS | SUMMARY_INPUTS
        required_sources = {
            source for name in needs for source in dependencies.get(name, [name])
        }
        run_in_parallel(spark, shop.sources.__getitem__, required_sources)
        return shop

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> "Shop":
        """Open the published Gold tables and their Bronze inputs without rebuilding anything.

        Falls back to the latest Bronze load if the release does not record its sources.
        """
        if not warehouse.latest_release():
            raise ReleaseError(f"{warehouse.root} has published no Gold")
        sources = warehouse.read_bronze(warehouse.release_record().get("sources"))
        return cls(sources, warehouse.published("gold"))

    @classmethod
    def in_lake(cls, lake: Lake, day: date | None = None) -> "Shop":
        """Read a daily snapshot directly from the lake, defaulting to the latest."""
        snapshot = lake.read_snapshot(day)
        return cls(
            LazyTables(
                snapshot, lambda name: restore_decimal_types(name, snapshot[name])
            )
        )


# The input to a named query: an export directory or a `Shop` instance.
Origin = str | Shop


def read_tables(spark: SparkSession, origin: Origin, *names: str) -> list[DataFrame]:
    """Return the named source, Gold and summary tables in the order requested."""
    shop = Shop.open(spark, origin, needs=names)
    tables = ChainMap(shop.gold, shop.summaries, shop.sources)
    return [tables[name] for name in names]
