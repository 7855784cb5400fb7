"""Quarantine invalid source rows and their dependents so that the remaining rows pass every check.

Validation runs against the original sources. Removal then cascades along foreign keys from parent
to child, so each table is validated once, after its parents. There are two special cases: removing
a category removes its whole subtree, and removing an order line removes its order.

Cross-row checks use key sets: duplicate values, existing parent keys and removed parent keys. When
these fit in task memory, a table is validated and written in one scan, without a shuffle. Otherwise
only its keys are shuffled and validated, and the full rows are joined once to the removed keys.
Rows that share a primary key are all invalid, so each key has a single `verdict`. Rows with a hot
key are known duplicates, so they are marked invalid directly and bypass that join, where they would
cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from tillhouse.functions.amounts import is_currency_code
from tillhouse.models.gold import ORDER_AMOUNTS
from tillhouse.models.silver import conform, build_select_exprs, build_silver_tables
from tillhouse.operators.hierarchy import resolve_root_paths
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.skew import find_hot_keys
from tillhouse.quality import reconciliations
from tillhouse.quality.rules import row_violation_expr, get_silver_checks
from tillhouse.schemas import SOURCES, identity, record_key
from tillhouse.session import run_in_parallel
from tillhouse.sources.export import drop_secrets
from tillhouse.sources.screened import ValidatedRows, store_screened
from tillhouse.tables import LazyTables, Tables, union_all

# Source columns that are nullable in Silver but feed a required Gold column.
REQUIRED_BY_GOLD = {
    "users": ("is_active", "created_at_utc"),
    "products": ("is_active",),
    "product_variants": ("product_id", "price", "currency", "is_active"),
    "orders": ("status", "ordered_at_utc", *ORDER_AMOUNTS),
    "order_items": ("unit_price", "qty", "discount", "line_total"),
}


@dataclass(frozen=True)
class RepairResult:
    """The stored output of a repair. A quarantined row's `verdict` is "faulty" or "dependent"."""

    tables: dict[str, ValidatedRows]

    @property
    def kept(self) -> Tables:
        """The valid rows of each source, with their values unchanged."""
        return {name: table.kept for name, table in self.tables.items()}

    def summary(self) -> DataFrame:
        """Return the faulty, dependent and kept row counts for each source."""
        return union_all(
            table.rows.selectExpr(
                f"'{name}' AS table_name",
                "count_if(verdict = 'faulty') AS faulty_rows",
                "count_if(verdict = 'dependent') AS dependent_rows",
                "count_if(verdict IS NULL) AS kept_rows",
            )
            for name, table in self.tables.items()
        )


def repair_sources(spark: SparkSession, sources: Tables, target: str) -> RepairResult:
    """Drop secret columns and split each source into valid and quarantined rows.

    Output is written to `<target>/<source>/`, which must not already exist.
    """
    validator = _SourceValidator(sources, target)
    return RepairResult(
        run_in_parallel(spark, lambda table: validator.stored[table], SOURCES)
    )


class _QuarantineRule(NamedTuple):
    """A rule matching rows whose `columns` values are in `keys`.

    If `required` is set, it instead matches rows whose single column is non-null and not in `keys`.
    """

    keys: KeySet
    columns: Sequence[str]
    required: bool = False


def _flag_rows(
    df: DataFrame,
    flag_col: str,
    rules: Iterable[_QuarantineRule],
    base_condition: Column,
) -> DataFrame:
    """Add a non-null `flag_col` that is true for rows matching `base_condition` or any rule."""
    condition = base_condition
    for i, (keys, columns, required) in enumerate(rules):
        match_col = f"_{flag_col}_{i}"
        df = keys.flag(df, match_col, columns)
        condition |= expr(
            f"{columns[0]} IS NOT NULL AND NOT {match_col}" if required else match_col
        )
    return df.withColumn(flag_col, condition.eqNullSafe(True))


def _invalid_row_condition(table: str) -> Column:
    """Return a condition that is true for Silver rows that fail a row-level check."""
    null_checks = [f"{name} IS NULL" for name in REQUIRED_BY_GOLD.get(table, ())]
    is_invalid = expr(" OR ".join([row_violation_expr(table), *null_checks]))
    if table in ("orders", "payments"):
        is_invalid |= ~is_currency_code("currency")
    if table == "orders":
        is_invalid |= col("grand_total") != reconciliations.expected_grand_total()
    return is_invalid


class _SourceValidator:
    """Validates the rows of each source against the full Silver layer.

    Accessing a table in `stored` first evaluates its parents, then validates and writes the table.
    """

    def __init__(self, sources: Tables, target: str):
        self.sources, self.target = sources, target
        self.silver = build_silver_tables(sources)
        self.known = LazyTables(SOURCES, self._known_keys)
        self.faults = LazyTables(SOURCES, lambda table: list(self._faults(table)))
        self.losses = LazyTables(SOURCES, lambda table: list(self._losses(table)))
        self.stored = LazyTables(SOURCES, self._store)
        self.removed = LazyTables(SOURCES, self._removed_keys)

    def _known_keys(self, table: str) -> KeySet:
        return KeySet(self.silver[table].select(record_key(table)))

    def _removed_keys(self, table: str) -> KeySet:
        quarantined_df = conform(table, self.stored[table].quarantine)
        return KeySet(quarantined_df.select(record_key(table)).dropna())

    def _store(self, table: str) -> ValidatedRows:
        df = drop_secrets(table, self.sources[table])
        shuffle_free = all(
            rule.keys.in_place for rule in self.faults[table] + self.losses[table]
        )
        validated_df = (
            self._judge_rows(table, df) if shuffle_free else self._judge_keys(table, df)
        )
        return store_screened(
            validated_df, isnotnull("verdict"), f"{self.target}/{table}", ["verdict"]
        )

    def _judge_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Add a `verdict` to each source row, based on its conformed Silver values."""
        source_aliases = [f"_source_{i}" for i in range(len(df.columns))]
        combined_df = df.selectExpr("*", *build_select_exprs(table, df))
        validated_df = self._with_verdict(
            table, combined_df.toDF(*source_aliases, *self.silver[table].columns)
        )
        return validated_df.select(*source_aliases, "verdict").toDF(
            *df.columns, "verdict"
        )

    def _judge_keys(self, table: str, df: DataFrame) -> DataFrame:
        """Like `_judge_rows`, but shuffle the full rows once, however many key sets are large."""
        primary_key = identity(table)
        hot_keys = find_hot_keys(self.silver[table], primary_key)
        verdicts = self._with_verdict(table, hot_keys.cold(self.silver[table]))
        removed_keys = verdicts.select(*primary_key, "verdict").dropna().distinct()
        validated_df = lookup(hot_keys.cold(df), removed_keys, primary_key, "left")
        validated_df = validated_df.unionByName(
            hot_keys.hot(df).withColumn("verdict", lit("faulty"))
        )
        # Rows with a null primary key column are invalid but never match in the join.
        has_null_key = " OR ".join(f"{name} IS NULL" for name in primary_key)
        return validated_df.withColumn(
            "verdict", expr(f"if({has_null_key}, 'faulty', verdict)")
        )

    def _with_faults(self, table: str, df: DataFrame) -> DataFrame:
        return _flag_rows(
            df, "is_faulty", self.faults[table], _invalid_row_condition(table)
        )

    def _with_verdict(self, table: str, df: DataFrame) -> DataFrame:
        is_faulty = col("is_faulty")
        df = _flag_rows(
            self._with_faults(table, df), "must_go", self.losses[table], is_faulty
        )
        verdict = when(is_faulty, "faulty").when(col("must_go"), "dependent")
        return df.withColumn("verdict", verdict)

    def _faults(self, table: str) -> Iterator[_QuarantineRule]:
        """Yield the table's uniqueness, referential integrity and reconciliation rules."""
        silver, primary_key = self.silver, identity(table)
        duplicate_keys = {
            check.columns: KeySet(check.violations(silver).select(*check.columns))
            for check in get_silver_checks(table, "unique", "composite_key")
        }
        for columns, keys in duplicate_keys.items():
            yield _QuarantineRule(keys, columns)
        for foreign_key in get_silver_checks(table, "relationship"):
            yield _QuarantineRule(
                self.known[foreign_key.parent], [foreign_key.column], required=True
            )

        if table == "orders":
            orders = duplicate_keys[primary_key].others(silver[table])
            mismatches = reconciliations.find_line_total_mismatches(
                orders, silver["order_items"]
            )
            yield _QuarantineRule(KeySet(mismatches.select(*primary_key)), primary_key)
        if table == "payments":
            order_currencies = silver["orders"].select(
                "order_id", col("currency").alias("order_currency")
            )
            payments = lookup(
                duplicate_keys[primary_key].others(silver[table]),
                order_currencies,
                "order_id",
            )
            yield _QuarantineRule(
                KeySet(
                    payments.filter("currency <> order_currency").select(*primary_key)
                ),
                primary_key,
            )

    def _losses(self, table: str) -> Iterator[_QuarantineRule]:
        """Yield one cascade rule per relationship, matching rows that depend on a removed row."""
        primary_key = identity(table)
        for foreign_key in get_silver_checks(table, "relationship"):
            if foreign_key.parent == table:
                # Removing invalid rows from the hierarchy orphans all of their descendants.
                valid_df = self._with_faults(table, self.silver[table]).filter(
                    "NOT is_faulty"
                )
                tree = valid_df.select(
                    foreign_key.parent_key, foreign_key.column, lit("")
                )
                root_paths = resolve_root_paths(
                    tree.toDF("node", "parent", "label"), separator=""
                )
                yield _QuarantineRule(
                    KeySet(root_paths.filter("status = 'orphaned'").select("node")),
                    primary_key,
                )
            else:
                yield _QuarantineRule(
                    self.removed[foreign_key.parent], [foreign_key.column]
                )
        if table == "orders":
            lines = self._with_faults("order_items", self.silver["order_items"])
            removed_variant_rule = _QuarantineRule(
                self.removed["product_variants"], ["variant_id"]
            )
            lines = _flag_rows(
                lines, "must_go", [removed_variant_rule], col("is_faulty")
            )
            yield _QuarantineRule(
                KeySet(lines.filter("must_go").select(*primary_key)), primary_key
            )
