"""Data quality check types. A check queries for violations and passes when there are none.

`violations` returns the violations of one check. `count_failures` counts them for many checks at
a fraction of the cost, because the checks in a job share one scan per table and a single shuffle.
`identify_failures` batches checks the same way to report which records or values failed.
"""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.skew import filter_by_keys
from tillhouse.session import run_in_parallel, create_small_df
from tillhouse.tables import Tables, union_all

CHECK_NAME_COLUMNS = ("table_name", "kind", "column_name")

# Placeholders for the value columns a key does not use. Spark groups faster without nulls.
_PLACEHOLDER_LITERALS = {"bigint": "0L", "int": "0", "string": "''"}
_FAILURE_IDENTITY_SCHEMA = "table_name string, kind string, column_name string, identity string, failures bigint"


@dataclass(frozen=True)
class Check(ABC):
    """Base check, reported by `table`, `kind` and `column`. `table` and `column` may be empty."""

    table: str
    kind: str
    column: str

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    @property
    @abstractmethod
    def family(self) -> Hashable:
        """Grouping key for checks that can be counted in a single job."""

    @classmethod
    def jobs(
        cls, tables: Tables, checks: Sequence["Check"]
    ) -> Iterable[Sequence["Check"]]:
        """Split a family of checks into the batches that are cheapest to count together."""
        return [checks]

    @classmethod
    @abstractmethod
    def failures(cls, tables: Tables, checks: Sequence["Check"]) -> DataFrame:
        """Return partial `failures` counts to sum by `position`, the index into `checks`."""

    @classmethod
    def identified(cls, tables: Tables, checks: Sequence["Check"]) -> DataFrame:
        """Return the `failures` for checks of this class, with the `identity` of each failure."""
        return cls.failures(tables, checks)


@dataclass(frozen=True)
class RowCheck(Check):
    """Reports one failure per row that matches the SQL predicate `offends`."""

    offends: str

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.offends)

    @property
    def family(self) -> Hashable:
        return RowCheck

    @classmethod
    def failures(cls, tables: Tables, checks: Sequence["RowCheck"]) -> DataFrame:
        """Run one filtered scan per table. Parquet statistics let Spark skip most valid data."""

        def scan_table(table: str, table_checks: list[RowCheck]) -> DataFrame:
            position_exprs = ", ".join(
                f"if({check.offends}, {checks.index(check)}, NULL)"
                for check in table_checks
            )
            invalid_df = tables[table].filter(
                " OR ".join(f"({check.offends})" for check in table_checks)
            )
            return invalid_df.selectExpr(
                f"explode(array({position_exprs})) AS position",
                "1L AS failures",
                f"{_identity_expr(tables[table].columns[:1])} AS identity",
            )

        checks_by_table = _group_by(checks, lambda check: check.table)
        return union_all(
            scan_table(*group) for group in checks_by_table.items()
        ).filter("position IS NOT NULL")


class Keys(NamedTuple):
    """The key `columns` of a table, restricted to rows that match the SQL predicate `among`."""

    table: str
    columns: tuple[str, ...]
    among: str

    @classmethod
    def non_null(cls, table: str, column: str) -> "Keys":
        return cls(table, (column,), f"{column} IS NOT NULL")


@dataclass(frozen=True)
class KeyCheck(Check):
    """A check that can be evaluated by counting the occurrences of each key value."""

    @property
    @abstractmethod
    def counted(self) -> tuple[Keys, ...]:
        """The keys to count: the base key, followed by any foreign keys that reference it."""

    @abstractmethod
    def failing(self, *count_columns: str) -> str:
        """Return SQL for one value's failure count, given a count column per key in `counted`."""

    @property
    def family(self) -> Hashable:
        return KeyCheck

    @classmethod
    def jobs(
        cls, tables: Tables, checks: Sequence["KeyCheck"]
    ) -> Iterable[Sequence["KeyCheck"]]:
        """Batch checks by the key's data types and whether a foreign key references it.

        Each job reads only its own columns. This avoids shuffling numeric IDs with placeholders
        for string keys, or unreferenced keys with count columns for another key's child tables.
        """
        referenced_keys = {
            check.counted[0] for check in checks if len(check.counted) > 1
        }

        def get_key_signature(check: KeyCheck) -> Hashable:
            keys = check.counted[0]
            dtypes = dict(tables[keys.table].dtypes)
            return keys in referenced_keys, *(dtypes[column] for column in keys.columns)

        return _group_by(checks, get_key_signature).values()

    @classmethod
    def failures(cls, tables: Tables, checks: Sequence["KeyCheck"]) -> DataFrame:
        """Scan each table once, without joins. Hot keys are pre-aggregated to one row per task."""
        return _KeyCounts(tables, checks).failing_values()


@dataclass(frozen=True)
class ValueCheck(KeyCheck):
    """Reports one failure per value of `columns` that occurs in more than `allowed` rows.

    Only rows that match the SQL predicate `among` are counted.
    """

    columns: tuple[str, ...]
    among: str
    allowed: int

    def violations(self, tables: Tables) -> DataFrame:
        return (
            tables[self.table]
            .filter(self.among)
            .groupBy(*self.columns)
            .agg(expr("count(*) AS occurrences"))
            .filter(f"occurrences > {self.allowed}")
        )

    @property
    def counted(self) -> tuple[Keys, ...]:
        return (Keys(self.table, self.columns, self.among),)

    def failing(self, *count_columns: str) -> str:
        return f"if({count_columns[0]} > {self.allowed}, 1L, 0L)"

    @classmethod
    def identified(cls, tables: Tables, checks: Sequence["ValueCheck"]) -> DataFrame:
        key_counts = _KeyCounts(tables, checks)
        identity_exprs = ", ".join(
            _identity_expr(key_counts.slots[check.counted[0]]) for check in checks
        )
        identity_sql = f"elt(position + 1, {identity_exprs}) AS identity"
        return key_counts.failing_values().selectExpr(
            "position", "failures", identity_sql
        )


@dataclass(frozen=True)
class ForeignKeyCheck(KeyCheck):
    """Reports one failure per row whose non-null `column` matches no `parent_key` in `parent`."""

    parent: str
    parent_key: str

    def violations(self, tables: Tables) -> DataFrame:
        key_counts = _KeyCounts(tables, [self])
        missing_keys_df = key_counts.failing_values().select(
            *key_counts.slots[self.counted[0]]
        )
        return filter_by_keys(tables[self.table], missing_keys_df.toDF(self.column))

    @property
    def counted(self) -> tuple[Keys, ...]:
        return Keys.non_null(self.parent, self.parent_key), Keys.non_null(
            self.table, self.column
        )

    def failing(self, *count_columns: str) -> str:
        parent_count, child_count = count_columns
        return f"if({parent_count} = 0, {child_count}, 0L)"

    @classmethod
    def orphan_records(
        cls, tables: Tables, checks: Sequence["ForeignKeyCheck"]
    ) -> DataFrame:
        """Return the check `position`, `record_id` and `missing_key` of each orphan record.

        Missing keys are found by aggregation, then only the rows that reference them are fetched.
        """
        key_counts = _KeyCounts(tables, checks)
        slots = ", ".join(
            slot for check in checks for slot in key_counts.slots[check.counted[0]]
        )
        missing_key_expr = f"array({slots})[position] AS missing_key"

        def unpivot_foreign_keys(
            table: str, table_checks: list[ForeignKeyCheck]
        ) -> DataFrame:
            stack_args = ", ".join(
                f"{checks.index(check)}, {check.column}" for check in table_checks
            )
            return tables[table].selectExpr(
                f"stack({len(table_checks)}, {stack_args}) AS (position, missing_key)",
                f"{tables[table].columns[0]} AS record_id",
            )

        checks_by_table = _group_by(checks, lambda check: check.table)
        return filter_by_keys(
            union_all(
                unpivot_foreign_keys(*group) for group in checks_by_table.items()
            ),
            key_counts.failing_values().selectExpr("position", missing_key_expr),
        )

    @classmethod
    def identified(
        cls, tables: Tables, checks: Sequence["ForeignKeyCheck"]
    ) -> DataFrame:
        """Scan each table once without shuffling it, if the parent keys fit in task memory."""
        parent_key_sets = run_in_parallel(
            tables[checks[0].table].sparkSession,
            lambda keys: KeySet(tables[keys.table].select(*keys.columns)),
            {check.counted[0] for check in checks},
        )
        if not all(key_set.in_place for key_set in parent_key_sets.values()):
            identity_sql = f"{_identity_expr(['record_id'])} AS identity"
            orphans_df = cls.orphan_records(tables, checks)
            return orphans_df.selectExpr("position", "1L AS failures", identity_sql)

        flagged_tables = {check.table: tables[check.table] for check in checks}
        row_checks = []
        for position, check in enumerate(checks):
            parent_keys = parent_key_sets[check.counted[0]]
            flag_column = f"_has_parent_{position}"
            flagged_tables[check.table] = parent_keys.flag(
                flagged_tables[check.table], flag_column, [check.column]
            )
            row_checks.append(
                row_rule(
                    check.table, f"{check.column} IS NOT NULL AND NOT {flag_column}"
                )
            )
        return RowCheck.failures(flagged_tables, row_checks)


@dataclass(frozen=True)
class QueryCheck(Check):
    """Reports one failure per row returned by a query, which may span multiple tables.

    Rows are identified by the `key` columns, or by all columns if `key` is empty. `tally` is an
    optional, cheaper query whose `failures` column sums to the same row count.
    """

    query: Callable[[Tables], DataFrame]
    key: tuple[str, ...] = ()
    tally: Callable[[Tables], DataFrame] | None = None

    def violations(self, tables: Tables) -> DataFrame:
        return self.query(tables)

    @property
    def family(self) -> Hashable:
        return self

    @classmethod
    def failures(cls, tables: Tables, checks: Sequence["QueryCheck"]) -> DataFrame:
        (check,) = checks
        if check.tally:
            return check.tally(tables).selectExpr("0 AS position", "failures")
        return cls.identified(tables, checks)

    @classmethod
    def identified(cls, tables: Tables, checks: Sequence["QueryCheck"]) -> DataFrame:
        (check,) = checks
        violations_df = check.violations(tables)
        identity_sql = (
            f"{_identity_expr(check.key or violations_df.columns)} AS identity"
        )
        return violations_df.selectExpr("0 AS position", "1L AS failures", identity_sql)


class _KeyCounts:
    """Counts key values for multiple checks in a single aggregation.

    A base key and the foreign keys that reference it form a key *space*, in which each is indexed
    by its *role*. A primary key is therefore counted once, for both its uniqueness check and all
    its foreign-key checks. Values from all key spaces share a few typed columns, called *slots*.
    """

    def __init__(self, tables: Tables, checks: Sequence[KeyCheck]):
        self.tables, self.checks = tables, checks
        self.roles = {
            space: list(
                dict.fromkeys(keys for check in space_checks for keys in check.counted)
            )
            for space, space_checks in _group_by(
                checks, lambda check: check.counted[0]
            ).items()
        }
        self.numbers = {space: space_id for space_id, space in enumerate(self.roles)}
        slot_names: dict[tuple[str, int], str] = {}
        self.slots: dict[Keys, list[str]] = defaultdict(list)
        for space in self.roles:
            dtypes, dtype_counts = dict(tables[space.table].dtypes), Counter()
            for dtype in (dtypes[column] for column in space.columns):
                dtype_counts[dtype] += 1
                slot = slot_names.setdefault(
                    (dtype, dtype_counts[dtype]), f"slot_{len(slot_names)}"
                )
                self.slots[space].append(slot)
        self.kinds = {slot: dtype for (dtype, _), slot in slot_names.items()}

    def failing_values(self) -> DataFrame:
        """Return `position`, `failures` and the slot columns for each failing value and check."""
        space_key_pairs = [
            (space, keys)
            for space, space_keys in self.roles.items()
            for keys in space_keys
        ]
        pairs_by_table = _group_by(space_key_pairs, lambda pair: pair[1].table)
        roles = range(max(map(len, self.roles.values())))
        failure_exprs = []
        for check in self.checks:
            space = check.counted[0]
            count_columns = (
                f"count_{self.roles[space].index(keys)}" for keys in check.counted
            )
            failure_exprs.append(
                f"if(space = {self.numbers[space]}, {check.failing(*count_columns)}, 0L)"
            )
        return (
            union_all(self._scan(*group) for group in pairs_by_table.items())
            .filter("space IS NOT NULL")
            .groupBy("space", *self.kinds)
            .agg(*(expr(f"count_if(role = {role}) AS count_{role}") for role in roles))
            .filter(f"greatest(0L, {', '.join(failure_exprs)}) > 0")
            .selectExpr(
                f"posexplode(array({', '.join(failure_exprs)})) AS (position, failures)",
                *self.kinds,
            )
            .filter("failures > 0")
        )

    def _scan(self, table: str, space_key_pairs: list[tuple[Keys, Keys]]) -> DataFrame:
        stack_args = []
        for space, keys in space_key_pairs:
            column_by_slot = dict(zip(self.slots[space], keys.columns))
            stack_args += [f"if({keys.among}, {self.numbers[space]}, NULL)"]
            stack_args += [str(self.roles[space].index(keys))]
            stack_args += [
                f"CAST({column_by_slot.get(slot, _PLACEHOLDER_LITERALS.get(dtype, 'NULL'))} AS {dtype})"
                for slot, dtype in self.kinds.items()
            ]
        return self.tables[table].selectExpr(
            f"stack({len(space_key_pairs)}, {', '.join(stack_args)}) AS (space, role, {', '.join(self.kinds)})"
        )


def not_null(table: str, column: str) -> RowCheck:
    """Require the column to be non-null. Empty strings are allowed."""
    return RowCheck(table, "not_null", column, f"{column} IS NULL")


def row_rule(table: str, violation_predicate: str) -> RowCheck:
    """Require that no row matches the SQL predicate. Rows where it evaluates to null pass."""
    return RowCheck(table, "row_rule", "", violation_predicate)


def unique(table: str, column: str) -> ValueCheck:
    """Require the column's non-null values to be unique."""
    return ValueCheck(
        table, "unique", column, (column,), f"{column} IS NOT NULL", allowed=1
    )


def composite_key(table: str, *columns: str, skip_nulls: bool = False) -> ValueCheck:
    """Require a unique composite key. Nulls compare equal unless `skip_nulls` excludes them."""
    predicate = (
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
        if skip_nulls
        else "true"
    )
    return ValueCheck(table, "composite_key", "", columns, predicate, allowed=1)


def accepted_values(table: str, column: str, values: Iterable[str]) -> ValueCheck:
    """Require non-null values to match `values` exactly. Each distinct invalid value fails once."""
    escaped_values = (
        value.replace("\\", "\\\\").replace("'", "\\'") for value in values
    )
    violation_predicate = "{} NOT IN ('{}')".format(column, "', '".join(escaped_values))
    return ValueCheck(
        table, "accepted_values", column, (column,), violation_predicate, allowed=0
    )


def relationship(
    table: str, column: str, parent_table: str, parent_key: str
) -> ForeignKeyCheck:
    """Require each non-null value to reference a parent row, which may be in the same table."""
    return ForeignKeyCheck(table, "relationship", column, parent_table, parent_key)


def audit(
    name: str,
    query: Callable[[Tables], DataFrame],
    key: tuple[str, ...] = (),
    tally: Callable[[Tables], DataFrame] | None = None,
) -> QueryCheck:
    """Require a multi-table query to return no rows."""
    return QueryCheck("", name, "", query, key, tally)


def count_failures(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> dict[Check, int]:
    """Count the violations of each check. Only the counts are collected to the driver."""
    counts = dict.fromkeys(checks, 0)
    families = _group_by(counts, lambda check: check.family).values()
    jobs = [tuple(job) for family in families for job in family[0].jobs(tables, family)]

    def count_job_failures(job_checks: tuple[Check, ...]) -> dict[Check, int]:
        totals_df = (
            job_checks[0]
            .failures(tables, job_checks)
            .groupBy("position")
            .sum("failures")
        )
        return {
            job_checks[position]: failure_count
            for position, failure_count in totals_df.collect()
        }

    for job_counts in run_in_parallel(spark, count_job_failures, jobs).values():
        counts.update(job_counts)
    return counts


def identify_failures(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Count each check's `failures` by `identity`: the failing values or the failing row's key."""

    def identify_job_failures(job_checks: tuple[Check, ...]) -> DataFrame:
        failures_df = job_checks[0].identified(tables, job_checks)
        return with_check_names(failures_df, job_checks).select(
            *CHECK_NAME_COLUMNS, "identity", "failures"
        )

    families = _group_by(checks, lambda check: (type(check), check.family)).values()
    jobs = [tuple(job) for family in families for job in family[0].jobs(tables, family)]
    failures_by_job = run_in_parallel(spark, identify_job_failures, jobs)
    return (
        union_all(
            [
                create_small_df(spark, [], _FAILURE_IDENTITY_SCHEMA),
                *failures_by_job.values(),
            ]
        )
        .groupBy(*CHECK_NAME_COLUMNS, "identity")
        .agg(F.sum("failures").alias("failures"))
    )


def with_check_names(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the table, kind and column name of the check at each row's `position`."""
    name_parts = zip(*((check.table, check.kind, check.column) for check in checks))
    return df.withColumns(
        {
            column: lit(list(values))[col("position")]
            for column, values in zip(CHECK_NAME_COLUMNS, name_parts)
        }
    )


def _identity_expr(columns: Iterable[str]) -> str:
    """Return SQL that serializes the columns into a null-safe, collision-free string key."""
    return f"to_json(array({', '.join(f'CAST({name} AS string)' for name in columns)}))"


def _group_by(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
