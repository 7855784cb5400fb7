"""Validate a table's schema against its declared column names and types."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.schemas import Columns


class ContractViolation(NamedTuple):
    """A single schema mismatch: missing_column, wrong_type or extra_column."""

    problem: str
    column: str


class ContractError(ValueError):
    """Raised when a table's schema does not match its contract."""

    def __init__(self, table: str, violations: list[ContractViolation]):
        self.table = table
        self.breaches = violations
        details = ", ".join(
            f"{violation.problem} {violation.column}" for violation in violations
        )
        super().__init__(f"{table} breaks its contract: {details}")


def enforce_contract(table: str, df: DataFrame, contract: Columns) -> DataFrame:
    """Return `df` in the contract's column order, or raise `ContractError` on a schema mismatch.

    Only the schema is inspected. Columns are never cast, dropped or added to match the contract,
    and null validation is left to the data quality checks.
    """
    actual_types = dict(df.dtypes)
    violations = [
        ContractViolation(
            "wrong_type" if name in actual_types else "missing_column", name
        )
        for name, expected_type in contract.items()
        if actual_types.get(name) != expected_type
    ]
    violations += [
        ContractViolation("extra_column", name)
        for position, name in enumerate(df.columns)
        if name not in contract or name in df.columns[:position]
    ]
    if violations:
        raise ContractError(table, violations)
    return df.select(*contract)


def require_columns(table: str, df: DataFrame, columns: list[str]) -> None:
    """Raise `ContractError` if `df` is missing any of the given columns."""
    missing = [
        ContractViolation("missing_column", name)
        for name in columns
        if name not in df.columns
    ]
    if missing:
        raise ContractError(table, missing)
