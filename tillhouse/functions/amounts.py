"""Exact arithmetic on money and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tillhouse.schemas import MONEY_SUM


def money_sum(amount_col: str, where: Column | None = None) -> Column:
    """Sum a money column over rows matching `where`, returning 0 if there are no values."""
    return _sum_or_zero(amount_col, where).cast(MONEY_SUM)


def unit_sum(quantity_col: str, where: Column | None = None) -> Column:
    """Sum an integer column over rows matching `where`, returning 0 if there are no values."""
    return _sum_or_zero(quantity_col, where).cast("bigint")


def _sum_or_zero(name: str, where: Column | None) -> Column:
    value = col(name) if where is None else when(where, col(name))
    return coalesce(F.sum(value), lit(0))


def or_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0, preserving its name and type."""
    return coalesce(name, lit(0)).alias(name)


def average_to_cent(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to cents (half away from zero), or null if `count` is 0.

    Decimal division would first round to six places, and this double rounding is off by a cent
    for some counts above 10,000. Integer division on cents rounds only once.
    """
    cents = call_function("div", F.abs(total) * 200 + count, when(count > 0, count * 2))
    magnitude = cents.cast("decimal(20,0)") / 100
    return when(total < 0, -magnitude).otherwise(magnitude).cast(MONEY_SUM)


def is_currency_code(currency_col: str) -> Column:
    """Check whether a value is exactly three uppercase letters. Null input returns false."""
    return coalesce(col(currency_col).rlike(r"\A[A-Z]{3}\z"), lit(False))
