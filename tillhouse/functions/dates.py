"""UTC time and calendar expressions.

Spark's casts and `convert_timezone` use the session time zone and are off by an hour during the
DST fall-back transition. These expressions use epoch microseconds, so the zone has no effect.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    date_sub,
    dayofmonth,
    explode,
    expr,
    inline,
    lit,
    month,
    pmod,
    sequence,
    struct,
    trunc,
    unix_micros,
    year,
)

PERIODS = ("day", "week", "month", "quarter", "year")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def utc_sql(timestamp_col: str) -> str:
    """Return SQL that converts a timestamp column to UTC wall-clock time (`timestamp_ntz`)."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_col}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def utc(timestamp_col: str) -> Column:
    """Convert a timestamp column to UTC wall-clock time (`timestamp_ntz`)."""
    return expr(utc_sql(timestamp_col))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return utc(timestamp_col).cast("date")


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return trunc(utc_date(timestamp_col), "month")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on `day` as a timestamp literal, which allows predicate pushdown."""
    return lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end`, rounded down to whole seconds."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_SECOND), lit(MICROS_PER_SECOND)
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd date key."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("bigint")


def date_from_key(key: str) -> Column:
    """Convert an integer yyyyMMdd date key to a date."""
    return expr(
        f"make_date({key} div 10000, pmod({key} div 100, 100), pmod({key}, 100))"
    )


def period_start(day: Column, period: str) -> Column:
    """Return the first day of the period containing `day`. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return day if period == "day" else trunc(day, period)


def explode_periods(day: Column, periods: Sequence[str]) -> Column:
    """Explode a date into one (`period_kind`, `period_start`) row per entry in `periods`."""
    period_structs = [
        struct(
            lit(grain).alias("period_kind"),
            period_start(day, grain).alias("period_start"),
        )
        for grain in periods
    ]
    return inline(array(*period_structs))


def explode_days(start: Column | str, end: Column) -> Column:
    """Generate one row per day in [`start`, `end`), or only `start` if `end` is null."""
    return explode(sequence(start, coalesce(date_sub(end, 1), start)))
