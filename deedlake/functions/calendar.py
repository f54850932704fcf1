"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    unix_seconds,
    year,
)

LATE_AFTER_DAYS = 90
LIST_YEAR_FIRST_MONTH = 10
_SECONDS_PER_DAY = 86_400


def period_number(year_col: str, period_col: str, periods_per_year: int) -> Column:
    """Return the number of months or quarters since year 0. Consecutive periods differ by one."""
    return col(year_col) * periods_per_year + col(period_col) - 1


def split_period_number(
    number: Column, period_col: str, periods_per_year: int
) -> list[Column]:
    """Invert `period_number`, returning a `year` column and a column named by `period_col`."""
    return [
        floor(number / periods_per_year).cast("int").alias("year"),
        (number % periods_per_year + 1).cast("int").alias(period_col),
    ]


def lag_by_periods(value: Column, periods: int, window: WindowSpec) -> Column:
    """Lag `value` by exactly `periods` over a window ordered by period number; null at a gap."""
    return F.max(value).over(window.rangeBetween(-periods, -periods))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def list_year_of(date: Column | str) -> Column:
    """Return a date's assessment year, identified by the calendar year in which it starts."""
    return year(date) - (month(date) < LIST_YEAR_FIRST_MONTH).cast("int")
