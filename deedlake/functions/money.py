"""Exact decimal arithmetic on prices, and relative price changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from deedlake.schemas import MONEY, VOLUME


def exact_mean(total: Column, count: Column) -> Column:
    """Return `total / count` to 16 decimal places, or null if there are no values.

    `avg` keeps only six decimals, so casting it to cents would round twice and can be a cent off.
    """
    return try_divide(total.cast(VOLUME), count.cast("bigint"))


def mean_amount(values: Column | str) -> Column:
    """Return an aggregate expression for the exact mean of the non-null values."""
    return exact_mean(F.sum(values), F.count(values))


def sum_amounts(amounts: Column | str) -> Column:
    """Return an aggregate expression for the sum of the non-null amounts; 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast(VOLUME)


def to_exact_price(quantile: Column) -> Column:
    """Recover an exact price median or quartile (a multiple of a quarter cent) from a double."""
    return quantile.cast("decimal(14,4)")


def round_to_cents(quantile: Column) -> Column:
    """Round the exact value of a price median or quartile to cents, half away from zero."""
    return to_exact_price(quantile).cast(MONEY)


def rebase(value: Column, base: Column) -> Column:
    """Express `value` as an index where `base` is 100; null unless `base` is positive."""
    return when(base > 0, value / base * 100)


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous`; null unless `previous` is positive."""
    return when(previous > 0, (current - previous) / previous * 100)
