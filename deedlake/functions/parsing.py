"""Strict parsers for raw filing fields. Invalid input returns null instead of raising.

Spark's casts are more permissive than the filing format (tabs, non-ASCII digits, `NaN`, a time
after a date), so values are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

from deedlake.schemas import MONEY

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
# Fast path: nearly all numbers match this pattern and can be cast without a magnitude check.
_SIMPLE_NUMBER_PATTERN = r"\A\d{1,20}+\.?+\d{0,20}+\z"
_ZERO_PATTERN = r"\A[+-]?+(?:0++\.?+0*+|\.0++)(?:[eE][+-]?+\d++)?+\z"
_MONTH_DAY_YEAR_PATTERN = r"\A\d\d?+/\d\d?+/(?!0000)\d{4}\z"


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse an ASCII number with optional sign and exponent, rounding half away from zero."""
    # Rescaling a number such as 1e-99999999 would take minutes, so handle extremes before the cast.
    magnitude = F.abs(text.try_cast("double"))
    bounded = when(magnitude < 1e-40, "0").when(magnitude < 1e40, text)
    validated = when(text.rlike(_SIMPLE_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), bounded
    )
    return validated.try_cast(data_type)


def parse_int(text: Column) -> Column:
    """Parse an integer; `2020.0` is accepted, `2,020` is not."""
    return parse_decimal(text, "decimal(10,0)").try_cast("int")


def parse_money(text: Column, data_type: str = MONEY) -> Column:
    """Parse a dollar amount. Commas are ignored, but a currency symbol yields null."""
    return parse_decimal(replace(text, lit(","), lit("")), data_type)


def parse_ratio(text: Column) -> Column:
    """Parse a finite double."""
    value = text.try_cast("double")
    is_finite = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    return when(text.rlike(_SIMPLE_NUMBER_PATTERN) | is_finite, value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in month/day/year format with a four-digit year."""
    trimmed = trim(text)
    month_and_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    iso_date = concat(substring(trimmed, -4, 4), lit("-"), month_and_day)
    return when(trimmed.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def parse_code(text: Column) -> Column:
    """Extract the leading number (up to nine digits) of a non-use code like `02 - Lender resale`."""
    digits = regexp_extract(text, r"\A *+(\d{1,9}+)(?!\d)", 1)
    return nullif(digits, lit("")).cast("int")


def is_zero(text: Column) -> Column:
    """Return whether the text is a number equal to zero."""
    return text.rlike(_ZERO_PATTERN)
