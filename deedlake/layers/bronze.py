"""Convert source records to bronze rows of cleaned, unparsed strings."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from deedlake.functions.parsing import is_zero
from deedlake.functions.text import strip
from deedlake.schemas import SALE_COLUMNS

# Missing-value markers written by spreadsheets and data tools.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The source uses zero as a sentinel for unknown values in these columns.
ZERO_MEANS_MISSING = ("assessed_value", "sale_amount", "sales_ratio")


def to_bronze(
    records: DataFrame,
    *,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    blank_zero: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trim the 14 sale fields and normalize missing values to empty strings.

    A missing-value token must match the entire field before trimming. Case and leading zeros are
    preserved. Columns in `keep` are passed through and placed before the sale fields.
    """
    tokens = [lit(token) for token in missing_tokens]

    def clean_column(column: str) -> Column:
        raw = col(column)
        trimmed = strip(raw)
        is_present = raw.isNotNull() & ~raw.isin(tokens)
        if blank_zero and column in ZERO_MEANS_MISSING:
            is_present &= ~is_zero(trimmed)
        return when(is_present, trimmed).otherwise("").alias(column)

    return records.select(*keep, *map(clean_column, SALE_COLUMNS))
