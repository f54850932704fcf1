"""Deduplicate filings and build their version history by serial number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from deedlake.functions.text import is_filled
from deedlake.operators.sequences import apply_with_hot_key_splitting, with_lag_and_lead
from deedlake.schemas import SALE_COLUMNS

# Break ties within a load by field values, so results do not depend on input row order.
FILING_ORDER = ["load_timestamp", *SALE_COLUMNS[1:]]
_SERIAL_KEY = ["serial_number"]


def has_valid_key() -> Column:
    """Return a predicate for rows whose serial number can identify a sale."""
    return is_filled("serial_number")


def get_latest_filings(bronze: DataFrame) -> DataFrame:
    """Return the latest filing for each valid serial number, with its row count as `filings`.

    The max is partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    return (
        bronze.filter(has_valid_key())
        .groupBy(*_SERIAL_KEY)
        .agg(F.max(struct(*FILING_ORDER)).alias("latest"), count("*").alias("filings"))
        .select(*_SERIAL_KEY, "latest.*", "filings")
    )


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sale, with a validity interval for each version.

    A filing starts a new version if it differs from the previous one. Consecutive duplicates do
    not create a version, but reverting to earlier values does.
    """
    filings = bronze.filter(has_valid_key()).select(*_SERIAL_KEY, *FILING_ORDER)
    return apply_with_hot_key_splitting(
        filings, _SERIAL_KEY, FILING_ORDER, _assign_version_numbers
    ).select(
        *SALE_COLUMNS,
        col("position").cast("int").alias("version_no"),
        col("load_timestamp").alias("valid_from"),
        col("following").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def _assign_version_numbers(filings: DataFrame) -> DataFrame:
    tracked_values = struct(*SALE_COLUMNS[1:])
    versions = with_lag_and_lead(
        filings, _SERIAL_KEY, FILING_ORDER, tracked_values
    ).filter(~tracked_values.eqNullSafe(col("previous")))
    return with_lag_and_lead(versions, _SERIAL_KEY, FILING_ORDER, col("load_timestamp"))
