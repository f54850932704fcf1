"""Split bronze into valid sales and rejected filings quarantined for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from deedlake.layers.silver import (
    STANDARD_RULES,
    Rules,
    to_silver,
    filter_valid_sales,
    with_checks,
)
from deedlake.schemas import RAW_FIELDS, SALE_COLUMNS, SILVER, Field, Table
from deedlake.sources.lake import Lake

VALID_SALES = Table(
    "silver", "sales_valid", "Only the valid rows of silver", SILVER.fields
)

QUARANTINE = Table(
    "silver",
    "sales_quarantine",
    "Filings that did not become a valid sale, as they were filed",
    (
        *RAW_FIELDS,
        Field("load_timestamp", "timestamp", "When the filing was loaded"),
        Field("failed_checks", "string", "Every check it failed, separated by commas"),
    ),
)


def failed_checks() -> Column:
    """Return the comma-separated names of the failed checks for a `with_checks` row."""
    checks = {
        "serial": col("serial_number").isNotNull(),
        "amount": col("amount_ok"),
        "date": col("date_ok"),
        "town": col("town_ok"),
    }
    return concat_ws(",", *[when(~passed, name) for name, passed in checks.items()])


def rejected_filings(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the bronze rows that fail validation, listing every failure in `failed_checks`."""
    return (
        with_checks(bronze, rules)
        .filter("serial_number IS NULL OR NOT is_valid_sale")
        .select(*SALE_COLUMNS, "load_timestamp", failed_checks().alias("failed_checks"))
    )


def split_bronze(lake: Lake, bronze: DataFrame, rules: Rules = STANDARD_RULES) -> None:
    """Write each bronze row to exactly one of two tables: valid sales or quarantine."""
    lake.replace(VALID_SALES, filter_valid_sales(to_silver(bronze, rules)))
    lake.replace(QUARANTINE, rejected_filings(bronze, rules))
