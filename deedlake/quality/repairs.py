"""Recover quarantined filings whose amount, date or town can be repaired unambiguously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from deedlake import scratch
from deedlake.functions.text import address_key, standardize
from deedlake.layers.silver import to_silver, with_checks
from deedlake.quality.quarantine import QUARANTINE, VALID_SALES, failed_checks
from deedlake.schemas import SILVER, Field, Table
from deedlake.sources.lake import Lake

RECOVERED_SALES = Table(
    "silver",
    "sales_recovered",
    "Quarantined filings that are valid once repaired",
    SILVER.fields,
)

REMAINING_QUARANTINE = Table(
    "silver",
    "sales_quarantine_remaining",
    "Quarantined filings that no repair made valid, as they were filed",
    (
        *QUARANTINE.fields,
        Field("remaining_checks", "string", "The checks that it still fails"),
    ),
)

# Regex patterns and replacements that normalize alternative date formats to month/day/year.
_DATE_REWRITES = {
    r"\A(\d{4})-(\d\d)-(\d\d)\z": "$2/$3/$1",
    r"\A(\d\d?/\d\d?/\d{4}) \d\d:\d\d\z": "$1",
    r"\A(\d\d?/\d\d?)/(\d\d)\z": "$1/20$2",
}


def repair(quarantined: DataFrame, valid_sales: DataFrame) -> DataFrame:
    """Repair quarantined rows, adding `remaining_checks` and the original row in `as_filed`.

    Only fields that failed validation are modified. A leading dollar sign is stripped from the
    amount, three alternative date formats are normalized, and the town is imputed from valid sales
    at the same address if they all agree.
    """

    def repair_if_failed(check: str, column: str, replacement: Column) -> Column:
        return when(_has_failed_check(check), replacement).otherwise(col(column))

    normalized_date = trim("date_recorded")
    for pattern, template in _DATE_REWRITES.items():
        normalized_date = regexp_replace(normalized_date, pattern, template)
    normalized_amount = regexp_replace(trim("sale_amount"), r"\A\$", "")
    repairs = {
        "as_filed": struct(*quarantined.columns),
        "sale_amount": repair_if_failed("amount", "sale_amount", normalized_amount),
        "date_recorded": repair_if_failed("date", "date_recorded", normalized_date),
        "town": repair_if_failed("town", "town", coalesce("only_town", "town")),
    }
    keyed_filings = quarantined.withColumn("address_key", address_key(trim("address")))
    town_lookup = _find_unambiguous_towns(
        valid_sales, keyed_filings.filter(_has_failed_check("town"))
    )
    repaired = keyed_filings.join(town_lookup, "address_key", "left").withColumns(
        repairs
    )
    return with_checks(repaired).withColumn("remaining_checks", failed_checks())


def repair_quarantine(lake: Lake) -> DataFrame:
    """Split the quarantine into recovered and still-invalid tables; return each row's outcome."""
    repaired = scratch.materialize(
        repair(lake.read(QUARANTINE), lake.read(VALID_SALES))
    )
    is_recovered = col("remaining_checks") == ""
    lake.replace(
        RECOVERED_SALES,
        to_silver(repaired.filter(is_recovered).select(*QUARANTINE.columns)),
    )
    remaining = repaired.filter(~is_recovered).select("as_filed.*", "remaining_checks")
    lake.replace(REMAINING_QUARANTINE, remaining)
    return repaired.select(
        "serial_number",
        "load_timestamp",
        "failed_checks",
        standardize("town").alias("town"),
        col("parsed_date").alias("date_recorded"),
        col("parsed_amount").alias("sale_amount"),
        "remaining_checks",
        is_recovered.alias("is_recovered"),
    )


def _has_failed_check(check: str) -> Column:
    return array_contains(split("failed_checks", ","), check)


def _find_unambiguous_towns(valid_sales: DataFrame, filings: DataFrame) -> DataFrame:
    """Look up `only_town` for the addresses in `filings`; it is null if several towns match."""
    address_keys = scratch.lookup(
        filings.filter("address_key != ''").select("address_key").distinct()
    )
    return scratch.lookup(
        valid_sales.select(address_key(col("address")).alias("address_key"), "town")
        .distinct()
        .join(address_keys, "address_key", "semi")
        .groupBy("address_key")
        .agg(when(count("*") == 1, F.max("town")).alias("only_town"))
    )
