"""Row-level bronze-to-silver parsing, validation and scoring, shared by batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence, Set
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, quarter, trim, when

from deedlake.functions.parsing import parse_date, parse_int, parse_money, parse_ratio
from deedlake.functions.text import is_filled, standardize
from deedlake.operators.rows import evaluate_once

POINTS_PER_CHECK = 25
CHECKS = ("amount_ok", "date_ok", "town_ok", "address_ok")


@dataclass(frozen=True)
class Rules:
    """Rules that determine whether a record is a valid sale.

    A transfer below `min_amount` whole dollars is a nominal payment, not a sale. `allow_blank_town`
    accepts a blank (but never null) town, which still adds nothing to the quality score.
    """

    min_amount: int = 2000
    allow_blank_town: bool = False


STANDARD_RULES = Rules()
LENIENT_RULES = Rules(allow_blank_town=True)


def with_checks(bronze: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add `parsed_date`, `parsed_amount`, the `CHECKS`, `is_arms_length` and `is_valid_sale`."""
    parsed = evaluate_once(
        bronze,
        parsed_date=parse_date(col("date_recorded")),
        parsed_amount=parse_money(col("sale_amount")),
    )
    checked = parsed.withColumns(
        {
            "amount_ok": _meets_min_amount(rules.min_amount),
            "date_ok": col("parsed_date").isNotNull(),
            "town_ok": is_filled("town"),
            "address_ok": is_filled("address"),
            "is_arms_length": ~is_filled("non_use_code"),
        }
    )
    has_town = col("town").isNotNull() if rules.allow_blank_town else col("town_ok")
    return checked.withColumn(
        "is_valid_sale", col("amount_ok") & col("date_ok") & has_town
    )


def to_silver(
    bronze: DataFrame,
    rules: Rules = STANDARD_RULES,
    *,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Parse, validate and score each bronze row that has a serial number.

    Rows are not deduplicated. Use `keep` to append extra columns from `with_checks`, or expressions
    over those columns.
    """
    date = col("parsed_date")
    amount = col("parsed_amount")
    ratio = col("parsed_ratio")
    return (
        with_checks(drop_null_serial_numbers(bronze), rules)
        .withColumn("parsed_ratio", parse_ratio(col("sales_ratio")))
        .select(
            "serial_number",
            parse_int(col("list_year")).alias("list_year"),
            date.alias("date_recorded"),
            F.year(date).alias("sale_year"),
            month(date).alias("sale_month"),
            quarter(date).alias("sale_quarter"),
            standardize("town").alias("town"),
            trim("address").alias("address"),
            parse_money(col("assessed_value")).alias("assessed_value"),
            amount.alias("sale_amount"),
            ratio.alias("sales_ratio"),
            when(ratio > 0, amount / ratio).alias("price_per_ratio"),
            standardize("property_type").alias("property_type"),
            standardize("residential_type").alias("residential_type"),
            "non_use_code",
            "assessor_remarks",
            "opm_remarks",
            "location",
            "is_valid_sale",
            "is_arms_length",
            quality_score().alias("data_quality_score"),
            *keep,
        )
    )


def quality_score() -> Column:
    """Compute a quality score from 0 to 100 using the check columns added by `with_checks`."""
    return sum(col(check).cast("int") for check in CHECKS) * POINTS_PER_CHECK


def drop_null_serial_numbers(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null serial number, the only rows excluded from silver."""
    return bronze.filter(col("serial_number").isNotNull())


def filter_valid_sales(silver: DataFrame) -> DataFrame:
    return silver.filter("is_valid_sale")


def invalid(silver: DataFrame) -> DataFrame:
    return silver.filter("NOT is_valid_sale")


def priced(silver: DataFrame) -> DataFrame:
    """Return valid sales with a positive price, excluding valid amounts that overflowed to null."""
    return filter_valid_sales(silver).filter("sale_amount > 0")


def market_sales(silver: DataFrame) -> DataFrame:
    """Return priced arm's-length sales, whose prices reflect market value."""
    return priced(silver).filter("is_arms_length")


def in_years(years: Set[int | None]) -> Column:
    """Return a predicate for `sale_year` being in `years`. None matches rows without a date."""
    year = col("sale_year")
    matches_year = year.isin(sorted(years - {None}))
    return matches_year | year.isNull() if None in years else matches_year


def _meets_min_amount(min_amount: int) -> Column:
    """Check whether the raw sale amount, rounded to whole dollars, is at least `min_amount`.

    The amount parsed to cents is sufficient unless it overflowed or equals the half-dollar
    threshold, where it may already have been rounded up. Only those cases reparse the raw string.
    """
    amount = col("parsed_amount")
    threshold = lit(min_amount - Decimal("0.50"))
    dollars = parse_money(col("sale_amount"), "decimal(38,0)")
    return when(amount != threshold, amount > threshold).otherwise(
        coalesce(dollars >= min_amount, lit(False))
    )
