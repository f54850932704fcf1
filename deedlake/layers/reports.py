"""Post-load checks and common summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    first,
    grouping,
    lit,
    when,
)

from deedlake.functions.money import exact_mean, mean_amount
from deedlake.functions.text import is_filled
from deedlake.layers.silver import STANDARD_RULES, Rules, invalid, filter_valid_sales
from deedlake.operators.rows import rank_top_k

# Maps each tier's minimum score to its label.
QUALITY_TIERS = {
    100: "Excellent (100)",
    75: "Good (75-99)",
    50: "Fair (50-74)",
    0: "Poor (<50)",
}
PERCENT = "decimal(5,2)"
REPORT_YEAR = 2023


def load_check(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent raw town values, each with the table's total row count."""
    counts_with_total = (
        bronze.groupBy("town")
        .count()
        .rollup("town")
        .agg(F.sum("count").alias("record_count"), grouping("town").alias("is_total"))
    )
    order_by = [desc("is_total"), desc("record_count"), asc("town")]
    return (
        rank_top_k(counts_with_total, order_by, k + 1, "position")
        .select(
            (col("position") - 1).alias("town_rank"),
            "town",
            "record_count",
            first("record_count")
            .over(Window.orderBy(*order_by))
            .alias("total_records"),
        )
        .filter("town_rank > 0")
    )


def silver_counts(silver: DataFrame) -> DataFrame:
    """Return a single row with the silver table's total and valid record counts."""
    return silver.agg(
        F.count("*").alias("total_records"),
        count_if("is_valid_sale").alias("valid_records"),
    )


def quality_summary(silver: DataFrame) -> DataFrame:
    """Return a single row with the silver record counts, mean quality score and date range."""
    return silver.agg(
        F.count("*").alias("total_records"),
        F.sum(col("is_valid_sale").cast("int")).alias("valid_sales"),
        F.sum(col("is_arms_length").cast("int")).alias("arms_length_sales"),
        mean_amount("data_quality_score").cast(PERCENT).alias("avg_quality_score"),
        F.min("date_recorded").alias("earliest_sale"),
        F.max("date_recorded").alias("latest_sale"),
    )


def quality_distribution(silver: DataFrame) -> DataFrame:
    """Return the row count and percentage of each non-empty quality tier, ranked best first."""
    score = col("data_quality_score")
    count = col("record_count")
    tier = coalesce(
        *[when(score >= cutoff, name) for cutoff, name in QUALITY_TIERS.items()]
    )
    tiers = silver.groupBy(tier.alias("quality_tier")).agg(
        F.count("*").alias("record_count"), F.min(score).alias("least_score")
    )
    total = F.sum(count).over(Window.partitionBy())
    return rank_top_k(
        tiers, [desc("least_score")], len(QUALITY_TIERS), "tier_rank"
    ).select(
        "tier_rank",
        "quality_tier",
        "record_count",
        exact_mean(count * 100, total).cast(PERCENT).alias("percentage"),
    )


def invalid_reasons(silver: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count invalid rows by the first matching reason. An unparseable amount is not "too low"."""
    reasons = {
        "Sale amount too low": col("sale_amount") < rules.min_amount,
        "Missing date": col("date_recorded").isNull(),
        "Missing town": ~is_filled("town"),
        "Other": lit(True),
    }
    reason = coalesce(*[when(condition, name) for name, condition in reasons.items()])
    counts = (
        invalid(silver)
        .groupBy(reason.alias("invalid_reason"))
        .agg(F.count("*").alias("record_count"))
    )
    order_by = [desc("record_count"), asc("invalid_reason")]
    return rank_top_k(counts, order_by, len(reasons), "reason_rank")


def top_towns_by_sales(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` towns by valid sale count, with their mean price and dollar volume."""
    towns = (
        filter_valid_sales(silver)
        .groupBy("town")
        .agg(
            F.count("*").alias("total_sales"),
            mean_amount("sale_amount").cast("decimal(12,0)").alias("avg_price"),
            (F.sum("sale_amount") / 10**6)
            .cast("decimal(18,2)")
            .alias("total_volume_millions"),
        )
    )
    return rank_top_k(towns, [desc("total_sales"), asc("town")], k, "town_rank")


def top_towns_by_price(
    town_stats: DataFrame, year: int = REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Return the top `k` towns by mean sale price in `year` from the gold town table."""
    towns = town_stats.filter(col("year") == year).select(
        "town", "year", "total_sales", "avg_sale_price", "median_sale_price"
    )
    return rank_top_k(towns, [desc("avg_sale_price"), asc("town")], k, "town_rank")


def property_type_distribution(silver: DataFrame) -> DataFrame:
    """Return the count and mean price of valid sales by property type."""
    return (
        filter_valid_sales(silver)
        .groupBy("property_type")
        .agg(
            F.count("*").alias("total_sales"),
            mean_amount("sale_amount").cast("double").alias("avg_price"),
        )
    )
