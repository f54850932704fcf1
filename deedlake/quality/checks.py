"""Quality checks on typed filings: layer reconciliation, cross-field checks and town scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
    year,
)

from deedlake.functions.calendar import LATE_AFTER_DAYS, list_year_of, utc_date
from deedlake.functions.money import exact_mean, sum_amounts
from deedlake.layers.silver import CHECKS, to_silver, with_checks
from deedlake.operators.quantiles import Quantile, summarize_few_values
from deedlake.operators.rows import union_all

RATIO_TOLERANCE = 0.01


def reconcile(bronze: DataFrame, town_stats: DataFrame) -> DataFrame:
    """Reconcile bronze with the town statistics per sale year, counting dropped rows by reason.

    The two sides are counted independently, so a stale or corrupt gold table shows up as a year
    whose counts do not add up to `bronze_rows`.
    """
    drop_conditions = {
        "no_serial": col("serial_number").isNull(),
        "invalid": ~col("is_valid_sale"),
        "unpriced": expr("NOT coalesce(parsed_amount > 0, false)"),
        "not_arms_length": ~col("is_arms_length"),
    }
    drop_reason = coalesce(
        *[when(condition, name) for name, condition in drop_conditions.items()]
    )
    outcomes = with_checks(bronze).select(
        year("parsed_date").alias("sale_year"),
        coalesce(drop_reason, lit("gold")).alias("fate"),
    )
    gold_totals = town_stats.select(
        col("year").alias("sale_year"), "total_sales", "total_volume"
    )
    return (
        union_all([outcomes, gold_totals])
        .groupBy("sale_year")
        .agg(
            count("fate").alias("bronze_rows"),
            *[count_if(col("fate") == name).alias(name) for name in drop_conditions],
            coalesce(F.sum("total_sales"), lit(0)).alias("gold_sales"),
            sum_amounts("total_volume").alias("gold_volume"),
        )
    )


def town_scorecard(bronze: DataFrame) -> DataFrame:
    """Summarize failed checks, mean quality score and filing delay per town and list year."""
    delay = datediff(utc_date("load_timestamp"), "parsed_date").alias("delay")
    failure_metrics = {
        "bad_amounts": "amount_ok",
        "bad_dates": "date_ok",
        "bad_addresses": "address_ok",
    }
    # Delays are whole days, so their cardinality is bounded by the date range.
    summary = summarize_few_values(
        to_silver(bronze, keep=[*CHECKS, delay]),
        ["town", "list_year"],
        {"median_delay_days": Quantile("delay")},
        {
            **{
                name: (F.sum, (~col(check)).cast("int"))
                for name, check in failure_metrics.items()
            },
            "points": (F.sum, "data_quality_score"),
            "late_filings": (
                F.sum,
                when(col("delay") > LATE_AFTER_DAYS, 1).otherwise(0),
            ),
        },
    )
    mean_score = exact_mean(col("points"), col("row_count")).cast("decimal(5,2)")
    return summary.select(
        "town",
        "list_year",
        col("row_count").alias("record_count"),
        *failure_metrics,
        mean_score.alias("avg_quality_score"),
        "median_delay_days",
        "late_filings",
    )


def cross_field_conflicts(
    silver: DataFrame, tolerance: float = RATIO_TOLERANCE
) -> DataFrame:
    """Return rows whose list year conflicts with their date, or sales ratio with their amounts."""
    assessed = col("assessed_value")
    amount = col("sale_amount")
    expected_year = list_year_of("date_recorded")
    expected_ratio = when(
        (assessed > 0) & (amount > 0), assessed.cast("double") / amount.cast("double")
    )
    year_mismatch = col("list_year") != expected_year
    ratio_mismatch = F.abs(col("sales_ratio") - expected_ratio) > tolerance
    return silver.select(
        "serial_number",
        "town",
        "date_recorded",
        "list_year",
        expected_year.alias("expected_list_year"),
        "sales_ratio",
        expected_ratio.alias("expected_ratio"),
        year_mismatch.eqNullSafe(True).alias("wrong_list_year"),
        ratio_mismatch.eqNullSafe(True).alias("wrong_ratio"),
    ).filter("wrong_list_year OR wrong_ratio")
