"""Town rankings by price growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from deedlake.functions.calendar import lag_by_periods


def growth_ranking(town_stats: DataFrame) -> DataFrame:
    """Compute median price growth, growth rank, growth streak and drawdown per town and year."""
    year = col("year")
    median = col("median_sale_price")
    prior_median = col("earlier")
    town_window = Window.partitionBy("town").orderBy(year)
    running_peak = F.max(median).over(town_window)
    is_streak_reset = prior_median.isNull() | (median <= prior_median)
    last_reset_year = F.max(when(is_streak_reset, year)).over(town_window)
    rank = F.rank().over(
        Window.partitionBy(year).orderBy(desc_nulls_last("growth_pct"))
    )
    return (
        town_stats.withColumn("earlier", lag_by_periods(median, 1, town_window))
        .withColumns(
            {
                "growth_pct": ((median - prior_median) * 100 / prior_median).cast(
                    "decimal(14,2)"
                ),
                "rising_years": year - last_reset_year,
                "below_peak_pct": ((running_peak - median) * 100 / running_peak).cast(
                    "decimal(5,2)"
                ),
            }
        )
        .select(
            "town",
            "year",
            "median_sale_price",
            "growth_pct",
            when(col("growth_pct").isNotNull(), rank).alias("growth_rank"),
            "rising_years",
            "below_peak_pct",
        )
    )
