"""Forecast monthly sales counts for each town."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, explode, lit, when

from deedlake import scratch
from deedlake.layers.gold import rename_period_columns
from deedlake.layers.silver import filter_valid_sales

FORECAST_YEAR = 2023
HALF_LIFE_YEARS = 5.0
_MONTHS = range(1, 13)


def forecast_monthly_sales(silver: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return monthly forecast, actual and prior-year counts for towns with sales in `year - 1`.

    Monthly counts per town are too noisy to extrapolate, so the forecast is top-down. The prior
    year's market total is allocated to towns and months by their recency-weighted shares over all
    earlier years.
    """
    years_ago = year - col("year")
    count = col("count")
    weighted_count = when(
        years_ago > 0, count * F.pow(0.5, years_ago / HALF_LIFE_YEARS)
    )

    def sum_by_month(value: Column) -> Column:
        monthly_values = [when(col("month") == month, value) for month in _MONTHS]
        return array(*[coalesce(F.sum(values), lit(0)) for values in monthly_values])

    counts = scratch.materialize_with_metrics(
        rename_period_columns(filter_valid_sales(silver))
        .filter(years_ago >= 0)
        .groupBy("town", "year", "month")
        .count(),
        seasons=sum_by_month(weighted_count),
        last_year=F.sum(when(years_ago == 1, count)),
    )
    seasonal_weights = counts.metrics["seasons"]
    total_weight = sum(seasonal_weights) or 1.0
    market_forecast = [
        (counts.metrics["last_year"] or 0) * weight / total_weight
        for weight in seasonal_weights
    ]

    month_index = col("month") - 1
    return (
        counts.rows.groupBy("town")
        .agg(
            sum_by_month(when(years_ago == 0, count)).alias("actual"),
            sum_by_month(when(years_ago == 1, count)).alias("last_year"),
            (F.sum(weighted_count) / total_weight).alias("share"),
        )
        .filter(array_max("last_year") > 0)
        .withColumn("month", explode(lit(list(_MONTHS))))
        .select(
            "town",
            "month",
            col("actual")[month_index].alias("actual_sales"),
            col("last_year")[month_index].alias("last_year_sales"),
            (col("share") * lit(market_forecast)[month_index]).alias("forecast_sales"),
        )
    )
