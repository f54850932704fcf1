"""Aggregate silver into the four gold tables.

Monetary values stay exact until a single final rounding; growth and indexes use unrounded means.
Window functions run only on aggregates, where a series has at most one row per calendar period.

The trends and the index include groups with a null property type. These rows violate the tables'
key constraints: `drop_null_keys` removes them, and the jobs report what was dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    parse_json,
    struct,
    to_json,
    try_divide,
    try_variant_get,
    when,
)

from deedlake import schemas
from deedlake.functions.calendar import period_number, lag_by_periods
from deedlake.functions.money import (
    exact_mean,
    to_exact_price,
    pct_change,
    rebase,
    sum_amounts,
)
from deedlake.layers.silver import market_sales, priced
from deedlake.operators.quantiles import Quantile, Total, summarize
from deedlake.operators.rows import union_all
from deedlake.schemas import MONEY, VOLUME, Table

BASE_YEAR = 2001
NO_RESIDENTIAL_TYPE = "N/A"
METRIC_NAMES = (
    "total_sales",
    "total_volume_billions",
    "avg_sale_price",
    "median_sale_price",
    "total_towns",
    "date_range",
)

# Lag mode for period-over-period changes: a fixed row offset that ignores gaps in the series,
# or a calendar offset, whose target period may have no sales.
Lag = Literal["rows", "calendar"]

_PERIODS = {"sale_year": "year", "sale_quarter": "quarter", "sale_month": "month"}
_METRIC_NUMBER = "decimal(24,3)"


def rename_period_columns(sales: DataFrame) -> DataFrame:
    """Rename the silver calendar columns to match the gold schema."""
    return sales.withColumnsRenamed(_PERIODS)


def has_non_null_key(table: Table) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in table.key))


def drop_null_keys(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows with a null in any key column of `table`."""
    return df.filter(has_non_null_key(table))


def aggregate_price_stats(
    sales: DataFrame, keys: Sequence[str], totals: Mapping[str, Total] | None = None
) -> DataFrame:
    """Compute `total_sales`, `total_volume`, unrounded `mean` and `median`, and `totals` by key."""
    totals = totals or {}
    summary = summarize(
        sales,
        keys,
        {"median": Quantile("sale_amount")},
        {"volume": (F.sum, "sale_amount"), **totals},
    )
    return summary.select(
        *keys,
        col("row_count").alias("total_sales"),
        col("volume").cast(VOLUME).alias("total_volume"),
        exact_mean(col("volume"), col("row_count")).alias("mean"),
        to_exact_price(col("median")).alias("median"),
        *totals,
    )


def town_yearly_stats(silver: DataFrame) -> DataFrame:
    """Compute count, volume, price and assessment statistics for market sales by town and year."""
    stats = aggregate_price_stats(
        rename_period_columns(market_sales(silver)),
        schemas.TOWN_YEARLY_STATS.key,
        {
            "min_sale_price": (F.min, "sale_amount"),
            "max_sale_price": (F.max, "sale_amount"),
            "assessed_sum": (F.sum, "assessed_value"),
            "assessed_count": _count_non_null("assessed_value"),
            "ratio_sum": (F.sum, "sales_ratio"),
            "ratio_count": _count_non_null("sales_ratio"),
        },
    )
    mean_assessed = exact_mean(col("assessed_sum"), col("assessed_count"))
    return stats.select(
        "town",
        "year",
        "total_sales",
        col("total_volume").cast("decimal(18,2)"),
        col("mean").cast(MONEY).alias("avg_sale_price"),
        col("median").cast(MONEY).alias("median_sale_price"),
        "min_sale_price",
        "max_sale_price",
        mean_assessed.cast(MONEY).alias("avg_assessed_value"),
        try_divide("ratio_sum", "ratio_count").alias("avg_sales_ratio"),
    )


def town_year_totals(silver: DataFrame) -> DataFrame:
    """Compute only the key, `total_sales` and `total_volume` of `town_yearly_stats` in one pass."""
    return (
        rename_period_columns(market_sales(silver))
        .groupBy(*schemas.TOWN_YEARLY_STATS.key)
        .agg(
            count("*").alias("total_sales"),
            sum_amounts("sale_amount").alias("total_volume"),
        )
    )


def town_year_medians(silver: DataFrame) -> DataFrame:
    """Compute only the key and `median_sale_price` of `town_yearly_stats`, from fewer columns."""
    stats = aggregate_price_stats(
        rename_period_columns(market_sales(silver)), schemas.TOWN_YEARLY_STATS.key
    )
    return stats.select(
        "town", "year", col("median").cast(MONEY).alias("median_sale_price")
    )


def select_trend_sales(silver: DataFrame) -> DataFrame:
    """Select all priced sales for the trends, filling null residential types with a placeholder."""
    return rename_period_columns(priced(silver)).fillna(
        {"residential_type": NO_RESIDENTIAL_TYPE}
    )


def property_type_trends(silver: DataFrame, lag: Lag | None = "rows") -> DataFrame:
    """Compute quarterly prices by property and residential type. Growth is null if `lag=None`."""
    keys = schemas.PROPERTY_TYPE_TRENDS.key
    mean = col("mean").cast("double")
    window = Window.partitionBy("property_type", "residential_type").orderBy(
        period_number("year", "quarter", 4)
    )
    growth = (
        lit(None) if lag is None else pct_change(mean, _lag_value(mean, 4, window, lag))
    )
    return aggregate_price_stats(select_trend_sales(silver), keys).select(
        *keys,
        "total_sales",
        col("mean").cast(MONEY).alias("avg_price"),
        col("median").cast(MONEY).alias("median_price"),
        growth.cast("double").alias("price_growth_yoy"),
    )


def monthly_totals(
    silver: DataFrame, series_keys: Sequence[str] = ("property_type",)
) -> DataFrame:
    """Compute the count and exact sum of priced sales per series and month. Supports streaming."""
    return (
        rename_period_columns(priced(silver))
        .groupBy("year", "month", *series_keys)
        .agg(
            count("*").alias("sales_volume"),
            sum_amounts("sale_amount").alias("total_volume"),
        )
    )


def monthly_mean() -> Column:
    """Return the unrounded mean price for a row of `monthly_totals`."""
    return exact_mean(col("total_volume"), col("sales_volume"))


def base_prices(silver: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the base price (index = 100) per property type, with its month and sale counts."""
    return (
        monthly_totals(silver)
        .filter((col("year") == base_year) & col("property_type").isNotNull())
        .groupBy("property_type")
        .agg(
            count("*").cast("int").alias("base_months"),
            F.sum("sales_volume").alias("base_sales"),
            _base_price(base_year).alias("base_price"),
        )
    )


def with_price_index(
    monthly: DataFrame, base_year: int = BASE_YEAR, lag: Lag = "rows"
) -> DataFrame:
    """Add `avg_price`, `price_index`, `mom_change` and `yoy_change` to `monthly_totals`.

    The base price reuses the window needed for the changes, which avoids an extra join and scan.
    """
    window = Window.partitionBy("property_type").orderBy(
        period_number("year", "month", 12)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_price = _base_price(base_year).over(unbounded_window)
    index = col("price_index")
    return monthly.withColumns(
        {
            "avg_price": monthly_mean().cast(MONEY),
            "price_index": rebase(monthly_mean().cast("double"), base_price),
        }
    ).withColumns(
        {
            "mom_change": pct_change(index, _lag_value(index, 1, window, lag)),
            "yoy_change": pct_change(index, _lag_value(index, 12, window, lag)),
        }
    )


def monthly_price_index(
    silver: DataFrame, base_year: int = BASE_YEAR, lag: Lag = "rows"
) -> DataFrame:
    """Compute the monthly mean price index per property type; null without base year sales."""
    indexed = with_price_index(monthly_totals(silver), base_year, lag)
    return indexed.select(*schemas.MONTHLY_PRICE_INDEX.data_columns)


def market_summary(silver: DataFrame) -> DataFrame:
    """Return six market-wide metrics as `metric_name` and a variant `metric_value`.

    Prices and the sale count cover valid rows; the town count and the date range cover all rows.
    """
    stats_by_validity = summarize(
        silver,
        ["is_valid_sale"],
        {"median": Quantile("sale_amount")},
        {
            "volume": (F.sum, "sale_amount"),
            "prices": _count_non_null("sale_amount"),
            "earliest": (F.min, "date_recorded"),
            "latest": (F.max, "date_recorded"),
        },
    )
    town_count = silver.agg(count_distinct("town").alias("towns"))

    def get_valid_stat(column: str) -> Column:
        return F.max(when(col("is_valid_sale"), col(column)))

    numeric_metrics = {
        "total_sales": coalesce(get_valid_stat("row_count"), lit(0)),
        "total_volume_billions": F.round(
            get_valid_stat("volume").cast(VOLUME) / 10**9, 2
        ),
        "avg_sale_price": F.round(
            exact_mean(get_valid_stat("volume"), get_valid_stat("prices"))
        ),
        "median_sale_price": to_exact_price(get_valid_stat("median")),
        "total_towns": F.max("towns"),
    }
    date_range = struct(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    return (
        union_all([stats_by_validity, town_count])
        .agg(
            *[
                metric.cast("variant").alias(name)
                for name, metric in numeric_metrics.items()
            ],
            parse_json(to_json(date_range)).alias("date_range"),
        )
        .unpivot([], list(METRIC_NAMES), "metric_name", "metric_value")
    )


def typed_metrics(summary: DataFrame) -> DataFrame:
    """Flatten `market_summary` into typed columns for tools that do not support variants."""
    return summary.select(
        "metric_name",
        try_variant_get("metric_value", "$", _METRIC_NUMBER).alias("metric_number"),
        try_variant_get("metric_value", "$.earliest", "date").alias("earliest"),
        try_variant_get("metric_value", "$.latest", "date").alias("latest"),
    )


def _count_non_null(column: str) -> Total:
    return F.sum, col(column).isNotNull().cast("int")


def _base_price(base_year: int) -> Column:
    """Average the base year's monthly means, weighting each month equally."""
    return avg(when(col("year") == base_year, monthly_mean().cast("double")))


def _lag_value(value: Column, periods: int, window: WindowSpec, lag: Lag) -> Column:
    if lag == "rows":
        return F.lag(value, periods).over(window)
    if lag == "calendar":
        return lag_by_periods(value, periods, window)
    raise ValueError(f"lag must be 'rows' or 'calendar', not {lag!r}")
