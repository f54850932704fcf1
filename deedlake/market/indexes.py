"""Gap-filled, town-level, mix-adjusted and repeat-sales variants of the gold price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lead,
    lit,
    log,
    quarter,
    sequence,
    struct,
    when,
)

from deedlake.functions.calendar import (
    period_number,
    split_period_number,
    lag_by_periods,
)
from deedlake.functions.money import pct_change, rebase
from deedlake.layers import gold
from deedlake.layers.gold import BASE_YEAR
from deedlake.layers.silver import market_sales
from deedlake.operators.period_effects import fit_period_effects
from deedlake.schemas import MONEY, MONTHLY_PRICE_INDEX, PROPERTY_TYPE_TRENDS


def calendar_trends(silver: DataFrame) -> DataFrame:
    """Compute quarterly trends with year-over-year growth by calendar quarter."""
    return gold.drop_null_keys(
        gold.property_type_trends(silver, "calendar"), PROPERTY_TYPE_TRENDS
    )


def calendar_index(silver: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute the gap-filled monthly index with calendar-based monthly and yearly changes.

    Months without sales have a forward-filled index, `is_filled` set to true and null changes.
    """
    monthly = gold.drop_null_keys(gold.monthly_totals(silver), MONTHLY_PRICE_INDEX)
    sale_period = period_number("year", "month", 12)
    next_sale_period = lead(sale_period).over(
        Window.partitionBy("property_type").orderBy(sale_period)
    )
    has_sales = col("period") == col("sold_in")
    return (
        gold.with_price_index(monthly, base_year, lag="calendar")
        .withColumns(
            {
                "sold_in": sale_period,
                "carried_to": coalesce(next_sale_period - 1, sale_period),
            }
        )
        .withColumn("period", explode(sequence("sold_in", "carried_to")))
        .select(
            "property_type",
            *split_period_number(col("period"), "month", 12),
            when(has_sales, col("sales_volume")).otherwise(0).alias("sales_volume"),
            "price_index",
            (~has_sales).alias("is_filled"),
            when(has_sales, col("mom_change")).alias("mom_change"),
            when(has_sales, col("yoy_change")).alias("yoy_change"),
        )
    )


def town_index(silver: DataFrame, first_base_year: int = BASE_YEAR) -> DataFrame:
    """Compute a monthly price index per town and property type.

    Each series is rebased to its first year with sales in or after `first_base_year`.
    """
    keys = ("town", "property_type")
    monthly = gold.monthly_totals(silver, keys).filter(col("property_type").isNotNull())
    series_window = Window.partitionBy(*keys).orderBy(
        period_number("year", "month", 12)
    )
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    year, mean = col("year"), col("mean")
    base_price = avg(when(year == col("base_year"), mean)).over(unbounded_window)
    return monthly.withColumns(
        {
            "mean": gold.monthly_mean().cast("double"),
            "base_year": F.min(when(year >= first_base_year, year)).over(
                unbounded_window
            ),
        }
    ).select(
        *keys,
        "year",
        "month",
        "sales_volume",
        gold.monthly_mean().cast(MONEY).alias("avg_price"),
        "base_year",
        rebase(mean, base_price).alias("price_index"),
        pct_change(mean, lag_by_periods(mean, 12, series_window)).alias("yoy_change"),
    )


def mix_adjusted_index(
    silver: DataFrame, first_base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute a market-wide monthly index that controls for the mix of towns and property types.

    The index is the month effect from a least-squares fit of log price on month and market segment.
    """
    segment_keys = ["town", "property_type", "residential_type"]
    cells = (
        market_sales(silver)
        .groupBy(
            *segment_keys, period_number("sale_year", "sale_month", 12).alias("period")
        )
        .agg(count("*").alias("weight"), F.sum(log("sale_amount")).alias("total"))
    )
    effects = fit_period_effects(cells, segment_keys, first_base_year * 12)
    return _effects_to_index(effects, "month", 12, "sales_volume")


def repeat_sales_index(pairs: DataFrame, first_base_year: int = BASE_YEAR) -> DataFrame:
    """Compute a quarterly repeat-sales index (Bailey, Muth and Nourse, 1963).

    `pairs` is the output of `deedlake.properties.resales.repeat_sale_pairs`. Regressing a pair's
    log return on its two quarters is equivalent to observing 0 in the first and the log return in
    the second, with a fixed effect per pair. Pairs with the same two quarters can share that effect.
    """
    purchase_quarter, sale_quarter = (
        F.year(date_col) * 4 + quarter(date_col) - 1
        for date_col in ("prior_date", "date_recorded")
    )
    holding_periods = (
        pairs.groupBy(purchase_quarter.alias("bought"), sale_quarter.alias("sold"))
        .agg(
            count("*").alias("weight"),
            F.sum(log("sale_amount") - log("prior_amount")).alias("gain"),
        )
        .filter("bought != sold")
    )
    observations = array(
        struct(col("bought").alias("period"), lit(0.0).alias("total")),
        struct(col("sold").alias("period"), col("gain").alias("total")),
    )
    cells = holding_periods.select("bought", "sold", "weight", inline(observations))
    effects = fit_period_effects(cells, ["bought", "sold"], first_base_year * 4)
    return _effects_to_index(effects, "quarter", 4, "pair_count")


def _effects_to_index(
    effects: DataFrame, period_col: str, periods_per_year: int, count_col: str
) -> DataFrame:
    return effects.select(
        *split_period_number(col("period"), period_col, periods_per_year),
        col("weight").alias(count_col),
        (exp("effect") * 100).alias("price_index"),
    )
