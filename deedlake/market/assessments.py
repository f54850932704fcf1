"""Assessment ratio studies comparing each town's assessed values with sale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from deedlake import scratch
from deedlake.functions.calendar import lag_by_periods
from deedlake.functions.money import to_exact_price
from deedlake.layers.gold import rename_period_columns
from deedlake.layers.silver import market_sales
from deedlake.operators.clipping import sigma_clip
from deedlake.operators.quantiles import Quantile, summarize

MIN_SALES_FOR_BANDS = 8
MIN_SALES_FOR_CHANGE = 10
REVALUATION_JUMP = 0.1


def ratio_study(silver: DataFrame) -> DataFrame:
    """Compute standard assessment quality metrics per town and list year.

    The median ratio is the assessment level, and `dispersion` is the coefficient of dispersion.
    A `price_differential` above 1 indicates regressivity: low-priced properties are assessed at
    higher ratios than high-priced ones.
    """
    sales = _with_assessment_ratio(silver)
    keys = ["town", "list_year"]
    ratio = col("ratio")
    median = col("median_ratio")
    medians = summarize(sales, keys, {"median_ratio": Quantile("ratio")}).drop(
        "row_count"
    )
    return (
        sales.join(scratch.lookup(medians), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("total_sales"),
            F.max(median).alias("median_ratio"),
            avg(ratio).alias("mean_ratio"),
            (F.sum("assessed_value") / F.sum("sale_amount").cast("double")).alias(
                "weighted_ratio"
            ),
            (avg(F.abs(ratio - median) / median) * 100).alias("dispersion"),
        )
        .withColumn("price_differential", col("mean_ratio") / col("weighted_ratio"))
    )


def revaluation_years(
    silver: DataFrame,
    min_sales: int = MIN_SALES_FOR_CHANGE,
    threshold: float = REVALUATION_JUMP,
) -> DataFrame:
    """Flag the list years in which a town's assessed values changed sharply relative to prices.

    Rising prices lower the median ratio in all towns, while a revaluation affects only one. Each
    town's year-over-year `ratio_change` is therefore divided by the median change across towns and
    flagged if the result differs from 1 by more than `threshold`. A change is computed only when
    both years have at least `min_sales` sales.
    """
    medians = summarize(
        _with_assessment_ratio(silver),
        ["town", "list_year"],
        {"median_ratio": Quantile("ratio")},
    ).withColumnRenamed("row_count", "total_sales")
    reliable_ratio = when(col("total_sales") >= min_sales, col("median_ratio"))
    town_window = Window.partitionBy("town").orderBy(col("list_year").cast("bigint"))
    town_changes = scratch.materialize(
        medians.withColumn(
            "ratio_change",
            reliable_ratio / lag_by_periods(reliable_ratio, 1, town_window),
        )
    )
    market_changes = summarize(
        town_changes, ["list_year"], {"market_change": Quantile("ratio_change")}
    )
    relative_change = col("ratio_change") / col("market_change")
    return town_changes.join(market_changes, "list_year").select(
        *town_changes.columns,
        "market_change",
        relative_change.alias("assessment_jump"),
        (F.abs(relative_change - 1) > threshold).alias("is_revaluation"),
    )


def ratio_by_price_band(
    silver: DataFrame, min_sales: int = MIN_SALES_FOR_BANDS
) -> DataFrame:
    """Compute the median relative assessment ratio per list year and price quartile (1 is lowest).

    Each sale's `price_band` and relative ratio are computed within its town, so towns with
    different prices and assessment levels can be pooled. Uniform assessment gives 1 in every band.
    """
    sales = _with_assessment_ratio(silver)
    keys = ["town", "list_year"]
    quartiles = {
        f"q{number}": Quantile("sale_amount", number / 4) for number in (1, 2, 3)
    }
    town_stats = summarize(
        sales, keys, {**quartiles, "median_ratio": Quantile("ratio")}
    )
    above_quartile_flags = [
        (col("sale_amount") > to_exact_price(col(name))).cast("int")
        for name in quartiles
    ]
    banded_sales = sales.join(
        scratch.lookup(town_stats.filter(col("row_count") >= min_sales)), keys
    ).select(
        "list_year",
        (sum(above_quartile_flags) + 1).alias("price_band"),
        (col("ratio") / col("median_ratio")).alias("relative_ratio"),
    )
    return summarize(
        banded_sales,
        ["list_year", "price_band"],
        {"median_relative_ratio": Quantile("relative_ratio")},
    ).withColumnRenamed("row_count", "total_sales")


def trimmed_sales_ratio(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean reported ratio per town and year, before and after sigma clipping.

    Clipping removes outliers such as data entry errors.
    """
    ratios = rename_period_columns(market_sales(silver)).filter("sales_ratio > 0")
    return sigma_clip(ratios, ["town", "year"], "sales_ratio", sigmas).select(
        "town",
        "year",
        col("count").alias("total_sales"),
        col("mean").alias("raw_mean"),
        col("kept_count").alias("kept_sales"),
        col("kept_mean").alias("trimmed_mean"),
        col("passes").alias("rounds"),
    )


def _with_assessment_ratio(silver: DataFrame) -> DataFrame:
    """Return assessed market sales with `ratio` recomputed, since reported ratios can be stale."""
    return (
        market_sales(silver)
        .filter("assessed_value > 0 AND list_year IS NOT NULL")
        .withColumn("ratio", expr("double(assessed_value) / double(sale_amount)"))
    )
