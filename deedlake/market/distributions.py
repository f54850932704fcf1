"""Exact price distributions: rolling medians, subtotals, seasonality and outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, sequence, when

from deedlake import scratch
from deedlake.functions.calendar import period_number, split_period_number
from deedlake.functions.money import exact_mean, to_exact_price, round_to_cents
from deedlake.functions.parsing import parse_code
from deedlake.layers.gold import rename_period_columns
from deedlake.layers.silver import market_sales, priced
from deedlake.operators.quantiles import (
    Quantile,
    summarize,
    summarize_overlapping_groups,
)
from deedlake.operators.rows import null_safe_join
from deedlake.schemas import MONEY, VOLUME

MIN_PEERS = 5
IQR_MULTIPLIER = Decimal("1.5")

_VOLUME_AGGREGATE = {"volume": (F.sum, "sale_amount")}


def rolling_town_median(silver: DataFrame, months: int = 12) -> DataFrame:
    """Compute sale count, volume and median price over the trailing `months`.

    Returns one row per town and month with market sales.
    """
    sales = market_sales(silver).withColumn(
        "sold_in", period_number("sale_year", "sale_month", 12)
    )

    def explode_windows(cells: DataFrame) -> DataFrame:
        window_ends = sequence("sold_in", col("sold_in") + months - 1)
        return cells.withColumn("period", explode(window_ends))

    keys = ["town", "period"]
    window_stats = summarize_overlapping_groups(
        sales,
        ["town", "sold_in"],
        explode_windows,
        keys,
        "sale_amount",
        _VOLUME_AGGREGATE,
    )
    months_with_sales = sales.groupBy("town", col("sold_in").alias("period")).count()
    return window_stats.join(months_with_sales, keys).select(
        "town",
        *split_period_number(col("period"), "month", 12),
        col("count").alias("month_sales"),
        col("row_count").alias("window_sales"),
        col("volume").cast(VOLUME).alias("window_volume"),
        round_to_cents(col("median")).alias("window_median"),
    )


def market_cube(silver: DataFrame) -> DataFrame:
    """Compute price statistics for every grouping set of town, property type and year.

    `rollup_level` is Spark's grouping id bitmask: 4 if town is rolled up, 2 for property type and 1
    for year.
    """
    grouping_bits = {"town": 4, "property_type": 2, "year": 1}
    level = col("rollup_level")
    group_keys = {
        f"group_{key}": when(level.bitwiseAND(bit) == 0, col(key))
        for key, bit in grouping_bits.items()
    }

    def explode_rollup_levels(cells: DataFrame) -> DataFrame:
        levels = sequence(lit(0), lit(sum(grouping_bits.values())))
        return cells.withColumn("rollup_level", explode(levels)).withColumns(group_keys)

    sales = rename_period_columns(priced(silver))
    keys = ["rollup_level", *group_keys]
    group_stats = summarize_overlapping_groups(
        sales,
        list(grouping_bits),
        explode_rollup_levels,
        keys,
        "sale_amount",
        _VOLUME_AGGREGATE,
    )
    return group_stats.select(
        level,
        *[col(f"group_{key}").alias(key) for key in grouping_bits],
        col("row_count").alias("total_sales"),
        col("volume").cast(VOLUME).alias("total_volume"),
        exact_mean(col("volume"), col("row_count")).cast(MONEY).alias("avg_price"),
        round_to_cents(col("median")).alias("median_price"),
    )


def seasonal_pattern(silver: DataFrame) -> DataFrame:
    """Compute seasonal factors for sale count and median price by property type and month."""
    sales = rename_period_columns(priced(silver)).filter(
        col("property_type").isNotNull()
    )
    # Duplicate each sale with a null month to compute monthly and annual medians together.
    exploded_sales = sales.withColumn("month", explode(array("month", lit(None))))
    keys = ["property_type", "year", "month"]
    medians = summarize(exploded_sales, keys, {"median": Quantile("sale_amount")})

    is_annual_row = col("month").isNull()
    year_median = F.max(when(is_annual_row, col("median"))).over(
        Window.partitionBy("property_type", "year")
    )
    type_sales = F.sum("total_sales").over(Window.partitionBy("property_type"))
    return (
        medians.repartition("property_type")
        .withColumn("relative_price", col("median") / year_median)
        .filter(~is_annual_row)
        .groupBy("property_type", "month")
        .agg(
            F.sum("row_count").alias("total_sales"),
            count("*").cast("int").alias("years_seen"),
            avg("relative_price").alias("price_factor"),
        )
        .select(
            "property_type",
            "month",
            "total_sales",
            "years_seen",
            (col("total_sales") * 12 / type_sales).alias("volume_factor"),
            "price_factor",
        )
    )


def price_outliers(silver: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return market sales priced outside Tukey's fences for their town, property type and year."""
    peer_keys = ["town", "property_type", "sale_year"]
    sales = market_sales(silver).select("serial_number", *peer_keys, "sale_amount")
    quartiles = {
        "q1": Quantile("sale_amount", 0.25),
        "q3": Quantile("sale_amount", 0.75),
    }
    peer_stats = (
        summarize(sales, peer_keys, quartiles)
        .filter(col("row_count") >= min_peers)
        .select(
            *peer_keys,
            col("row_count").alias("peer_count"),
            *[to_exact_price(col(name)).alias(name) for name in quartiles],
        )
    )
    amount = col("sale_amount")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = (q3 - q1) * lit(IQR_MULTIPLIER)
    outlier_side = when(amount > q3 + iqr_margin, "high").when(
        amount < q1 - iqr_margin, "low"
    )
    return (
        null_safe_join(sales, scratch.lookup(peer_stats), peer_keys)
        .withColumn("side", outlier_side)
        .filter(col("side").isNotNull())
    )


def non_use_code_discounts(silver: DataFrame, town_stats: DataFrame) -> DataFrame:
    """Compute the sales share and price relative to the town median per non-use code and year."""
    sales = rename_period_columns(priced(silver))
    medians = town_stats.select("town", "year", col("median_sale_price").cast("double"))
    non_market_sales = (
        sales.filter("NOT is_arms_length")
        .join(scratch.lookup(medians), ["town", "year"], "left")
        .select(
            parse_code(col("non_use_code")).alias("code_no"),
            "year",
            (col("sale_amount") / col("median_sale_price")).alias("relative_price"),
        )
    )
    code_stats = summarize(
        non_market_sales,
        ["code_no", "year"],
        {"median_relative_price": Quantile("relative_price")},
        {"compared_sales": (F.sum, col("relative_price").isNotNull().cast("int"))},
    )
    return code_stats.join(sales.groupBy("year").count(), "year").select(
        "code_no",
        "year",
        col("row_count").alias("total_sales"),
        (col("row_count") * 100 / col("count")).alias("share_pct"),
        "compared_sales",
        "median_relative_price",
    )
