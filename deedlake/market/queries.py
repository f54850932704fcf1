"""Entry points that run the market analyses on the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.layers import gold
from deedlake.layers.extracts import silver_for_trends, read_silver, materialize_silver
from deedlake.layers.silver import market_sales, priced
from deedlake.market import assessments, distributions, indexes, rankings, sketches
from deedlake.properties.resales import repeat_sale_pairs

_ASSESSMENT_COLUMNS = ("town", "list_year", "assessed_value")


def trends_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly trends with year-over-year growth by calendar quarter."""
    return indexes.calendar_trends(silver_for_trends(spark, data_dir))


def price_index_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap-filled monthly price index."""
    return indexes.calendar_index(read_silver(spark, data_dir))


def town_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per town and property type."""
    return indexes.town_index(read_silver(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index."""
    return indexes.repeat_sales_index(repeat_sale_pairs(read_silver(spark, data_dir)))


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for the mix of towns and property types."""
    return indexes.mix_adjusted_index(read_silver(spark, data_dir))


def town_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by median price growth for each year."""
    silver = materialize_silver(spark, data_dir, "town", "sale_year", only=market_sales)
    return rankings.growth_ranking(gold.town_year_medians(silver))


def rolling_town_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's exact median price over the trailing twelve months."""
    silver = materialize_silver(
        spark, data_dir, "town", "sale_year", "sale_month", only=market_sales
    )
    return distributions.rolling_town_median(silver)


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for every grouping set of town, property type and year."""
    silver = materialize_silver(
        spark, data_dir, "town", "property_type", "sale_year", only=priced
    )
    return distributions.market_cube(silver)


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal factors for sale count and price per property type."""
    silver = materialize_silver(
        spark, data_dir, "property_type", "sale_year", "sale_month", only=priced
    )
    return distributions.seasonal_pattern(silver)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose prices are outliers within their peer group."""
    columns = ("serial_number", "town", "property_type", "sale_year")
    return distributions.price_outliers(
        materialize_silver(spark, data_dir, *columns, only=market_sales)
    )


def non_use_code_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and relative price of non-market sales by non-use code."""
    silver = materialize_silver(
        spark, data_dir, "town", "sale_year", "non_use_code", only=priced
    )
    return distributions.non_use_code_discounts(silver, gold.town_year_medians(silver))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assessment level and uniformity per town and list year."""
    silver = materialize_silver(
        spark, data_dir, *_ASSESSMENT_COLUMNS, only=market_sales
    )
    return assessments.ratio_study(silver)


def revaluation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the list years in which each town revalued its properties."""
    silver = materialize_silver(
        spark, data_dir, *_ASSESSMENT_COLUMNS, only=market_sales
    )
    return assessments.revaluation_years(silver)


def assessment_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assessment ratios across price bands to measure regressivity per list year."""
    silver = materialize_silver(
        spark, data_dir, *_ASSESSMENT_COLUMNS, only=market_sales
    )
    return assessments.ratio_by_price_band(silver)


def trimmed_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported ratio per town and year, excluding outliers."""
    silver = materialize_silver(
        spark, data_dir, "town", "sale_year", "sales_ratio", only=market_sales
    )
    return assessments.trimmed_sales_ratio(silver)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per town, per year and overall."""
    return sketches.price_quantiles(read_silver(spark, data_dir))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties sold per town, per year and overall."""
    return sketches.distinct_properties(read_silver(spark, data_dir))
