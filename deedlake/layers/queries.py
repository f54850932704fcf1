"""Standard reports that run directly on the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.layers import gold, reports
from deedlake.layers.extracts import silver_for_town_stats, read_silver
from deedlake.sources import datasets


def bronze_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count and the five most frequent raw town values."""
    return reports.load_check(datasets.raw_sales(spark, data_dir))


def silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and valid records in the silver table."""
    return reports.silver_counts(read_silver(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver table's record counts, mean quality score and date range."""
    return reports.quality_summary(read_silver(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows by quality tier."""
    return reports.quality_distribution(read_silver(spark, data_dir))


def invalid_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid silver rows by failure reason."""
    return reports.invalid_reasons(read_silver(spark, data_dir))


def top_towns_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten towns with the most valid sales."""
    return reports.top_towns_by_sales(read_silver(spark, data_dir))


def top_towns_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten towns with the highest mean sale price in the report year."""
    silver = silver_for_town_stats(spark, data_dir, reports.REPORT_YEAR)
    return reports.top_towns_by_price(gold.town_yearly_stats(silver))


def property_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean price of valid sales by property type."""
    return reports.property_type_distribution(read_silver(spark, data_dir))


def index_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property type's monthly index base price, with the months and sales used."""
    return gold.base_prices(read_silver(spark, data_dir))
