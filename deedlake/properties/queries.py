"""Run the property analyses on the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.layers.extracts import read_silver, materialize_silver
from deedlake.layers.silver import priced
from deedlake.properties import comparables, locations, resales


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale of a property with its previous sale."""
    return resales.repeat_sale_pairs(read_silver(spark, data_dir))


def resale_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of resale within 1, 2, 5, 10 and 20 years for each town."""
    return resales.resale_survival(read_silver(spark, data_dir))


def double_filed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate filings of the same sale."""
    columns = ("serial_number", "town", "address", "date_recorded")
    return resales.double_filed_sales(
        materialize_silver(spark, data_dir, *columns, only=priced)
    )


def package_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely multi-lot transactions and the amount by which they overstate sales volume."""
    return resales.package_sales(read_silver(spark, data_dir))


def misplaced_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose coordinates are malformed or far from their town."""
    return locations.misplaced_locations(read_silver(spark, data_dir))


def property_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group address variants by shared coordinates."""
    return locations.identity_groups(read_silver(spark, data_dir))


def nearest_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each geocoded sale from its five nearest recent comparables."""
    return comparables.nearest_comparables(read_silver(spark, data_dir))
