"""Queries that train and apply the models on a data directory's extracts. Accuracy is logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.layers.extracts import read_silver, materialize_silver
from deedlake.layers.silver import market_sales
from deedlake.models.non_market_risk import score_sales
from deedlake.models.property_type import impute_types
from deedlake.models.remark_themes import discover_themes
from deedlake.models.sale_price import estimate_prices
from deedlake.models.sales_forecast import forecast_monthly_sales
from deedlake.models.town_segments import segment_towns


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the latest year's market sales."""
    type_columns = ("property_type", "residential_type")
    columns = (
        "serial_number",
        "town",
        "date_recorded",
        "sale_year",
        "assessed_value",
        *type_columns,
    )
    return estimate_prices(
        materialize_silver(spark, data_dir, *columns, only=market_sales)
    ).rows


def non_arms_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent sales by the probability that they were not at arm's length."""
    return score_sales(read_silver(spark, data_dir)).rows


def property_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict property types for unlabelled and holdout rows."""
    columns = (
        "serial_number",
        "town",
        "address",
        "property_type",
        "sale_year",
        "assessed_value",
    )
    return impute_types(materialize_silver(spark, data_dir, *columns)).rows


def town_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towns into four market segments."""
    return segment_towns(
        materialize_silver(spark, data_dir, "town", "property_type", only=market_sales)
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly sales counts for each town."""
    return forecast_monthly_sales(read_silver(spark, data_dir))


def remark_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring remark themes with their non-use code and price statistics."""
    return discover_themes(read_silver(spark, data_dir))
