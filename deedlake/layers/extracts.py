"""Build silver rows from a data directory, for queries that run without a lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedlake import scratch
from deedlake.layers.silver import market_sales, priced, to_silver
from deedlake.sources import datasets

# Columns required by `filter_valid_sales`, `priced` and `market_sales`.
_FILTER_COLUMNS = ("sale_amount", "is_valid_sale", "is_arms_length")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bronze extract into silver lazily, for single-pass computations."""
    return to_silver(datasets.raw_sales(spark, data_dir))


def materialize_silver(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    only: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Materialize the sale amount, flags and `columns` of silver for repeated reads.

    Parsing bronze text costs about ten times as much as scanning the typed columns. Use `only` to
    filter out rows that the downstream computation would drop anyway.
    """
    silver = read_silver(spark, data_dir)
    filtered = only(silver) if only else silver
    return scratch.materialize(filtered.select(*_FILTER_COLUMNS, *columns))


def silver_for_town_stats(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Materialize the silver input for the town statistics, optionally for a single year."""

    def filter_sales(silver: DataFrame) -> DataFrame:
        sales = market_sales(silver)
        return sales if year is None else sales.filter(sales.sale_year == year)

    columns = ("town", "sale_year", "assessed_value", "sales_ratio")
    return materialize_silver(spark, data_dir, *columns, only=filter_sales)


def silver_for_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the silver input for the quarterly trends."""
    columns = ("property_type", "residential_type", "sale_year", "sale_quarter")
    return materialize_silver(spark, data_dir, *columns, only=priced)
