"""Approximate aggregates at four grains, computed in a single scan of silver.

A fixed-size sketch is built per town and year, then merged to the town, year and overall grains.
Each sale is read once, and no group is ever held in memory in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from deedlake.functions.text import address_key
from deedlake.layers.gold import rename_period_columns
from deedlake.layers.silver import market_sales, filter_valid_sales
from deedlake.schemas import MONEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A KLL sketch of this size has a rank error below 0.25% with 99% confidence.
_KLL_SIZE = 1024
# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14
# Indexed by Spark's grouping ID for a cube over town and year.
_GRAINS = ["town_year", "town", "year", "all"]


def price_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 market sale prices. Each quantile is an observed price."""
    cents = (col("sale_amount") * 100).cast("bigint")
    sketches = _aggregate_all_grains(
        market_sales(silver),
        kll_sketch_agg_bigint(cents, _KLL_SIZE),
        lambda sketch: kll_merge_agg_bigint(sketch, _KLL_SIZE),
    )
    quantile_cols = {
        name: (kll_sketch_get_quantile_bigint("sketch", lit(fraction)) / 100).cast(
            MONEY
        )
        for name, fraction in QUANTILES.items()
    }
    return sketches.withColumns(quantile_cols).drop("sketch")


def distinct_properties(silver: DataFrame) -> DataFrame:
    """Estimate the number of distinct properties among valid sales that have an address."""
    property_hash = xxhash64("town", address_key(col("address")))
    sketches = _aggregate_all_grains(
        filter_valid_sales(silver).filter("address != ''"),
        hll_sketch_agg(property_hash, _HLL_LOG_REGISTERS),
        hll_union_agg,
    )
    return sketches.withColumn("property_count", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _aggregate_all_grains(
    sales: DataFrame, sketch_agg: Column, merge_agg: Callable[[str], Column]
) -> DataFrame:
    return (
        rename_period_columns(sales)
        .groupBy("town", "year")
        .agg(count("*").alias("total_sales"), sketch_agg.alias("sketch"))
        .cube("town", "year")
        .agg(
            lit(_GRAINS)[grouping_id().cast("int")].alias("grain"),
            F.sum("total_sales").alias("total_sales"),
            merge_agg("sketch").alias("sketch"),
        )
        .select("grain", "town", "year", "total_sales", "sketch")
    )
