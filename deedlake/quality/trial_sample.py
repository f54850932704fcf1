"""Build a small, reproducible sample of bronze for testing changes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions.text import filing_key, standardize
from deedlake.operators.key_sets import KeySet
from deedlake.operators.rows import null_safe_join, repeat_rows_with_index
from deedlake.schemas import BRONZE, Table
from deedlake.sources.lake import Lake

TRIAL_EXTRACT = Table(
    "bronze", "raw_sales_trial", "A sample of bronze, by town", BRONZE.fields
)

FRACTION = 0.01
SEED = 20_010_101
_BINS_PER_LOG_UNIT = 256
_STRATUM_KEYS = ["stratum_town"]


def stratified_sample(
    bronze: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample exactly `fraction` of each town's rows, rounded up so every town is represented.

    Adds `stratum_town` and `stratum_rows`. Each row gets a pseudo-random key hashed from its sale
    fields and duplicate index, and the lowest keys are selected. Duplicates are therefore sampled
    independently, and the same filings are selected after bronze is reloaded.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    keyed_filings = bronze.select("*", filing_key())
    grouped_filings = keyed_filings.groupBy(
        standardize("town").alias("stratum_town"), "filing_key"
    )
    indexed_filings = repeat_rows_with_index(
        grouped_filings.agg(count("*").alias("copy")), "copy"
    )
    sampled_keys = scratch.materialize_with_metrics(
        _select_lowest_random_keys(scratch.materialize(indexed_filings), fraction, seed)
    )

    # Duplicates may differ in their audit columns, which determine their index order.
    last_copy_index = F.sum("count").over(
        Window.partitionBy("filing_key").orderBy(*bronze.columns)
    )
    variant_counts = (
        KeySet(sampled_keys, "filing_key")
        .matches(keyed_filings)
        .groupBy(*keyed_filings.columns)
        .count()
    )
    return (
        variant_counts.withColumn("last_copy", last_copy_index)
        .join(sampled_keys.lookup, "filing_key")
        .filter("copy BETWEEN last_copy - count + 1 AND last_copy")
        .select(*_STRATUM_KEYS, "stratum_rows", *bronze.columns)
    )


def store_trial_extract(
    lake: Lake, bronze: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Write a `stratified_sample` in the bronze schema and return it with its stratum columns."""
    sample = scratch.materialize(stratified_sample(bronze, fraction, seed))
    lake.replace(TRIAL_EXTRACT, sample)
    return sample


def _select_lowest_random_keys(
    indexed_filings: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Select the lowest random keys per stratum, using a histogram to sort only candidate bins."""
    random_key = shiftrightunsigned(xxhash64(lit(seed), "filing_key", "copy"), 1)
    binned = indexed_filings.withColumns(
        {"ticket": random_key, "bin": floor(log1p(random_key) * _BINS_PER_LOG_UNIT)}
    )
    exact_fraction = Fraction(str(fraction))
    sample_size = expr(
        f"(stratum_rows * {exact_fraction.numerator} - 1) div {exact_fraction.denominator} + 1"
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    preceding_count = F.sum("bin_rows").over(stratum_window.orderBy("bin")) - col(
        "bin_rows"
    )
    candidate_bins = (
        binned.groupBy(*_STRATUM_KEYS, "bin")
        .agg(count("*").alias("bin_rows"))
        .withColumn("stratum_rows", F.sum("bin_rows").over(stratum_window))
        .withColumn("places", sample_size - preceding_count)
        .filter("places > 0")
    )
    candidates = null_safe_join(
        binned, scratch.lookup(candidate_bins), [*_STRATUM_KEYS, "bin"]
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*_STRATUM_KEYS, "bin").orderBy("ticket")
    )
    return (
        candidates.withColumn("place", rank_in_bin)
        .filter("place <= places")
        .select(*_STRATUM_KEYS, "stratum_rows", "filing_key", "copy")
    )
