"""Detect rare spelling variants that split a town's statistics across multiple groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from deedlake import scratch
from deedlake.operators.similar_names import fuzzy_join_names

MIN_FREQUENCY_RATIO = 20


def town_variants(silver: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO) -> DataFrame:
    """Match town names to one within two edits that is at least `min_ratio` times as frequent.

    The suggestion has the smallest edit distance, with ties broken by highest frequency, then name.
    """
    town_counts = scratch.materialize(
        silver.filter("town != ''")
        .groupBy("town")
        .agg(count("*").alias("record_count"))
    )
    frequent_towns = town_counts.filter(col("record_count") >= min_ratio).select(
        col("town").alias("suggested_town"),
        col("record_count").alias("suggested_count"),
    )
    suggestion = struct("suggested_town", "suggested_count", "edit_distance")
    sort_key = struct("edit_distance", -col("suggested_count"), "suggested_town")
    return (
        fuzzy_join_names(town_counts, "town", frequent_towns, "suggested_town")
        .filter(col("town") != col("suggested_town"))
        .filter(col("suggested_count") >= col("record_count") * min_ratio)
        .groupBy("town", "record_count")
        .agg(min_by(suggestion, sort_key).alias("best"))
        .select("town", "record_count", "best.*")
    )
