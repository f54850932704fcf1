"""Sigma clipping: iteratively remove outliers from each group until convergence.

A group's retained values always lie in one interval, so its only state is a pair of bounds. Large
groups need one distributed aggregation per pass. Once a group is small enough to collect into an
array, its remaining passes run in a single task.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    pandas_udf,
    stddev_samp,
)

from deedlake import scratch
from deedlake.operators.kernels import clip
from deedlake.operators.rows import null_safe_join, union_all

MAX_VALUES_IN_ARRAY = 100_000


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float
) -> DataFrame:
    """Return each group's `count` and `mean`, plus `kept_count` and `kept_mean` after clipping.

    Each pass removes all values more than `sigmas` sample standard deviations from the mean.
    `passes` is the number of passes that removed at least one value.
    """
    if sigmas < 1:
        raise ValueError(
            f"Fewer than one standard deviation could remove every value: {sigmas}"
        )
    value = col("value")
    values_df = df.select(*keys, col(column).cast("double").alias("value")).dropna(
        subset="value"
    )

    pass_results, remaining_df = [], values_df
    for passes in itertools.count():
        stats = _run_clipping_pass(remaining_df, keys, sigmas)
        pass_results.append(
            stats.rows.select(*keys, "count", "mean", lit(passes).alias("passes"))
        )
        remaining_df = (
            null_safe_join(values_df, stats.lookup.where("is_clipped"), keys)
            .where(value.between(col("least"), col("greatest")))
            .where(F.abs(value - col("mean")) <= col("reach"))
        )
        if stats.metrics["small"]:
            small_groups_df = remaining_df.where("is_small")
            pass_results.append(
                _clip_collected_groups(small_groups_df, keys, sigmas, passes + 1)
            )
        if not stats.metrics["large"]:
            break
        remaining_df = remaining_df.where("NOT is_small")

    return (
        union_all(pass_results)
        .groupBy(*keys)
        .agg(
            F.max("count").alias("count"),
            min_by("mean", "passes").alias("mean"),
            F.min("count").alias("kept_count"),
            max_by("mean", "passes").alias("kept_mean"),
            F.max("passes").alias("passes"),
        )
    )


def _run_clipping_pass(
    values_df: DataFrame, keys: Sequence[str], sigmas: float
) -> scratch.MaterializedTable:
    """Compute statistics over each group's remaining values and flag groups with outliers."""
    group_stats = values_df.groupBy(*keys).agg(
        count("*").alias("count"),
        avg("value").alias("mean"),
        (stddev_samp("value") * sigmas).alias("reach"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    flagged_df = group_stats.withColumns(
        {
            "is_clipped": expr(
                "least < greatest AND (mean - least > reach OR greatest - mean > reach)"
            ),
            "is_small": col("count") <= MAX_VALUES_IN_ARRAY,
        }
    )
    return scratch.materialize_with_metrics(
        flagged_df,
        small=expr("count_if(is_clipped AND is_small)"),
        large=expr("count_if(is_clipped AND NOT is_small)"),
    )


def _clip_collected_groups(
    values_df: DataFrame, keys: Sequence[str], sigmas: float, completed_passes: int
) -> DataFrame:
    @pandas_udf("count bigint, mean double, passes int")
    def clip_groups(groups: pd.Series) -> pd.DataFrame:
        results = [clip(group, sigmas) for group in groups]
        return pd.DataFrame(results, columns=["count", "mean", "passes"])

    return (
        values_df.groupBy(*keys)
        .agg(collect_list("value").alias("values"))
        .select(*keys, clip_groups("values").alias("outcome"))
        .select(*keys, "outcome.*")
        .withColumn("passes", col("passes") + completed_passes)
    )
