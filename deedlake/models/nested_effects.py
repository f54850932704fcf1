"""Regression with year and nested group effects, fitted from a single aggregation of the input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from deedlake import scratch
from deedlake.functions.literals import number_array
from deedlake.operators.rows import null_safe_join

# Prior strength: with this many recent rows, a group's mean is weighted equally with its parent's.
PRIOR_ROWS = 5.0
HALF_LIFE_YEARS = 6.0


@dataclass(frozen=True)
class NestedEffectsModel:
    """Additive model of the form `target = year level + group effect`.

    Groups are nested: the first column, then the first two, and so on. Each effect is the
    recency-weighted mean residual, shrunk towards the parent group's effect, so small or unseen
    groups fall back to their parent. Years after the training range use the last year's level.
    """

    year: str
    level: Column
    groups: Sequence[str]
    residuals: list[DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, year: str, groups: Sequence[str]
    ) -> NestedEffectsModel:
        """Fit the model on rows with a non-null target and year."""
        group_stats = scratch.materialize(
            df.filter(target.isNotNull() & col(year).isNotNull())
            .groupBy(year, *groups)
            .agg(count("*").alias("_rows"), F.sum(target).alias("_total"))
        )
        yearly_stats = sorted(
            group_stats.groupBy(year).agg(F.sum("_rows"), F.sum("_total")).collect()
        )
        level = _year_level(col(year), yearly_stats)

        last_year = yearly_stats[-1][0] if yearly_stats else 0
        recency_weight = F.pow(0.5, (last_year - col(year)) / HALF_LIFE_YEARS)
        weighted_sums = [
            F.sum(recency_weight * col("_rows")).alias("_weight"),
            F.sum(recency_weight * (col("_total") - col("_rows") * level)).alias(
                "_residual"
            ),
        ]
        residuals = [
            scratch.lookup(group_stats.groupBy(*groups[:depth]).agg(*weighted_sums))
            for depth in range(1, len(groups) + 1)
        ]
        return cls(year, level, groups, residuals)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted target as `output_col`. Predictions are never null."""
        df = df.withColumn(output_col, lit(0.0))
        shrunk_effect = (col("_residual") + PRIOR_ROWS * col(output_col)) / (
            col("_weight") + PRIOR_ROWS
        )
        for depth, residuals in enumerate(self.residuals, start=1):
            df = (
                null_safe_join(df, residuals, self.groups[:depth], "left")
                .withColumn(output_col, coalesce(shrunk_effect, output_col))
                .drop("_weight", "_residual")
            )
        return df.withColumn(output_col, col(output_col) + self.level)


def _year_level(year: Column, yearly_stats: Sequence[tuple[int, int, float]]) -> Column:
    """Return the year's mean target, interpolating gaps, or the overall mean for a null year."""
    if not yearly_stats:
        return lit(0.0)
    years, counts, totals = (np.array(column) for column in zip(*yearly_stats))
    first_year = int(years[0])
    last_year = int(years[-1])
    levels = number_array(
        np.interp(np.arange(first_year, last_year + 1), years, totals / counts)
    )
    clamped_year = least(greatest(year, lit(first_year)), lit(last_year))
    overall_mean = float(totals.sum() / counts.sum())
    return when(year.isNull(), overall_mean).otherwise(
        levels[clamped_year - first_year]
    )
