"""Least squares for the two-way fixed effects model `value = group effect + period effect`.

Groups may have high cardinality; the number of periods is bounded by the calendar. Spark eliminates
the group effects, which leaves one equation per period. The system's matrix is the Laplacian of the
graph in which groups link periods. It is solved with the conjugate gradient method, which only
stores vectors with one entry per period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from deedlake import scratch
from deedlake.functions.literals import number_array
from deedlake.operators.rows import evaluate_once

MAX_PERIODS_IN_MATRIX = 2000
_TOLERANCE = 1e-13
_STEPS_PER_UNKNOWN = 20

# Multiplies a vector by the matrix of link weights between periods.
_LinkOperator = Callable[[np.ndarray], np.ndarray]


def fit_period_effects(
    cells_df: DataFrame, group_keys: Sequence[str], first_base_period: int
) -> DataFrame:
    """Fit the model to observations pre-aggregated to one cell (row) per group and `period`.

    Each cell has `weight`, its observation count, and `total`, the sum of the observed values.
    Returns `period`, `weight` and `effect`. The base period is the earliest one at or after
    `first_base_period` and has an effect of 0. The effect is null for periods that are not
    connected to it through shared groups.
    """
    series = scratch.materialize(
        cells_df.groupBy(*group_keys)
        .agg(
            collect_list(struct("period", "weight", "total")).alias("cells"),
            F.sum("weight").alias("group_weight"),
            (F.sum("total") / F.sum("weight")).alias("group_mean"),
        )
        .drop(*group_keys)
    )
    period_stats = sorted(
        series.select("group_mean", inline("cells"))
        .groupBy("period")
        .agg(F.sum("weight"), F.sum(col("total") - col("weight") * col("group_mean")))
        .collect()
    )
    periods, weights, demeaned_totals = (
        np.array([row[i] for row in period_stats]) for i in range(3)
    )

    effects = np.full(len(periods), np.nan)
    base_index = int(np.searchsorted(periods, first_base_period))
    if base_index < len(periods):
        build_operator = (
            _build_local_link_operator
            if len(periods) <= MAX_PERIODS_IN_MATRIX
            else _build_distributed_link_operator
        )
        link_operator = build_operator(series, periods)
        connected_mask = _find_connected_periods(
            base_index, link_operator, len(periods)
        )
        unknown_mask = connected_mask & (periods != periods[base_index])
        effects[connected_mask] = _solve(
            link_operator, weights, demeaned_totals, unknown_mask
        )[connected_mask]

    fitted = arrays_zip(
        number_array(periods, "int").alias("period"),
        number_array(weights, "bigint").alias("weight"),
        number_array(effects).alias("effect"),
    )
    return cells_df.sparkSession.range(1, numPartitions=1).select(inline(fitted))


def _build_local_link_operator(series: DataFrame, periods: np.ndarray) -> _LinkOperator:
    """Compute the link matrix in one distributed pass and return a driver-side operator for it."""

    def scaled_weight(period: Column) -> Column:
        return coalesce(try_element_at("weights", period), lit(0)) / sqrt(
            "group_weight"
        )

    # Repartition first, because a group's dense vector is far larger than its stored cells.
    repartitioned_df = series.repartition(
        series.sparkSession.sparkContext.defaultParallelism
    )
    groups_df = evaluate_once(
        repartitioned_df, weights=map_from_arrays("cells.period", "cells.weight")
    )
    dense_row = transform(number_array(periods, "int"), scaled_weight)
    vectors_df = groups_df.select(array_to_vector(dense_row).alias("row"))
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(vectors_df), numCols=len(periods)
    )
    return matrix.computeGramianMatrix().toArray().dot


def _build_distributed_link_operator(
    series: DataFrame, periods: np.ndarray
) -> _LinkOperator:
    """Return a matrix-free link operator that runs one aggregation per matrix-vector product."""
    offsets = periods - periods[0]

    def multiply(vector: np.ndarray) -> np.ndarray:
        values_by_offset = np.zeros(offsets[-1] + 1)
        values_by_offset[offsets] = vector
        values = number_array(values_by_offset)

        def add_weighted_value(acc: Column, cell: Column) -> Column:
            return acc + cell["weight"] * values[cell["period"] - int(periods[0])]

        group_value = aggregate("cells", lit(0.0), add_weighted_value) / col(
            "group_weight"
        )
        period_sums_df = (
            series.withColumn("value", group_value)
            .select("value", inline("cells"))
            .groupBy("period")
            .agg(F.sum(col("weight") * col("value")))
        )
        return np.array([total for _, total in sorted(period_sums_df.collect())])

    return multiply


def _find_connected_periods(
    base_index: int, link_operator: _LinkOperator, size: int
) -> np.ndarray:
    visited = np.arange(size) == base_index
    while True:
        next_visited = visited | (link_operator(visited.astype(float)) > 0)
        if next_visited.all() or (next_visited == visited).all():
            return next_visited
        visited = next_visited


def _solve(
    link_operator: _LinkOperator,
    weights: np.ndarray,
    rhs: np.ndarray,
    unknown_mask: np.ndarray,
) -> np.ndarray:
    """Solve `weights * x - link_operator(x) = rhs` on `unknown_mask`, with x = 0 elsewhere."""
    solution = np.zeros(len(weights))
    residual = rhs * unknown_mask
    direction = residual / weights
    error = residual @ direction
    error_threshold = error * _TOLERANCE**2
    # Exact arithmetic would need one iteration per unknown; the rest allow for rounding error.
    for _ in range(_STEPS_PER_UNKNOWN * (len(weights) + 1)):
        if not np.isfinite(error):
            break
        if error <= error_threshold:
            return solution
        laplacian_product = (
            weights * direction - link_operator(direction)
        ) * unknown_mask
        step_size = error / (direction @ laplacian_product)
        solution += step_size * direction
        residual -= step_size * laplacian_product
        error, previous_error = residual @ (residual / weights), error
        direction = residual / weights + error / previous_error * direction
    raise ArithmeticError(
        f"The period effects did not converge; the squared error is {error}"
    )
