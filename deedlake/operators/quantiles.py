"""Exact medians and quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task. However, a quantile does not
change when values are clamped to a bracket (a lower and upper bound) that contains it. The first
pass builds a histogram per group and finds the bin containing the target rank, and the second pass
clamps all values to that bin before calling `percentile`. A bin that could still contain too many
distinct values is subdivided by further passes. Every pass pre-aggregates before the shuffle, so
skewed groups cost no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    percentile,
    posexplode,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from deedlake import scratch
from deedlake.operators.rows import has_at_most_rows, null_safe_join, union_all

MAX_VALUES_PER_GROUP = 250_000
_FIRST_BINS_PER_LOG_UNIT = 16
_BINS_PER_REFINEMENT = 4096

# An aggregate function that can also merge its partial results (sum, min or max), and its input.
Total = tuple[Callable[[Column | str], Column], Column | str]
Totals = Mapping[str, Total]


@dataclass(frozen=True)
class Quantile:
    """The value at position `(n - 1) * fraction` of a column's sorted, finite, non-null values."""

    column: str
    fraction: float = 0.5

    @property
    def value(self) -> Column:
        return col(self.column).cast("double")


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    totals: Totals | None = None,
) -> DataFrame:
    """Return one row per group with `keys`, `row_count`, `totals`, and `quantiles` as doubles.

    Positions between two values are interpolated, and null keys form their own groups. A total
    named `row_count` sets each row's frequency weight. `rows` is scanned several times, so it
    should be materialized or cheap to compute.
    """
    if has_at_most_rows(rows, MAX_VALUES_PER_GROUP):
        return summarize_few_values(rows, keys, quantiles, totals)

    _, weight = _with_row_count(totals)["row_count"]
    brackets_df = _find_quantile_brackets(
        rows, keys, list(quantiles.values()), _as_column(weight)
    )
    clamped_columns, clamped_quantiles = {}, {}
    for quantile_index, (name, quantile) in enumerate(quantiles.items()):
        value = quantile.value
        low = col("_lows")[quantile_index]
        high = col("_highs")[quantile_index]
        clamped_columns[f"_{name}"] = (
            when(value < low, low).when(value > high, high).otherwise(value)
        )
        clamped_quantiles[name] = Quantile(f"_{name}", quantile.fraction)
    clamped_df = null_safe_join(rows, brackets_df, keys, "left").withColumns(
        clamped_columns
    )
    return summarize_few_values(clamped_df, keys, clamped_quantiles, totals)


def summarize_few_values(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    totals: Totals | None = None,
) -> DataFrame:
    """Compute the result of `summarize` in one pass, for columns known to have low cardinality."""
    totals = _with_row_count(totals)
    value_columns = dict.fromkeys(quantile.column for quantile in quantiles.values())
    value_counts_df = rows.groupBy(*keys, *value_columns).agg(*_build_agg_exprs(totals))
    return value_counts_df.groupBy(*keys).agg(
        *_build_agg_exprs(_to_merge_totals(totals)),
        *[
            percentile(quantile.value, quantile.fraction, col("row_count")).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def summarize_overlapping_groups(
    rows: DataFrame,
    cell_keys: Sequence[str],
    expand_to_groups: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    column: str,
    totals: Totals | None = None,
) -> DataFrame:
    """Compute `summarize` with the `median` of `column` for overlapping groups, such as subtotals.

    `expand_to_groups` replicates a row for each group that its `cell_keys` belong to, and adds that
    group's `keys` as columns. It is applied to the per-cell histograms rather than to the input
    rows. An input row is joined only to the groups whose median falls in its bin; the other groups
    use the bin's aggregates instead.
    """
    totals, median = _with_row_count(totals), Quantile(column)
    binned_df = rows.withColumn("_bin", _initial_bin(median.value))
    cell_histogram_df = scratch.materialize(
        binned_df.groupBy(*cell_keys, "_bin").agg(
            F.min(column).alias(column), *_build_agg_exprs(totals)
        )
    )
    merge_exprs = [
        F.min(column).alias(column),
        *_build_agg_exprs(_to_merge_totals(totals)),
    ]
    group_histogram_df = (
        expand_to_groups(cell_histogram_df)
        .groupBy(*keys, "_bin")
        .agg(*merge_exprs)
        .withColumn("_size", when(col(column).isNull(), 0).otherwise(col("row_count")))
    )
    # Merge the bins on each side of the median, since their exact values do not affect it.
    side = expr(
        "CASE WHEN _size = 0 THEN 'no value' "
        "WHEN _last < floor(_rank) THEN 'below' WHEN _first > ceil(_rank) THEN 'above' END"
    )
    is_median_bin = col("_side").isNull()
    merged_bins = scratch.materialize_with_metrics(
        _with_ranks(group_histogram_df, keys, lit(median.fraction))
        .groupBy(
            *keys, side.alias("_side"), when(side.isNull(), col("_bin")).alias("_bin")
        )
        .agg(*merge_exprs),
        crowd=F.max(when(is_median_bin, col("row_count"))),
    )

    median_bins_df = merged_bins.lookup_of(*keys, "_bin", "_side").filter(is_median_bin)
    cell_to_group_df = null_safe_join(
        expand_to_groups(cell_histogram_df), median_bins_df, [*keys, "_bin"], "semi"
    )
    cell_to_group_df = scratch.lookup(
        cell_to_group_df.select(*dict.fromkeys([*cell_keys, *keys, "_bin"]))
    )
    median_bin_rows_df = null_safe_join(
        binned_df, cell_to_group_df, [*cell_keys, "_bin"]
    ).withColumns({name: _as_column(value) for name, (_, value) in totals.items()})
    weighted_df = union_all(
        df.select(*keys, column, *totals)
        for df in (median_bin_rows_df, merged_bins.rows.filter(~is_median_bin))
    )
    is_low_cardinality = (merged_bins.metrics["crowd"] or 0) <= MAX_VALUES_PER_GROUP
    summarize_fn = summarize_few_values if is_low_cardinality else summarize
    return summarize_fn(weighted_df, keys, {"median": median}, _to_merge_totals(totals))


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _with_row_count(totals: Totals | None) -> Totals:
    return {"row_count": (F.sum, lit(1)), **(totals or {})}


def _build_agg_exprs(totals: Totals) -> list[Column]:
    return [agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()]


def _to_merge_totals(totals: Totals) -> Totals:
    """Return the aggregations that merge partial results of `totals`."""
    return {name: (agg_fn, name) for name, (agg_fn, _) in totals.items()}


def _initial_bin(value: Column) -> Column:
    """Return a signed log-scale bin index, so few bins cover values of any magnitude and sign."""
    return floor(signum(value) * log1p(F.abs(value)) * _FIRST_BINS_PER_LOG_UNIT)


def _with_ranks(
    histogram_df: DataFrame, group_keys: Sequence[str], fraction: Column
) -> DataFrame:
    """Add each bin's `_first` and `_last` ranks and the target `_rank`, computed from `_size`."""
    running_window = Window.partitionBy(*group_keys).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_size = F.sum("_size").over(running_window)
    return histogram_df.withColumns(
        {
            "_first": cumulative_size - col("_size"),
            "_last": cumulative_size - 1,
            "_rank": (F.sum("_size").over(full_window) - 1) * fraction,
        }
    )


def _find_quantile_brackets(
    rows: DataFrame, keys: Sequence[str], quantiles: list[Quantile], weight: Column
) -> DataFrame:
    """Return per-group arrays `_lows` and `_highs` that bound each quantile to few candidates."""
    value = col("_value")
    quantile_index = col("_slot")
    values_df = rows.select(
        *keys,
        weight.alias("_size"),
        posexplode(array(*[quantile.value for quantile in quantiles])).alias(
            "_slot", "_value"
        ),
    ).filter(value.isNotNull())
    fractions = [float(quantile.fraction) for quantile in quantiles]
    spacings = [
        _min_spacing(rows.schema[quantile.column].dataType) for quantile in quantiles
    ]

    binned_df = values_df.withColumn("_bin", _initial_bin(value))
    while True:
        pass_result = scratch.materialize_with_metrics(
            _bins_at_rank(binned_df, keys, fractions, spacings), crowd=F.max("_crowd")
        )
        brackets_df = pass_result.lookup.drop("_crowd")
        if (pass_result.metrics["crowd"] or 0) <= MAX_VALUES_PER_GROUP:
            return brackets_df
        low = col("_lows")[quantile_index]
        high = col("_highs")[quantile_index]
        refined_bin = (
            when(value < low, -1)
            .when(value > high, _BINS_PER_REFINEMENT + 1)
            .when(value == low, 0)
            .otherwise(floor((value - low) / (high - low) * _BINS_PER_REFINEMENT))
        )
        binned_df = null_safe_join(values_df, brackets_df, keys).withColumn(
            "_bin", refined_bin
        )


def _bins_at_rank(
    binned_df: DataFrame,
    keys: Sequence[str],
    fractions: list[float],
    spacings: list[float],
) -> DataFrame:
    """Return one pass's brackets and `_crowd`, an upper bound on distinct values per bracket."""
    quantile_index = col("_slot")
    bin_min = col("_least")
    bin_max = col("_greatest")
    histogram_df = binned_df.groupBy(*keys, "_slot", "_bin").agg(
        F.sum("_size").alias("_size"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
    )
    ranked_df = _with_ranks(
        histogram_df.repartition(*keys),
        [*keys, "_slot"],
        lit(fractions)[quantile_index],
    )

    # The quantile lies between the values at `lower_rank` and `upper_rank`. If the lower rank is
    # last in its bin, or the upper rank is first, its exact value is known and becomes the bound.
    first_rank = col("_first")
    last_rank = col("_last")
    lower_rank = floor("_rank")
    upper_rank = ceil("_rank")
    low = when(lower_rank == last_rank, bin_max).when(
        lower_rank.between(first_rank, last_rank), bin_min
    )
    high = when(upper_rank == first_rank, bin_min).when(
        upper_rank.between(first_rank, last_rank), bin_max
    )
    max_distinct_values = try_divide(high - low, lit(spacings)[quantile_index]) + 1
    quantile_indices = range(len(fractions))
    return ranked_df.groupBy(*keys).agg(
        array(*[F.max(when(quantile_index == i, low)) for i in quantile_indices]).alias(
            "_lows"
        ),
        array(
            *[F.max(when(quantile_index == i, high)) for i in quantile_indices]
        ).alias("_highs"),
        F.max(when(low < high, least("_size", max_distinct_values))).alias("_crowd"),
    )


def _min_spacing(data_type: DataType) -> float:
    """Return the minimum gap between distinct values of a type, or 0 if it has no fixed minimum."""
    if isinstance(data_type, DecimalType):
        return 10.0**-data_type.scale
    return 1.0 if isinstance(data_type, IntegralType) else 0.0
