"""Detect drift between consecutive annual releases, such as changed coding, units or coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from deedlake import scratch
from deedlake.functions.text import is_filled

TEXT_COLUMNS = ("town", "property_type", "residential_type", "non_use_code")
NUMBER_COLUMNS = ("assessed_value", "sale_amount", "sales_ratio")
_BINS_PER_LOG_UNIT = 256
_KEY_COLUMNS = ["list_year", "column_name"]


def release_drift(silver: DataFrame) -> DataFrame:
    """Compare row counts and missing-value rates with the prior year, per list year and column.

    `distance` (0 to 1) compares the distributions of non-missing values: total variation distance
    for text, and exact Kolmogorov-Smirnov distance for numbers. Silver is scanned once.
    """
    value_counts = scratch.materialize(_value_counts(silver))
    has_value = col("text").isNotNull() | col("number").isNotNull()
    totals = scratch.lookup(
        value_counts.groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum("now").alias("record_count"),
            F.sum("before").alias("prior_count"),
            *[
                F.sum(when(has_value, col(name)).otherwise(0)).alias(f"known_{name}")
                for name in ("now", "before")
            ],
        )
        .filter("record_count > 0 AND prior_count > 0")
    )
    abs_diff = F.abs(
        try_divide("now", "known_now") - try_divide("before", "known_before")
    )
    is_text = col("column_name").isin(*TEXT_COLUMNS)
    distance = when(is_text, F.sum(abs_diff) / 2).otherwise(F.max(abs_diff))
    distances = (
        value_counts.filter("text IS NOT NULL")
        .select(*_KEY_COLUMNS, "now", "before")
        .union(_cumulative_counts(value_counts.filter("number IS NOT NULL")))
        .join(totals, _KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(distance.alias("distance"))
    )
    return totals.join(distances, _KEY_COLUMNS, "left").select(
        col("list_year").cast("int"),
        "column_name",
        "record_count",
        "prior_count",
        expr("(record_count - known_now) / record_count").alias("missing_share"),
        expr("(prior_count - known_before) / prior_count").alias("prior_missing_share"),
        "distance",
    )


def _value_counts(silver: DataFrame) -> DataFrame:
    """Count each `text` or `number` value in each list year (`now`) and the prior year (`before`)."""

    def build_value_struct(
        name: str, text: Column | None = None, number: Column | None = None
    ) -> Column:
        fields = struct(lit(name), lit(text), lit(number))
        return fields.cast("struct<column_name string, text string, number double>")

    value_structs = [
        build_value_struct(name, text=when(is_filled(name), col(name)))
        for name in TEXT_COLUMNS
    ]
    value_structs += [
        build_value_struct(name, number=col(name)) for name in NUMBER_COLUMNS
    ]
    value_columns = ["column_name", "text", "number"]
    stack_expr = (
        "stack(2, year, count, 0L, year + 1, 0L, count) AS (list_year, now, before)"
    )
    return (
        silver.filter("list_year IS NOT NULL")
        .select(
            col("list_year").cast("bigint").alias("year"), inline(array(*value_structs))
        )
        .groupBy("year", *value_columns)
        .count()
        .selectExpr(*value_columns, stack_expr)
        .groupBy("list_year", *value_columns)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )


def _cumulative_counts(numeric_counts: DataFrame) -> DataFrame:
    """Compute cumulative counts by value, windowing over narrow bins so no task sorts a whole year."""
    number = col("number")
    count_columns = ("now", "before")
    binned = numeric_counts.withColumn(
        "bin", floor(signum(number) * log1p(F.abs(number)) * _BINS_PER_LOG_UNIT)
    )
    cross_bin_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("bin")
    bin_offsets = (
        binned.groupBy(*_KEY_COLUMNS, "bin")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns(
            {
                f"below_{name}": F.sum(name).over(cross_bin_window) - col(name)
                for name in count_columns
            }
        )
        .drop(*count_columns)
    )
    bin_window = Window.partitionBy(*_KEY_COLUMNS, "bin").orderBy("number")
    return binned.join(bin_offsets, [*_KEY_COLUMNS, "bin"]).select(
        *_KEY_COLUMNS,
        *[
            (col(f"below_{name}") + F.sum(name).over(bin_window)).alias(name)
            for name in count_columns
        ],
    )
