"""Ordered window functions over skewed keys with too many rows for one task.

The rows of a hot key are split into consecutive chunks by range partitioning. Each chunk is its own
window partition, and a small table of chunk boundaries is used to combine the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from deedlake import scratch
from deedlake.operators.rows import null_safe_join

MAX_ROWS_PER_WINDOW = 200_000
_CHUNK_COLUMN = "_piece"


def apply_with_hot_key_splitting(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to regular keys directly, and to hot keys after splitting them into chunks.

    `transform` must use `with_lag_and_lead` for all order-dependent logic. It must also give the
    same result with or without duplicate rows: range partitioning cannot split identical rows, so
    the rows of hot keys are deduplicated first.
    """
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = scratch.materialize_with_metrics(
        key_counts_df.filter(col("_rows") > MAX_ROWS_PER_WINDOW), total=F.sum("_rows")
    )
    if not hot_keys.count:
        return transform(df)

    num_chunks = max(
        hot_keys.metrics["total"] // MAX_ROWS_PER_WINDOW + 1,
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    chunked_df = scratch.materialize(
        null_safe_join(df, hot_keys.lookup, keys, "semi")
        .distinct()
        .repartitionByRange(num_chunks, *keys, *order_by)
        .withColumn(_CHUNK_COLUMN, spark_partition_id())
    )
    regular_df = null_safe_join(df, hot_keys.lookup, keys, "anti")
    return transform(regular_df).unionByName(transform(chunked_df).drop(_CHUNK_COLUMN))


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `position` (row number), `previous` (lag) and `following` (lead) across all chunks.

    `value` must never be null.
    """
    is_chunked = _CHUNK_COLUMN in df.columns
    row_window = Window.partitionBy(
        *keys, *([_CHUNK_COLUMN] if is_chunked else [])
    ).orderBy(*order_by)
    numbered_df = df.withColumns(
        {
            "position": row_number().over(row_window).cast("bigint"),
            "previous": lag(value).over(row_window),
            "following": lead(value).over(row_window),
        }
    )
    if not is_chunked:
        return numbered_df

    chunk_stats_df = df.groupBy(*keys, _CHUNK_COLUMN).agg(
        count("*").alias("_rows"),
        min_by(value, struct(*order_by)).alias("_first"),
        max_by(value, struct(*order_by)).alias("_last"),
    )
    cross_chunk_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    boundaries_df = chunk_stats_df.select(
        *keys,
        _CHUNK_COLUMN,
        (F.sum("_rows").over(cross_chunk_window) - col("_rows")).alias("_offset"),
        lag("_last").over(cross_chunk_window).alias("_before"),
        lead("_first").over(cross_chunk_window).alias("_after"),
    )
    return (
        null_safe_join(
            numbered_df, scratch.lookup(boundaries_df), [*keys, _CHUNK_COLUMN]
        )
        .withColumns(
            {
                "position": col("position") + col("_offset"),
                "previous": coalesce("previous", "_before"),
                "following": coalesce("following", "_after"),
            }
        )
        .drop("_offset", "_before", "_after")
    )
