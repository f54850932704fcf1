"""General-purpose DataFrame helpers."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

_COPIES_PER_CHUNK = 10_000
_OFFSET_BUCKETS = 2**16


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown moves a filter below a projection by inlining the projected expression into
    every condition that references it. A generator blocks this, so a single-row one is used here.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether `df` has at most `max_rows` rows, stopping the scan early if it has more."""
    return df.select().offset(max_rows).isEmpty()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null matches null as it does in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given by `count_column`, and drop that column."""
    return repeat_rows_with_index(df, count_column).drop(count_column)


def repeat_rows_with_index(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, replacing the count with a 1-based copy index.

    Copies are generated in chunks distributed across the cluster, as one row may have billions.
    """
    last_index = col(count_column)
    chunk_ends = explode(sequence(last_index, lit(1), lit(-_COPIES_PER_CHUNK)))
    chunk_indices = sequence(
        greatest(last_index - _COPIES_PER_CHUNK + 1, lit(1)), last_index
    )
    chunks_df = df.filter(last_index > 0).withColumn(count_column, chunk_ends)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return chunks_df.repartition(num_partitions, *chunks_df.columns).withColumn(
        count_column, explode(chunk_indices)
    )


def with_offsets(
    df: DataFrame, bucket_hash: Column, order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add `offset`, the cumulative `size` of all preceding rows (an exclusive prefix sum).

    Rows are bucketed by `bucket_hash` and sorted by `order_by` within each bucket. The ordering
    depends only on row content and needs no global sort: only the totals of a fixed number of
    buckets go through a single task. `df` is scanned twice.
    """
    bucketed_df = df.withColumns(
        {"_bucket": pmod(bucket_hash, _OFFSET_BUCKETS), "_size": size}
    )

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_size").over(running_window) - col("_size")

    bucket_offsets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(F.sum("_size").alias("_size"))
        .select(
            "_bucket", sum_preceding_sizes(Window.orderBy("_bucket")).alias("offset")
        )
    )
    offset_in_bucket = sum_preceding_sizes(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    joined_df = bucketed_df.join(broadcast(bucket_offsets_df), "_bucket")
    return joined_df.select(
        *df.columns, (col("offset") + offset_in_bucket).alias("offset")
    )


def rank_top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_column: str
) -> DataFrame:
    """Return the top `k` rows by `order_by`, numbered from 1 in a leading `rank_column`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_column), "*")
