"""Compact the small files produced by appends and merges, without changing the data."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from deedlake.schemas import Table
from deedlake.sources.lake import Lake
from deedlake.sources.listing import list_files

TARGET_BYTES = 128 * 1024 * 1024
# Output sizes are estimated from the existing files, and small files are mostly overhead, so a
# partition may shrink enough to need another compaction pass.
_MAX_PASSES = 4


def get_file_stats(lake: Lake, table: Table) -> DataFrame:
    """Return file count, total bytes and max file size per partition, or for the whole table."""
    paths = (
        list(lake.partitions(table).values())
        if table.partition_by
        else [lake.path(table)]
    )
    files = list_files(lake.spark, paths or lake.path(table)).filter(lit(bool(paths)))
    partition_value = regexp_extract(
        "file_path", rf"/{table.partition_by}=([^/]+)/[^/]+\z", 1
    )
    return files.groupBy(partition_value.try_cast("int").alias("partition")).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_size").alias("largest"),
    )


def compact(lake: Lake, table: Table, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact a table into files of about `target_bytes` and return the new `get_file_stats`.

    A partition is rewritten only if its files average under half the target or one exceeds twice
    the target. Rerunning is therefore a no-op, and an interrupted run leaves the data unchanged.
    """
    needs_compaction = (col("files") > 1 + 2 * col("bytes") / target_bytes) | (
        col("largest") > 2 * target_bytes
    )
    for _ in range(_MAX_PASSES):
        file_stats = get_file_stats(lake, table)
        to_compact = file_stats.filter(needs_compaction).collect()
        if not to_compact:
            return file_stats
        _rewrite_partitions(
            lake,
            table,
            {row.partition: math.ceil(row.bytes / target_bytes) for row in to_compact},
        )
    raise ValueError(
        f"The rows of {table.name} cannot be put in files of {target_bytes} bytes"
    )


def _rewrite_partitions(
    lake: Lake, table: Table, file_counts: dict[int | None, int]
) -> None:
    """Rewrite each partition, distributing rows evenly over one dedicated task per output file."""
    partition_col = col(table.partition_by) if table.partition_by else lit(None)
    # Hashing file path and row index also spreads duplicate rows and is stable across task retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    task_offsets = itertools.accumulate(file_counts.values(), initial=0)
    task_id = coalesce(
        *[
            when(
                partition_col.eqNullSafe(value), pmod(position_hash, num_files) + offset
            )
            for (value, num_files), offset in zip(file_counts.items(), task_offsets)
        ]
    )
    needs_compaction = greatest(lit(False), *map(partition_col.eqNullSafe, file_counts))
    df = (
        lake.read(table)
        .filter(needs_compaction)
        .withColumn("task", task_id.cast("int"))
    )
    repartitioned_df = df.repartitionById(sum(file_counts.values()), "task")
    if table.partition_by:
        lake.replace_partitions(table, repartitioned_df, file_counts)
    else:
        lake.replace(table, repartitioned_df)
