"""Reconstruct CSV files from a table of exported records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from deedlake import scratch

MIN_RECORDS_PER_PART = 20_000
MAX_RECORDS_PER_PART = 1_000_000


def land_csv_files(
    records_df: DataFrame, landing_dir: str, records_per_part: int | None = None
) -> None:
    """Append `records_df` (`file_id`, `record_no`, `record_text`) to `landing_dir` as CSV files.

    A file can only be written by one task, so each is split into consecutive parts under
    `file_id=<id>/part=<n>/`, each with a copy of the header. The default part size targets several
    parts per core.
    """
    parallelism = records_df.sparkSession.sparkContext.defaultParallelism
    file_stats = scratch.materialize_with_metrics(
        records_df.groupBy("file_id").agg(
            F.min("record_no").alias("header_no"), count("*").alias("records")
        ),
        records=coalesce(F.sum("records"), lit(0)),
    )
    if records_per_part is None:
        target_part_size = file_stats.metrics["records"] // (4 * parallelism)
        records_per_part = min(
            max(target_part_size, MIN_RECORDS_PER_PART), MAX_RECORDS_PER_PART
        )

    with_part_df = records_df.join(file_stats.lookup, "file_id").withColumn(
        "part", expr(f"(record_no - header_no) div {records_per_part:d}")
    )
    is_header = col("record_no") == col("header_no")
    headers_df = with_part_df.filter(is_header).select(
        "file_id", "record_no", "record_text"
    )
    part_headers_df = (
        with_part_df.select("file_id", "part").distinct().join(headers_df, "file_id")
    )

    output_df = (
        with_part_df.filter(~is_header)
        .select(*part_headers_df.columns)
        .unionByName(part_headers_df)
    )
    num_parts = file_stats.metrics["records"] // records_per_part + 1
    (
        output_df.repartition(max(parallelism, num_parts), "file_id", "part")
        .sortWithinPartitions("file_id", "part", "record_no")
        .drop("record_no")
        .write.mode("append")
        .partitionBy("file_id", "part")
        .text(landing_dir)
    )
