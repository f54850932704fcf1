"""Read landed CSV files, mapping columns by header or by position.

The readers accept files, directories or glob patterns, and return the 14 sale fields as strings
plus `file_id`, which is parsed from a `file_id=<id>` directory in the path (null if absent). Ragged
records are padded or truncated, never rejected. See `deedlake.sources.csv_records` for how large
files are split across tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    substring_index,
    when,
)

from deedlake import scratch
from deedlake.functions import csv_text
from deedlake.operators.rows import union_all
from deedlake.schemas import CSV_HEADERS, SALE_COLUMNS
from deedlake.sources.csv_records import (
    Records,
    assemble_records,
    read_lines,
    read_records,
)
from deedlake.sources.listing import (
    Paths,
    list_files,
    to_glob_escaped_paths,
    natural_sort_key,
)

# Trial runs read only the first lines of files larger than this.
MAX_TRIAL_FILE_BYTES = 16 * 1024 * 1024
_IS_DATA_RECORD = "record_no > 0 AND record_text != ''"


def read_by_header(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files, mapping each file's columns by exact header name. Missing fields are null.

    A lookup table of column positions per file handles any number of layouts in a single pass.
    `file_path` and `record_no` identify each record's source location.
    """
    return _map_columns_by_header(read_records(spark, paths))


def read_first_records(spark: SparkSession, paths: Paths, limit: int) -> DataFrame:
    """Return the first `limit` records of `read_by_header`, in natural sort order of file paths.

    Only the required files and lines are read, so trial runs stay cheap regardless of input size.
    """
    batch_dfs = []
    for files in _iter_file_batches(list_files(spark, paths)):
        uris = [file.file_path for file in files]
        if files[0].file_size > MAX_TRIAL_FILE_BYTES:
            batch = _read_large_file_head(spark, uris[0], limit)
        else:
            batch = _first(
                read_records(spark, to_glob_escaped_paths(uris)), uris, limit
            )
        batch_dfs.append(batch.rows)
        limit -= batch.count
        if not limit:
            break
    return union_all(batch_dfs) if batch_dfs else read_by_header(spark, paths)


def read_by_position(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files permissively, skipping the header and mapping columns by position.

    Spaces and tabs are trimmed from unquoted fields, and empty fields are read as null.
    """
    records = read_records(spark, paths, trim=True).rows.filter(_IS_DATA_RECORD)
    return records.withColumn(
        "fields", csv_text.fields(col("record_text"), trim=True)
    ).select(
        _file_id(col("file_path")),
        *[
            expr(f"nullif(get(fields, {index}), '')").alias(column)
            for index, column in enumerate(SALE_COLUMNS)
        ],
    )


def _map_columns_by_header(records: Records) -> DataFrame:
    positions = array(
        *[array_position("names", name) - 1 for name in CSV_HEADERS.values()]
    )
    parsed_headers = records.headers.withColumn(
        "names", csv_text.parse_header(col("record_text"))
    )
    layouts = parsed_headers.select(
        "file_path",
        _file_id(col("file_path")),
        positions.cast("array<int>").alias("positions"),
    )
    return (
        records.rows.filter(_IS_DATA_RECORD)
        .join(scratch.lookup(layouts), "file_path")
        .withColumn("fields", csv_text.fields(col("record_text")))
        .select(
            "file_id",
            *[
                expr(f"get(fields, positions[{index}])").alias(column)
                for index, column in enumerate(SALE_COLUMNS)
            ],
            "file_path",
            "record_no",
        )
    )


def _iter_file_batches(files: DataFrame) -> Iterator[list[Row]]:
    """Yield files in natural sort order: small ones in growing batches, large ones individually."""
    offset = 0
    while chunk := files.orderBy(natural_sort_key()).take(2 * offset + 4)[offset:]:
        offset += len(chunk)
        batches = itertools.groupby(
            chunk, lambda file: file.file_size > MAX_TRIAL_FILE_BYTES and file
        )
        yield from (list(batch) for _, batch in batches)


def _first(records: Records, uris: list[str], limit: int) -> scratch.MaterializedTable:
    file_order = array_position(lit(uris), col("file_path"))
    return scratch.materialize_with_metrics(
        _map_columns_by_header(records).orderBy(file_order, "record_no").limit(limit)
    )


def _read_large_file_head(
    spark: SparkSession, uri: str, limit: int
) -> scratch.MaterializedTable:
    """Read the start of a file, doubling the lines fetched until reaching `limit` records or EOF."""
    lines = read_lines(spark, to_glob_escaped_paths([uri]))
    fetch_size = limit
    while True:
        fetch_size *= 2
        head_lines = lines.take(fetch_size)
        is_truncated = len(head_lines) == fetch_size
        head_df = spark.createDataFrame(head_lines, lines.schema).coalesce(1)
        first_records = _first(
            assemble_records(head_df, is_cut_off=is_truncated), [uri], limit
        )
        if first_records.count == limit or not is_truncated:
            return first_records


def _file_id(path: Column) -> Column:
    partition_value = substring_index(substring_index(path, "/file_id=", -1), "/", 1)
    return when(path.contains("/file_id="), partition_value.try_cast("bigint")).alias(
        "file_id"
    )
