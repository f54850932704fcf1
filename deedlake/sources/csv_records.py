"""Read CSV files of any size as complete, unparsed records, using multiple tasks per file.

Spark's CSV reader cannot split a file that may contain quoted line breaks, because a task cannot
tell whether its block starts inside a quoted field. This module scans the source once as text, and
each task tracks the parse state for both cases. Chaining the blocks' end states in file order then
resolves each block's actual start state. Only lines of multiline records are shuffled for merging.

Line endings may be LF or CRLF. Lines are not merged for a quoted field that is never properly
closed, so an unmatched quote cannot corrupt subsequent records.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions import csv_text
from deedlake.operators.kernels import track_quote_state
from deedlake.sources.listing import Paths

_BLOCK_KEYS = ["file_path", "file_block_start"]
# Per-line parse state, for a block starting outside or inside quotes: the line's offset from the
# start of its record, and whether the record continues on the next line.
_PARSE_STATE_TYPE = "struct<lines_back int, goes_on boolean>"
_PARSE_STATES_SCHEMA = (
    f"line_no int, if_outside {_PARSE_STATE_TYPE}, if_inside {_PARSE_STATE_TYPE}"
)
_RESOLVED_PARSE_STATE = "if(starts_inside, if_inside, if_outside)"
_INITIAL_BLOCK_STATE = (
    "0L AS lines_before",
    "false AS starts_inside",
    "NULL AS open_record",
)


@dataclass(frozen=True)
class Records:
    """All CSV records (`rows`) and the first record of each file (`headers`).

    Both have `file_path`, `record_no` (the record's zero-based starting line) and `record_text`.
    """

    rows: DataFrame
    headers: DataFrame


def read_records(spark: SparkSession, paths: Paths, *, trim: bool = False) -> Records:
    """Read CSV files as unparsed records. `trim` allows whitespace around quoted fields."""
    return assemble_records(read_lines(spark, paths), trim=trim)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines into `value` with their block keys, preserving line order within each block."""
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        *[f"_metadata.{column}" for column in _BLOCK_KEYS],
        make_valid_utf8("value").alias("value"),
    )


def assemble_records(
    lines_df: DataFrame, *, trim: bool = False, is_cut_off: bool = False
) -> Records:
    """Assemble records from the output of `read_lines`.

    If the input is truncated (`is_cut_off`), an incomplete trailing record is dropped.
    """
    materialized = scratch.materialize_with_metrics(
        _with_parse_states(lines_df, trim),
        has_later_blocks=expr("bool_or(file_block_start > 0)"),
        has_wrapped_header=expr("bool_or(in_header AND if_outside.goes_on)"),
    )
    with_start_state_df = materialized.rows.selectExpr("*", *_INITIAL_BLOCK_STATE)
    if materialized.metrics["has_later_blocks"]:
        with_start_state_df = materialized.rows.join(
            scratch.lookup(_compute_block_start_states(materialized.rows)), _BLOCK_KEYS
        )

    line_no = col("line_no")
    parse_state = col("reading")
    starts_in_block = parse_state["lines_back"] <= line_no
    record_start = col("lines_before") + line_no - parse_state["lines_back"]
    numbered_df = with_start_state_df.withColumn(
        "reading", expr(_RESOLVED_PARSE_STATE)
    ).withColumn(
        "record_no", when(starts_in_block, record_start).otherwise(col("open_record"))
    )
    headers_df = _as_records(numbered_df.filter("in_header"))
    if materialized.metrics["has_wrapped_header"]:
        headers_df = _merge_multiline_records(
            numbered_df.filter("in_header"), trim, is_cut_off
        ).filter("record_no = 0")
    return Records(_merge_multiline_records(numbered_df, trim, is_cut_off), headers_df)


def _with_parse_states(lines_df: DataFrame, trim: bool) -> DataFrame:
    @arrow_udf(_PARSE_STATES_SCHEMA)
    def compute_parse_states(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return track_quote_state(batches)

    line = col("value")
    opens_quote = csv_text.opens_quoted_field(line, trim=trim)
    # If a line is not a valid continuation of a quoted field, the preceding quote was unmatched.
    continuation = when(
        csv_text.continues_quoted_field(line, trim=trim), concat(lit('"'), line)
    )
    quote_stays_open = ~line.contains('"') | csv_text.opens_quoted_field(
        continuation.otherwise(line), trim=trim
    )
    parse_states = compute_parse_states.asNondeterministic()(
        xxhash64(*_BLOCK_KEYS), opens_quote, quote_stays_open
    )
    # Materialize this flag so header scans can skip all other rows through predicate pushdown.
    in_header = expr(
        "file_block_start = 0 AND found.if_outside.lines_back = found.line_no"
    )
    return lines_df.withColumn("found", parse_states).select(
        *lines_df.columns, "found.*", in_header.alias("in_header")
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line offset, initial quote state and preceding record number."""
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    open_if_outside = col("if_outside.goes_on")
    open_if_inside = col("if_inside.goes_on")
    # Each block preserves the quote state, flips it, or resets it regardless of its start state.
    is_flipped = count_if(open_if_outside & ~open_if_inside).over(file_window) % 2 == 1
    last_reset_state = last(
        when(open_if_outside == open_if_inside, open_if_outside != is_flipped), True
    ).over(file_window)
    ends_inside = coalesce(last_reset_state, lit(False)) != is_flipped
    line_count = col("line_no") + 1
    record_offset = col("line_no") - expr(_RESOLVED_PARSE_STATE)["lines_back"]
    last_record_no = when(record_offset >= 0, col("lines_before") + record_offset)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.max("line_no").alias("line_no"),
            *[
                struct(
                    max_by(f"{state_column}.lines_back", "line_no").alias("lines_back"),
                    max_by(f"{state_column}.goes_on", "line_no").alias("goes_on"),
                ).alias(state_column)
                for state_column in ("if_outside", "if_inside")
            ],
        )
        .withColumn("lines_before", F.sum(line_count).over(file_window) - line_count)
        .withColumn("starts_inside", lag(ends_inside, default=False).over(file_window))
        .withColumn("open_record", last(last_record_no, True).over(preceding_window))
        .select(*_BLOCK_KEYS, "lines_before", "starts_inside", "open_record")
    )


def _merge_multiline_records(
    lines_df: DataFrame, trim: bool, is_cut_off: bool
) -> DataFrame:
    is_first_line = col("reading.lines_back") == 0
    record_continues = col("reading.goes_on")
    is_single_line = is_first_line & ~record_continues
    record_window = Window.partitionBy("file_path", "record_no")
    file_line_no = expr("lines_before + line_no")
    is_valid_line = is_first_line | csv_text.continues_quoted_field(
        col("value"), trim=trim
    )
    is_well_formed = col("is_closed") & bool_and(is_valid_line).over(record_window)
    sorted_lines = sort_array(collect_list(struct(file_line_no, "value")))
    multiline_df = (
        lines_df.filter(~is_single_line)
        .withColumn("is_closed", bool_or(~record_continues).over(record_window))
        .withColumn(
            "start", when(is_well_formed, col("record_no")).otherwise(file_line_no)
        )
        .filter(col("is_closed") | (not is_cut_off))
        .groupBy("file_path", "record_no", "start")
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    merged_df = multiline_df.withColumn("record_no", col("start"))
    return _as_records(lines_df.filter(is_single_line)).union(_as_records(merged_df))


def _as_records(df: DataFrame) -> DataFrame:
    return df.select(
        "file_path", "record_no", rtrim("value", lit("\r")).alias("record_text")
    )
