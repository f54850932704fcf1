"""Data profiling for exported CSV files and bronze columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    size,
    struct,
    when,
)

from deedlake import scratch
from deedlake.functions import csv_text
from deedlake.functions.parsing import parse_date, parse_int, parse_money, parse_ratio
from deedlake.functions.text import is_filled
from deedlake.schemas import CSV_HEADERS, SALE_COLUMNS

_PARSERS = {
    "list_year": parse_int,
    "date_recorded": parse_date,
    "assessed_value": parse_money,
    "sale_amount": parse_money,
    "sales_ratio": parse_ratio,
}


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each sale column: missing values, cardinality, length, mode and parse failures.

    Values are pre-aggregated to reduce shuffle volume and parse each distinct value only once.
    """
    column_name = col("column_name")
    value = col("value")
    count = col("count")
    value_counts = (
        bronze.unpivot([], SALE_COLUMNS, "column_name", "value")
        .groupBy(column_name, value)
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    zero_counts = bronze.sparkSession.range(1, numPartitions=1).select(
        explode(lit(SALE_COLUMNS)), lit(None).cast("string"), lit(0)
    )

    is_populated = is_filled(value)
    parse_failures = {
        column: is_populated & parse(value).isNull()
        for column, parse in _PARSERS.items()
    }
    is_unparsable = coalesce(
        *[
            when(column_name == column, failed)
            for column, failed in parse_failures.items()
        ]
    )
    most_frequent = F.min(when(is_populated, struct((-count).alias("rank"), value)))
    return (
        value_counts.union(zero_counts)
        .groupBy(column_name)
        .agg(
            F.sum(count * value.isNull().cast("int")).alias("null_count"),
            F.sum(count * (value.isNotNull() & ~is_populated).cast("int")).alias(
                "blank_count"
            ),
            count_if(is_populated).alias("distinct_count"),
            F.max(when(is_populated, length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
            F.sum(count * is_unparsable.cast("int")).alias("unparsable_count"),
        )
    )


def file_audit(records: DataFrame) -> DataFrame:
    """Report header drift and counts of ragged records for each exported file."""
    record_text = col("record_text")
    header_positions = records.groupBy("file_id").agg(
        F.min("record_no").alias("header_no")
    )
    is_header = col("record_no") == col("header_no")
    # Aggregate by field count and multiline flag in one pass; the header forms its own group.
    record_stats = scratch.materialize(
        records.join(scratch.lookup(header_positions), "file_id")
        .groupBy(
            "file_id",
            when(is_header, record_text).alias("header"),
            when(record_text != "", csv_text.count_fields(record_text))
            .otherwise(0)
            .alias("fields"),
            record_text.contains("\n").alias("is_multiline"),
        )
        .agg(count_if(~is_header).alias("records"))
    )
    headers = record_stats.filter(col("header").isNotNull()).select(
        "file_id", csv_text.parse_header(col("header")).alias("names")
    )

    header_names = col("names")
    field_count = col("fields")
    record_count = col("records")
    expected_headers = lit(list(CSV_HEADERS.values()))
    metric_conditions = {
        "data_records": field_count > 0,
        "empty_records": field_count == 0,
        "short_records": (field_count > 0) & (field_count < size(header_names)),
        "long_records": field_count > size(header_names),
        "multiline_records": col("is_multiline"),
    }
    extra_headers = F.filter(
        header_names, lambda name: ~array_contains(expected_headers, name)
    )
    return (
        record_stats.join(headers, "file_id")
        .groupBy("file_id", "names")
        .agg(
            *[
                F.sum(record_count * condition.cast("int")).alias(metric)
                for metric, condition in metric_conditions.items()
            ]
        )
        .select(
            "file_id",
            size(header_names).alias("header_fields"),
            array_join(array_except(expected_headers, header_names), "|").alias(
                "missing_headers"
            ),
            array_join(extra_headers, "|").alias("extra_headers"),
            (header_names == expected_headers).alias("standard_layout"),
            *metric_conditions,
        )
    )
