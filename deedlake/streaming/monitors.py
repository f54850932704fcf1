"""Transformations for the streaming jobs. Each accepts a streaming or batch DataFrame.

No watermarks are set, so resent, redelivered and late-arriving records are handled regardless of
delay. Deduplication state is therefore unbounded, with one hash-partitioned digest or ID per row.
Aggregation state has one entry per output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead, trunc, when

from deedlake import scratch
from deedlake.functions.calendar import LATE_AFTER_DAYS, utc_date
from deedlake.functions.money import mean_amount, sum_amounts
from deedlake.functions.text import filing_key
from deedlake.incremental.merges import to_typed_changes
from deedlake.layers.gold import rename_period_columns
from deedlake.layers.silver import market_sales, quality_score, with_checks
from deedlake.operators.kernels import first_per_key

ALERT_FACTOR = 3


def drop_resends(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate filings. Corrections are retained because they differ in at least one field."""
    return _deduplicate_by_key(bronze_df.select("*", filing_key()), "filing_key").drop(
        "filing_key"
    )


def town_net_changes(changes_df: DataFrame) -> DataFrame:
    """Aggregate a change feed's market sale inserts and deletes by town and year."""
    delta = col("delta")
    sales_df = rename_period_columns(market_sales(to_typed_changes(changes_df)))
    return (
        _deduplicate_by_key(
            sales_df.select("change_id", "town", "year", "sale_amount", "delta"),
            "change_id",
        )
        .groupBy("town", "year")
        .agg(
            count_if(delta > 0).alias("inserted"),
            count_if(delta < 0).alias("deleted"),
            F.sum(delta).alias("net_sales"),
            sum_amounts(delta * col("sale_amount")).alias("net_volume"),
        )
    )


def weekly_load_quality(bronze_df: DataFrame) -> DataFrame:
    """Compute row count, data quality and lateness metrics per load week and source file."""
    load_date = utc_date("load_timestamp")
    has_serial_number = col("serial_number").isNotNull()
    is_late = datediff(load_date, "parsed_date") > LATE_AFTER_DAYS
    return (
        with_checks(bronze_df)
        .groupBy(trunc(load_date, "week").alias("week_start"), "source_file")
        .agg(
            count("*").alias("record_count"),
            count_if(~has_serial_number).alias("no_serial"),
            count_if(has_serial_number & col("is_valid_sale")).alias("valid_sales"),
            count_if(has_serial_number & is_late).alias("late_filings"),
            mean_amount(when(has_serial_number, quality_score()))
            .cast("decimal(5,2)")
            .alias("avg_quality_score"),
        )
    )


def price_alerts(
    silver_df: DataFrame, town_stats_df: DataFrame, factor: int = ALERT_FACTOR
) -> DataFrame:
    """Return market sales priced more than `factor` times above or below their benchmark.

    The benchmark is the town's median for the latest year in `town_stats_df` up to and including
    the sale year. Medians are snapshotted once, so a gold refresh does not affect a running stream.
    """
    next_year = lead("year").over(Window.partitionBy("town").orderBy("year"))
    benchmarks_df = scratch.lookup(
        town_stats_df.select(
            "town",
            col("year").alias("benchmark_year"),
            col("median_sale_price").alias("benchmark_median"),
            next_year.alias("superseded_in"),
        )
    )
    amount = col("sale_amount")
    median = col("benchmark_median")
    alert = when(amount > median * factor, "high").when(amount * factor < median, "low")
    return (
        market_sales(silver_df)
        .join(benchmarks_df, "town")
        .filter(
            "sale_year >= benchmark_year AND coalesce(sale_year < superseded_in, true)"
        )
        .select(
            "serial_number",
            "town",
            "date_recorded",
            "sale_amount",
            "benchmark_year",
            "benchmark_median",
            alert.alias("alert"),
        )
        .filter(col("alert").isNotNull())
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per value of `key`.

    In a stream, Spark shuffles all duplicates to the single task that holds their key's state.
    Deduplicating map-side first limits skew when a hot key makes up a large share of the input.
    """
    locally_deduplicated_df = df.mapInArrow(
        lambda batches: first_per_key(batches, key), df.schema
    )
    return locally_deduplicated_df.dropDuplicates([key])
