"""Measure the impact of duplicate and late-arriving filings on published metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, last_day

from deedlake.functions.calendar import utc_date
from deedlake.functions.money import pct_change
from deedlake.incremental.versions import has_valid_key, get_latest_filings
from deedlake.layers import gold
from deedlake.layers.silver import to_silver, filter_valid_sales
from deedlake.operators.rows import union_all

WAITING_DAYS = (30, 90, 365)


def repeat_filing_impact(bronze: DataFrame) -> DataFrame:
    """Compare published and deduplicated market sales totals per town and year.

    Gold counts every resubmission and correction as a separate sale. Deduplication keeps the latest
    filing per serial number, plus all rows with a blank serial number. `overstated_pct` is the
    percentage by which the published dollar volume exceeds the deduplicated volume.
    """

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return gold.town_year_totals(to_silver(df)).withColumnsRenamed(
            {"total_sales": f"{prefix}_sales", "total_volume": f"{prefix}_volume"}
        )

    deduplicated = union_all(
        [get_latest_filings(bronze), bronze.filter(~has_valid_key())]
    )
    volumes = (
        col(f"{prefix}_volume").cast("double") for prefix in ("published", "latest")
    )
    return (
        aggregate_totals(bronze, "published")
        .join(aggregate_totals(deduplicated, "latest"), ["town", "year"], "full")
        .fillna(0)
        .withColumn("overstated_pct", pct_change(*volumes))
    )


def filing_completeness(
    bronze: DataFrame, waits: Sequence[int] = WAITING_DAYS
) -> DataFrame:
    """Return the percentage of each month's valid sales loaded within `waits` days of month end.

    Use this to decide how long to wait for late-arriving data before publishing monthly metrics.
    """
    lag_days = datediff(utc_date("load_timestamp"), last_day("date_recorded"))
    return (
        gold.rename_period_columns(
            filter_valid_sales(to_silver(bronze, keep=["load_timestamp"]))
        )
        .groupBy("year", "month")
        .agg(
            count("*").alias("total_sales"),
            *[
                (count_if(lag_days <= days) * 100 / count("*")).alias(
                    f"pct_within_{days}_days"
                )
                for days in waits
            ],
        )
    )
