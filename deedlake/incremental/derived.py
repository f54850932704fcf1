"""Jobs that write tables derived from successive loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from deedlake import scratch
from deedlake.incremental import releases, tables, versions
from deedlake.layers.silver import to_silver
from deedlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeduplicationReport:
    """Row counts by deduplication outcome. The three counts sum to the bronze row count."""

    kept: int
    superseded: int
    without_key: int


def store_latest_sales(lake: Lake, bronze: DataFrame) -> DeduplicationReport:
    """Write silver deduplicated by serial number, for consumers that need a unique key."""
    lake.replace(
        tables.LATEST_SALES,
        to_silver(versions.get_latest_filings(bronze), keep=["filings"]),
    )
    latest_df = lake.read(tables.LATEST_SALES)
    num_kept, num_keyed = latest_df.agg(
        count("*"), coalesce(F.sum("filings"), lit(0))
    ).first()
    report = DeduplicationReport(
        num_kept,
        superseded=num_keyed - num_kept,
        without_key=bronze.count() - num_keyed,
    )
    log.info("Deduplicated silver: %s", report)
    return report


def store_history(lake: Lake, bronze: DataFrame) -> None:
    """Write the version history of all sales in `bronze` as an audit trail."""
    lake.replace(tables.SALE_HISTORY, versions.build_version_history(bronze))


def store_snapshot_changes(lake: Lake, old_df: DataFrame, new_df: DataFrame) -> None:
    """Write the rows inserted and deleted between two bronze snapshots."""
    lake.replace(tables.SNAPSHOT_CHANGES, releases.snapshot_changes(old_df, new_df))


def store_reload_feed(
    lake: Lake, old_df: DataFrame, new_df: DataFrame, batch_no: int = 1
) -> DataFrame:
    """Write and return the change feed between two bronze snapshots."""
    with scratch.scope(lake.spark):
        lake.replace(
            tables.RELOAD_FEED, releases.build_change_feed(old_df, new_df, batch_no)
        )
    return lake.read(tables.RELOAD_FEED)
