"""Load landed CSV files into bronze, and audit them before loading."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from deedlake import scratch
from deedlake.layers import reports
from deedlake.layers.bronze import to_bronze
from deedlake.quality.profiles import file_audit
from deedlake.schemas import BRONZE
from deedlake.sources import csv_files
from deedlake.sources.csv_records import read_records
from deedlake.sources.lake import Lake
from deedlake.sources.listing import Paths, list_files

TRIAL_LIMIT = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary of the bronze table after a load."""

    record_count: int
    top_towns: dict[str, int]


def ingest(
    lake: Lake, paths: Paths, *, limit: int = 0, allow_empty: bool = False
) -> LoadReport:
    """Overwrite bronze with the records from the files at `paths`, and verify the row count.

    A positive `limit` runs a trial load of only the first `limit` records. A missing or unreadable
    source raises an error and leaves bronze unchanged. So does a source with no files, unless
    `allow_empty` is set to permit an empty bronze table.
    """
    if limit < 0:
        raise ValueError(f"limit must be positive, or 0 for none; got {limit}")
    if not allow_empty and list_files(lake.spark, paths).isEmpty():
        raise FileNotFoundError(f"There is no file to load at {paths}")

    observation = Observation()
    with scratch.scope(lake.spark):
        if limit:
            records_df = csv_files.read_first_records(lake.spark, paths, limit)
        else:
            records_df = csv_files.read_by_header(lake.spark, paths)
        lake.replace(
            BRONZE,
            to_bronze(records_df).observe(observation, count("*").alias("records")),
        )

    town_counts = reports.load_check(lake.read(BRONZE)).collect()
    report = LoadReport(
        record_count=town_counts[0].total_records if town_counts else 0,
        top_towns={row.town: row.record_count for row in town_counts},
    )
    if report.record_count != observation.get["records"]:
        raise RuntimeError(
            f"Read {observation.get['records']} records, but bronze holds {report.record_count}"
        )
    log.info(
        "Bronze holds %d records; top towns: %s", report.record_count, report.top_towns
    )
    return report


def audit_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Report header drift and ragged records for each file at `paths`."""
    records_df = read_records(spark, paths).rows.withColumnRenamed(
        "file_path", "file_id"
    )
    return file_audit(records_df).withColumnRenamed("file_id", "file_path")
