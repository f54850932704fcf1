"""Replay a data directory's extracts through the streaming jobs, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedlake import schemas, scratch
from deedlake.incremental.queries import create_seeded_lake
from deedlake.layers import gold
from deedlake.layers.extracts import silver_for_town_stats
from deedlake.sources import datasets
from deedlake.sources.lake import Lake
from deedlake.sources.landing import land_csv_files
from deedlake.streaming import jobs, tables
from deedlake.streaming.replay import split_into_batches, replay

REPLAY_BATCHES = 3
_KEYS_PER_STATE_PARTITION = 10_000_000

_Job = Callable[[Lake], StreamingQuery]


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported CSV files in batches and return the streamed bronze table."""
    lake = Lake.temporary(spark)
    landing_dir = scratch.new_path(spark, "landing")
    replay(
        split_into_batches(datasets.export_records(spark, data_dir), "file_id", 2),
        deliver=lambda records_df: land_csv_files(records_df, landing_dir),
        start=lambda: jobs.follow_csv_files(lake, landing_dir),
    )
    return lake.read_data(tables.STREAMED_BRONZE)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, restart the job once with no new input, and return silver."""
    lake = Lake.temporary(spark)
    _replay_bronze(
        lake,
        _split_by_load_time(datasets.raw_sales(spark, data_dir)),
        jobs.follow_bronze,
    )
    jobs.follow_bronze(lake).awaitTermination()
    return lake.read_data(schemas.SILVER)


def stream_changes_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a seeded silver table and return the result."""
    lake = create_seeded_lake(spark, data_dir)
    _replay_changes(lake, datasets.changes(spark, data_dir), jobs.follow_changes)
    return lake.read(lake.silver).select(*schemas.SILVER.data_columns)


def stream_town_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed and return the net changes per town and year."""
    lake = Lake.temporary(spark)
    changes_df = datasets.changes(spark, data_dir)
    _replay_changes(
        lake, changes_df, _with_sized_state(changes_df, jobs.follow_town_changes)
    )
    return lake.read_data(tables.TOWN_NET_CHANGES)


def stream_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the published monthly price index."""
    lake = Lake.temporary(spark)
    _replay_bronze(
        lake,
        _split_by_load_time(datasets.raw_sales(spark, data_dir)),
        jobs.follow_price_index,
    )
    return lake.read_data(schemas.MONTHLY_PRICE_INDEX)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze followed by the incremental load and return the deduplicated filings."""
    lake = Lake.temporary(spark)
    bronze_df = datasets.raw_sales(spark, data_dir)
    batches = [
        *_split_by_load_time(bronze_df, REPLAY_BATCHES - 1),
        datasets.increment(spark, data_dir),
    ]
    _replay_bronze(
        lake, batches, _with_sized_state(bronze_df, jobs.follow_distinct_filings)
    )
    return lake.read_data(tables.DISTINCT_FILINGS)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the weekly load quality metrics."""
    lake = Lake.temporary(spark)
    _replay_bronze(
        lake,
        _split_by_load_time(datasets.raw_sales(spark, data_dir)),
        jobs.follow_load_quality,
    )
    return lake.read_data(tables.LOAD_QUALITY)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental load and return price alerts based on town statistics from bronze."""
    lake = Lake.temporary(spark)
    silver_df = silver_for_town_stats(spark, data_dir)
    lake.replace(schemas.TOWN_YEARLY_STATS, gold.town_yearly_stats(silver_df))
    _replay_bronze(
        lake,
        _split_by_load_time(datasets.increment(spark, data_dir)),
        jobs.follow_price_alerts,
    )
    return lake.read_data(tables.PRICE_ALERTS)


def _with_sized_state(input_df: DataFrame, job: Callable[..., StreamingQuery]) -> _Job:
    """Size the job's state partitions from the input row count, which bounds a replay's keys."""
    parallelism = input_df.sparkSession.sparkContext.defaultParallelism
    return partial(
        job,
        state_partitions=max(
            parallelism, input_df.count() // _KEYS_PER_STATE_PARTITION
        ),
    )


def _split_by_load_time(
    bronze_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    return split_into_batches(bronze_df, "load_timestamp", num_batches)


def _replay_bronze(lake: Lake, batches: Iterable[DataFrame], job: _Job) -> None:
    replay(batches, partial(lake.append, schemas.BRONZE), partial(job, lake))


def _replay_changes(lake: Lake, changes_df: DataFrame, job: _Job) -> None:
    batches = split_into_batches(changes_df, "batch_no", REPLAY_BATCHES)
    replay(batches, partial(lake.append, schemas.CHANGE_FEED), partial(job, lake))
