"""Start the streaming jobs for a lake.

Each job stores its checkpoint in the lake under the name of its target table and resumes from it on
restart. By default, a job processes all available data and stops. Set `every` to a trigger
interval, such as "5 minutes", to keep it running.

Micro-batches are safe to replay after a failure. Appends go through the file sink's commit log, and
all other writes either overwrite the batch's previous output or are idempotent merges. A table that
a stream appends to rejects other writers until it is reset.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deedlake import schemas, scratch
from deedlake.incremental.merges import merge_appended, merge_changes
from deedlake.layers import gold
from deedlake.layers.bronze import to_bronze
from deedlake.layers.silver import to_silver
from deedlake.schemas import BRONZE, CHANGE_FEED, Table
from deedlake.session import temporary_settings
from deedlake.sources import csv_files, listing
from deedlake.sources.lake import Lake
from deedlake.streaming import monitors, tables

# The number of state partitions is fixed once a checkpoint exists, so start with a high count for
# unbounded state. Budget about 100 million keys per partition.
STATE_PARTITIONS = 4096

# Keep unbounded state on disk in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.RLock()


def follow_csv_files(
    lake: Lake, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each new CSV file in `landing_dir` into the streamed bronze table exactly once.

    The stream contains only file paths. Each micro-batch is loaded with the batch reader, which
    can map columns using each file's own header.
    """
    table = tables.STREAMED_BRONZE

    @scratch.scope(lake.spark)
    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = listing.to_glob_escaped_paths(
            row.file_path for row in files_df.collect()
        )
        # Skip committed batches: rewriting one would duplicate its rows in downstream streams.
        if paths and batch_id not in lake.partitions(table):
            bronze_df = to_bronze(
                csv_files.read_by_header(lake.spark, paths), keep=["file_id"]
            )
            lake.add_partition(table, bronze_df, batch_id)

    new_files_df = listing.watch_files(lake.spark, landing_dir)
    return _start_stream(
        lake, table.name, new_files_df.writeStream.foreachBatch(load_batch), every
    )


def follow_bronze(
    lake: Lake, every: str | None = None, source: Table = BRONZE
) -> StreamingQuery:
    """Stream new bronze rows into silver with typed columns and quality scores.

    In a mergeable lake, rows are merged rather than appended so other merges can still write to it.
    """
    bronze_df = lake.read_stream(source)
    if lake.silver == schemas.SILVER:
        return _start_append_stream(lake, lake.silver, to_silver(bronze_df), every)
    writer = bronze_df.writeStream.foreachBatch(partial(merge_appended, lake))
    return _start_stream(lake, f"{lake.silver.name}_from_{source.name}", writer, every)


def follow_changes(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of the change feed into the silver table of a mergeable lake."""
    changes_df = lake.read_stream(CHANGE_FEED)
    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_changes(lake, batch_df)
    )
    return _start_stream(lake, lake.silver.name, writer, every)


def follow_price_index(
    lake: Lake, every: str | None = None, source: Table = BRONZE
) -> StreamingQuery:
    """Publish the monthly price index after each bronze micro-batch.

    The state is a count and a sum per month and type. The index is fully recomputed from it each
    time, since one late-arriving sale in the base year restates an entire series.
    """
    index_table = schemas.MONTHLY_PRICE_INDEX
    totals_df = gold.monthly_totals(to_silver(lake.read_stream(source)))
    return _publish(
        lake,
        index_table,
        gold.drop_null_keys(totals_df, index_table),
        every,
        gold.with_price_index,
    )


def follow_distinct_filings(
    lake: Lake,
    every: str | None = None,
    source: Table = BRONZE,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Deduplicate the stream of bronze filings. The state holds one key per filing."""
    filings_df = monitors.drop_resends(lake.read_stream(source))
    with _use_large_state_settings(lake.spark, state_partitions):
        return _start_append_stream(lake, tables.DISTINCT_FILINGS, filings_df, every)


def follow_town_changes(
    lake: Lake, every: str | None = None, state_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Publish the feed's net changes per town and year. The state holds one key per change."""
    totals_df = monitors.town_net_changes(lake.read_stream(CHANGE_FEED))
    with _use_large_state_settings(lake.spark, state_partitions):
        return _publish(lake, tables.TOWN_NET_CHANGES, totals_df, every)


def follow_load_quality(
    lake: Lake, every: str | None = None, source: Table = BRONZE
) -> StreamingQuery:
    """Publish weekly load quality metrics after each bronze micro-batch."""
    metrics_df = monitors.weekly_load_quality(lake.read_stream(source))
    return _publish(lake, tables.LOAD_QUALITY, metrics_df, every)


def follow_price_alerts(
    lake: Lake, every: str | None = None, source: Table = BRONZE
) -> StreamingQuery:
    """Append an alert for each new sale that is a price outlier against the town statistics."""
    sales_df = to_silver(lake.read_stream(source))
    alerts_df = monitors.price_alerts(sales_df, lake.read(schemas.TOWN_YEARLY_STATS))
    return _start_append_stream(lake, tables.PRICE_ALERTS, alerts_df, every)


def _start_append_stream(
    lake: Lake, table: Table, df: DataFrame, every: str | None
) -> StreamingQuery:
    sink_dir = lake.stream_target(table)
    writer = (
        table.conform(df, lake.as_of)
        .writeStream.format("parquet")
        .option("path", sink_dir)
    )
    # Name the checkpoint after the sink directory so that resetting the table forces a full backfill.
    return _start_stream(lake, sink_dir.rpartition("/")[2], writer, every)


def _publish(
    lake: Lake,
    table: Table,
    aggregated_df: DataFrame,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: lake.replace(table, transform(batch_df))
    )
    # The state is as small as the table and is never coalesced, so one partition per core is enough.
    parallelism = str(lake.spark.sparkContext.defaultParallelism)
    with _override_settings(
        lake.spark,
        {
            _SHUFFLE_PARTITIONS_SETTING: lake.spark.conf.get(
                _SHUFFLE_PARTITIONS_SETTING, parallelism
            )
        },
    ):
        return _start_stream(lake, table.name, writer, every)


def _start_stream(
    lake: Lake, name: str, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = f"{lake.root}/checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _use_large_state_settings(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    store_settings = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_SETTINGS.items()
    }
    return _override_settings(
        spark, store_settings | {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings under a lock, since streams copy them at startup."""
    with _SETTINGS_LOCK, temporary_settings(spark, settings):
        yield
