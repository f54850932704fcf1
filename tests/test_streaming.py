"""Tests for streaming jobs, including micro-batch replay and chained jobs."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from deedlake import schemas
from deedlake.layers import gold
from deedlake.plans import refresh
from deedlake.schemas import BRONZE, CHANGE_FEED
from deedlake.sources.lake import BATCH_BYTES_SETTING, Lake, TableOwnerError
from deedlake.streaming import jobs, tables
from deedlake.streaming.replay import split_into_batches
from tests.support import (
    HEADER,
    row_multiset,
    bronze,
    change,
    feed,
    make_filing,
    silver,
)

OUTPUT_SCHEMAS = {
    jobs.follow_bronze: schemas.SILVER,
    jobs.follow_changes: schemas.MERGEABLE_SILVER,
    jobs.follow_price_index: schemas.MONTHLY_PRICE_INDEX,
    jobs.follow_distinct_filings: tables.DISTINCT_FILINGS,
    jobs.follow_town_changes: tables.TOWN_NET_CHANGES,
    jobs.follow_load_quality: tables.LOAD_QUALITY,
}


def start(job, lake):
    has_unbounded_state = job in (
        jobs.follow_distinct_filings,
        jobs.follow_town_changes,
    )
    return job(lake, state_partitions=2) if has_unbounded_state else job(lake)


def delete_first_checkpoint_commit(lake, table):
    """Clear the commit log to simulate a crash between writing and committing the first batch."""
    commits_dir = Path(
        lake.root.removeprefix("file:"), "checkpoints", table.name, "commits"
    )
    for file in commits_dir.iterdir():
        file.unlink()


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS, ids=lambda job: job.__name__)
def test_batch_replay_is_idempotent(spark, tmp_path, job):
    table = OUTPUT_SCHEMAS[job]
    lake = Lake(spark, str(tmp_path), mergeable=table == schemas.MERGEABLE_SILVER)
    lake.append(BRONZE, bronze(spark, [make_filing(), make_filing()]))
    lake.append(CHANGE_FEED, feed(spark, [change(1, "INSERT", make_filing())]))
    start(job, lake).awaitTermination()
    first_run_rows = row_multiset(lake.read_data(table))

    delete_first_checkpoint_commit(lake, table)
    replay_query = start(job, lake)
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == 0
    assert first_run_rows and row_multiset(lake.read_data(table)) == first_run_rows


@pytest.mark.parametrize(
    "job", [*OUTPUT_SCHEMAS, jobs.follow_price_alerts], ids=lambda job: job.__name__
)
def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, job):
    table = OUTPUT_SCHEMAS.get(job, tables.PRICE_ALERTS)
    lake = Lake(spark, str(tmp_path), mergeable=table == schemas.MERGEABLE_SILVER)
    low_price_df = silver(spark, [make_filing(sale_amount="2000")])
    lake.replace(schemas.TOWN_YEARLY_STATS, gold.town_yearly_stats(low_price_df))
    for year in (2001, 2002):
        existing_files = set(tmp_path.glob("bronze/raw_*/*.parquet"))
        sale = make_filing(date_recorded=f"3/1/{year}", source_file=str(year))
        lake.append(BRONZE, bronze(spark, [sale]))
        lake.append(CHANGE_FEED, feed(spark, [change(year, "INSERT", sale)]))
        for file in (
            existing_files
            and set(tmp_path.glob("bronze/raw_*/*.parquet")) - existing_files
        ):
            os.utime(file, (0, 0))
        start(job, lake).awaitTermination()
    assert lake.read(table).count() == 2


def test_backlog_processing_respects_batch_size_and_state_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    lake = Lake(session, str(tmp_path))
    for serial in "121":
        lake.append(BRONZE, bronze(session, [make_filing(serial_number=serial)]))
    query = jobs.follow_distinct_filings(lake, state_partitions=5)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert lake.read(tables.DISTINCT_FILINGS).count() == 2


def test_streaming_and_batch_jobs_cannot_write_to_same_table(lake):
    lake.append(BRONZE, bronze(lake.spark, [make_filing()]))
    jobs.follow_bronze(lake).awaitTermination()
    with pytest.raises(TableOwnerError, match="belongs to a stream"):
        refresh.refresh_silver(lake)

    lake.recreate(schemas.SILVER)
    refresh.refresh_silver(lake)
    with pytest.raises(TableOwnerError, match="batch job"):
        jobs.follow_bronze(lake)

    lake.recreate(schemas.SILVER)
    jobs.follow_bronze(lake).awaitTermination()
    assert lake.read(schemas.SILVER).count() == 1


def test_bronze_streams_into_mergeable_lake_exactly_once(mergeable_lake):
    lake, spark = mergeable_lake, mergeable_lake.spark
    lake.append(BRONZE, bronze(spark, [make_filing(), make_filing()]))
    jobs.follow_bronze(lake).awaitTermination()
    delete_first_checkpoint_commit(
        lake, replace(lake.silver, name="sales_validated_from_raw_sales")
    )
    lake.append(BRONZE, bronze(spark, [make_filing()]))
    jobs.follow_bronze(lake).awaitTermination()
    assert row_multiset(lake.read(lake.silver), "serial_number", "sale_year") == {
        ("1", 2001): 3
    }


def test_landed_files_are_ingested_into_silver_exactly_once(lake, tmp_path):
    landing_dir = tmp_path / "inbox"

    def run_pipeline():
        jobs.follow_csv_files(lake, str(landing_dir)).awaitTermination()
        jobs.follow_bronze(lake, source=tables.STREAMED_BRONZE).awaitTermination()

    run_pipeline()
    (landing_dir / "a b.csv").write_text(f"{HEADER}\n1\n1\n")
    run_pipeline()
    delete_first_checkpoint_commit(lake, tables.STREAMED_BRONZE)
    (landing_dir / "c.csv").write_text("Town,Serial Number\nAldmere,2\n")
    run_pipeline()
    run_pipeline()
    for table in (tables.STREAMED_BRONZE, schemas.SILVER):
        assert row_multiset(lake.read(table), "serial_number") == {("1",): 2, ("2",): 1}


def test_price_alerts_use_latest_benchmark_as_of_sale_year(lake):
    def make_sale(year, amount):
        return make_filing(date_recorded=f"3/1/{year}", sale_amount=str(amount))

    refresh.refresh_silver(
        lake, bronze(lake.spark, [make_sale(2001, 30_000), make_sale(2005, 900_000)])
    )
    refresh.refresh_gold_table(lake, schemas.TOWN_YEARLY_STATS)
    new_sales = [
        make_sale(2000, 2000),
        make_sale(2004, 90_000),
        make_sale(2004, 90_001),
        make_sale(2030, 90_001),
    ]
    lake.append(BRONZE, bronze(lake.spark, new_sales))
    query = jobs.follow_price_alerts(lake, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert row_multiset(lake.read(tables.PRICE_ALERTS), "benchmark_year", "alert") == {
        (2001, "high"): 1,
        (2005, "low"): 1,
    }


@pytest.mark.parametrize(("values", "sizes"), [(1, [1]), (2, [1, 1]), (10, [3, 3, 4])])
def test_split_into_batches_assigns_each_row_once(spark, values, sizes):
    assert [
        df.count() for df in split_into_batches(spark.range(-4, values - 4), "id", 3)
    ] == sizes
