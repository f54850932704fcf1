"""Tests for persisted tables, intermediate tables and the jobs that populate the lake."""

from __future__ import annotations

import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from deedlake import schemas, scratch
from deedlake.plans import nightly, refresh, routines, setup
from deedlake.plans.ingest import LoadReport, ingest
from deedlake.plans.threads import run_concurrently
from deedlake.schemas import BRONZE, SILVER, TOWN_YEARLY_STATS
from deedlake.sources.lake import ROOT_SETTING, Lake
from tests.support import (
    HEADER,
    row_multiset,
    bronze,
    make_filing,
    utc_timestamp,
    explain_plan,
)


@pytest.fixture
def files(tmp_path):
    records = [
        "1,2000,3/1/2001,Aldmere,1 Elm,7000,10000,0.7,Residential",
        "1,2000,3/1/2001,Aldmere,1 Elm,7000,10000,0.7,Residential",
        "2,2001,3/1/2002,Brisk,2 Elm,7000,30000,0.7,Residential,,07",
        "3,2001,3/1/2002,,3 Elm,7000,30000,0.7,Residential",
    ]
    path = tmp_path / "sales.csv"
    path.write_text("\n".join([HEADER, *records]))
    return str(path)


NIGHTLY_COUNTS = {
    ("raw_sales", 4, 4),
    ("sales_validated", 4, 3),
    ("town_yearly_stats", 1, 2),
    ("property_type_trends", 2, 3),
    ("monthly_price_index", 2, 3),
    ("market_summary", 6, 3),
}


# Each column is name[:type], defaulting to string; $ is shorthand for decimal(12,2) amounts.
CORE_COLUMNS = {
    "bronze.raw_sales": """
        serial_number list_year date_recorded town address assessed_value sale_amount sales_ratio
        property_type residential_type non_use_code assessor_remarks opm_remarks location
        load_timestamp:timestamp source_file""",
    "silver.sales_validated": """
        serial_number list_year:int date_recorded:date sale_year:int sale_month:int sale_quarter:int
        town address assessed_value:$ sale_amount:$ sales_ratio:double price_per_ratio:double
        property_type residential_type non_use_code assessor_remarks opm_remarks location
        is_valid_sale:boolean is_arms_length:boolean data_quality_score:int
        processed_timestamp:timestamp""",
    "gold.town_yearly_stats": """
        town year:int total_sales:bigint total_volume:decimal(18,2) avg_sale_price:$
        median_sale_price:$ min_sale_price:$ max_sale_price:$ avg_assessed_value:$
        avg_sales_ratio:double created_at:timestamp""",
    "gold.property_type_trends": """
        property_type residential_type year:int quarter:int total_sales:bigint avg_price:$
        median_price:$ price_growth_yoy:double created_at:timestamp""",
    "gold.monthly_price_index": """
        year:int month:int property_type avg_price:$ sales_volume:bigint price_index:double
        mom_change:double yoy_change:double created_at:timestamp""",
    "gold.market_summary": "metric_name metric_value:variant metric_date:date created_at:timestamp",
}


def fail_while_writing(lake, table):
    failing_df = lake.spark.range(1).select(
        *[raise_error("disk full").alias(c) for c in table.columns]
    )
    lake.replace(table, failing_df)


def test_reset_creates_empty_tables_with_declared_schemas(lake):
    lake.append(BRONZE, bronze(lake.spark, [make_filing()]))
    setup.reset_layers(lake)
    assert row_multiset(setup.list_columns(lake)) == {
        (*table.split("."), name, position, data_type or "string"): 1
        for table, columns in CORE_COLUMNS.items()
        for position, column in enumerate(
            columns.replace("$", "decimal(12,2)").split(), start=1
        )
        for name, _, data_type in [column.partition(":")]
    }
    assert row_multiset(setup.table_counts(lake, lake.core_tables), "record_count") == {
        (0,): 6
    }
    assert (
        lake.spark.catalog.getTable(lake.declare(BRONZE)).description == BRONZE.comment
    )


def test_sql_insert_populates_audit_column_defaults(lake):
    lake.spark.sql(f"INSERT INTO {lake.declare(BRONZE)} (town) VALUES ('Aldmere')")
    row = lake.read(BRONZE).first()
    assert (row.source_file, row.load_timestamp is None) == (
        schemas.SOURCE_LABEL,
        False,
    )


def test_as_of_overrides_processed_timestamp(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"), as_of=utc_timestamp())
    refresh.refresh_silver(lake, bronze(spark, [make_filing()]))
    assert lake.read(SILVER).toArrow()["processed_timestamp"].to_pylist() == [
        utc_timestamp()
    ]


def test_lake_name_cannot_be_reused_with_different_root(spark, tmp_path):
    Lake(spark, str(tmp_path / "first"), "shared_name").declare(BRONZE)
    with pytest.raises(ValueError, match="belongs to a lake outside"):
        setup.reset_layers(Lake(spark, str(tmp_path / "second"), "shared_name"))


def test_reading_lake_with_mismatched_layout_raises(mergeable_lake):
    spark = mergeable_lake.spark
    refresh.store_silver(mergeable_lake, bronze(spark, [make_filing()]))
    spark.sql(f"DROP TABLE {mergeable_lake.declare(mergeable_lake.silver)}")
    with pytest.raises(ValueError, match="mergeable"):
        Lake(spark, mergeable_lake.root).read(SILVER)
    reopened = Lake(spark, mergeable_lake.root, mergeable=True)
    assert reopened.read(reopened.silver).count() == 1


def test_recreate_can_change_table_layout(spark, tmp_path):
    for mergeable in (False, True, False):
        lake = Lake(spark, str(tmp_path), mergeable=mergeable)
        lake.recreate(lake.silver)
        refresh.store_silver(lake, bronze(spark, [make_filing()]))
        all_files_df = spark.read.parquet(
            lake.path(lake.silver), recursiveFileLookup=True
        )
        assert lake.read(lake.silver).count() == all_files_df.count() == 1


def test_concurrent_readers_see_all_rows_of_partitioned_table(mergeable_lake):
    spark = mergeable_lake.spark
    table = mergeable_lake.silver
    refresh.store_silver(mergeable_lake, bronze(spark, [make_filing()]))
    spark.sql(f"DROP TABLE {mergeable_lake.declare(table)}")
    reopened = Lake(spark, mergeable_lake.root, mergeable=True)

    def count_after_delay(seconds: float) -> int:
        time.sleep(seconds)
        return reopened.read(table).count()

    readers = {i: partial(count_after_delay, i / 50) for i in range(8)}
    assert set(dict(run_concurrently(spark, readers)).values()) == {1}


def test_failed_write_preserves_rows_and_leaves_no_orphan_files(lake):
    lake.append(BRONZE, bronze(lake.spark, [make_filing()]))
    with pytest.raises(PySparkException, match="disk full"):
        fail_while_writing(lake, BRONZE)
    assert lake.superseded_folders() == []
    assert refresh.refresh_silver(Lake(lake.spark, lake.root)).total_records == 1


def test_lake_instance_deletes_only_its_own_superseded_versions(lake):
    second_lake = Lake(lake.spark, lake.root)
    version_dirs = []
    for row_count, writer in enumerate([lake, second_lake, second_lake], start=1):
        writer.replace(BRONZE, bronze(lake.spark, [make_filing()] * row_count))
        version_dirs.append(writer.path(BRONZE))
        assert lake.read(BRONZE).count() == row_count
    assert [Path(path.removeprefix("file:")).exists() for path in version_dirs] == [
        True,
        False,
        True,
    ]
    assert set(lake.superseded_folders()) & set(version_dirs) == {version_dirs[0]}


def test_journal_tracks_length_and_latest_entry(lake):
    journal = lake.journal("job")
    for i in range(10):
        assert (len(journal), journal.latest().get("number", -1)) == (i, i - 1)
        journal.record(number=i)


def test_empty_or_unreadable_source_leaves_tables_unchanged(lake, files, tmp_path):
    nightly.refresh_all(lake, files)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with pytest.raises(FileNotFoundError, match="no file"):
        nightly.refresh_all(lake, str(landing_dir))
    (landing_dir / "damaged.csv.gz").write_text(
        "Made up for the test, and not compressed."
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        nightly.refresh_all(lake, [files, str(landing_dir)])
    assert (
        set(row_multiset(setup.table_counts(lake, lake.core_tables).drop("layer")))
        == NIGHTLY_COUNTS
    )


def test_ingest_overwrites_bronze_and_returns_load_report(lake, files):
    assert ingest(lake, files, limit=1) == LoadReport(1, {"Aldmere": 1})
    assert ingest(lake, files) == LoadReport(4, {"Aldmere": 2, "": 1, "Brisk": 1})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest(lake, files + ".missing")
    assert lake.read(BRONZE).count() == 4


def test_gold_refresh_reports_null_key_groups(lake):
    null_type_row = make_filing(property_type=None)
    rows = [make_filing(), null_type_row, null_type_row | {"date_recorded": "2/1/2001"}]
    refresh.refresh_silver(lake, bronze(lake.spark, rows))
    reports = refresh.refresh_gold(lake)
    assert [(r.table_name, r.record_count, r.null_key_groups) for r in reports] == [
        ("town_yearly_stats", 1, 0),
        ("property_type_trends", 1, 1),
        ("monthly_price_index", 1, 2),
        ("market_summary", 6, 0),
    ]
    assert set(row_multiset(reports[2].left_out, "month", "property_type")) == {
        (2, None),
        (3, None),
    }


def test_routines_read_lake_root_from_spark_conf(lake, files):
    ingest(lake, files)
    lake.spark.conf.set(ROOT_SETTING, lake.root)
    try:
        assert (
            routines.rebuild_silver()
            == "Silver transformation completed: 4 records processed"
        )
        assert routines.rebuild_gold() == (
            "Gold aggregation complete. Town stats aggregated: 2 records. "
            "Property trends aggregated"
        )
    finally:
        lake.spark.conf.unset(ROOT_SETTING)
    assert not lake.journal(schemas.MONTHLY_PRICE_INDEX.name).latest()


@pytest.mark.parametrize(
    "unfinished", [slice(0, 6), slice(1, 6), slice(2, 3), slice(5, 6)]
)
def test_nightly_run_resumes_from_failed_stage(lake, files, unfinished):
    table = lake.core_tables[unfinished.start]
    stages_with_failure = {
        **nightly.build_stages(lake, files),
        table: lambda: fail_while_writing(lake, table),
    }
    with pytest.raises(PySparkException, match="disk full"):
        nightly.run_stages(lake, files, stages_with_failure)

    reopened = Lake(lake.spark, lake.root)
    executed_stages = nightly.run_stages(
        reopened, files, nightly.build_stages(reopened, files)
    )
    assert executed_stages == [table.name for table in lake.core_tables[unfinished]]
    counts_df = setup.table_counts(reopened, reopened.core_tables)
    assert set(row_multiset(counts_df.drop("layer"))) == NIGHTLY_COUNTS


def test_nightly_run_reruns_stages_when_checkpoint_is_stale(lake, files):
    def fail():
        raise OSError("stopped")

    def run_and_fail_at_gold():
        with pytest.raises(OSError, match="stopped"):
            nightly.run_stages(lake, files, stages | {TOWN_YEARLY_STATS: fail})

    stages = dict.fromkeys([BRONZE, SILVER, TOWN_YEARLY_STATS], lambda: None)
    stage_names = [table.name for table in stages]

    run_and_fail_at_gold()
    Path(files).write_text(HEADER)
    assert nightly.run_stages(lake, files, stages) == stage_names
    assert nightly.run_stages(lake, files, stages) == stage_names

    run_and_fail_at_gold()
    refresh.store_silver(lake, bronze(lake.spark, [make_filing()]))
    assert nightly.run_stages(lake, files, stages) == stage_names[1:]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file_uri,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file_uri


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        (file_uri,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    unscoped_file = write_scratch_file()
    with scratch.scope(spark):
        scoped_file = write_scratch_file()
    assert (
        unscoped_file.exists(),
        scoped_file.exists(),
        write_scratch_file().exists(),
    ) == (True, False, True)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_only_tables_below_size_threshold_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = scratch.materialize_with_metrics(
        session.range(100).selectExpr("id", "array(repeat('x', 200)) AS texts")
    )
    assert "Broadcast" not in explain_plan(session.range(5).join(table.lookup, "id"))
    assert "Broadcast" in explain_plan(
        session.range(5).join(table.lookup_of("id"), "id")
    )
