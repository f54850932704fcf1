"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest

from deedlake import scratch
from deedlake.functions.text import filing_key
from deedlake.incremental import merges, versions
from deedlake.layers import gold, reports
from deedlake.layers.bronze import to_bronze
from deedlake.layers.silver import market_sales, to_silver
from deedlake.plans import refresh
from deedlake.properties import resales
from deedlake.schemas import BRONZE
from deedlake.sources import csv_files, datasets
from deedlake.sources.lake import Lake
from tests.support import (
    HEADER,
    bronze,
    change,
    data_dir,
    feed,
    make_filing,
    explain_plan,
    count_shuffled_rows,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def raw(spark):
    return datasets.raw_sales(spark, data_dir("sf0.001"))


@pytest.fixture
def plain(spark, monkeypatch):
    """Return a session with forced skew join optimization and key table broadcasts disabled."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_to_silver_is_one_codegen_stage_within_jit_limit(raw):
    silver_df = to_silver(raw, keep=[filing_key()])
    assert not re.search("Exchange|Python", explain_plan(silver_df))
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(silver_df, "codegen")
    )
    assert int(method_size) < JIT_LIMIT


def test_csv_cleaning_codegen_is_within_jit_limit(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(HEADER)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bronze_df = BRONZE.conform(
        to_bronze(csv_files.read_by_header(session, str(tmp_path)))
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(bronze_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_filters_on_typed_columns_do_not_duplicate_parsing(raw):
    df = (
        market_sales(to_silver(raw))
        .filter("sale_year > 2005")
        .select("sale_year", "sale_month")
    )
    assert explain_plan(df).count("(?!0000)") == 1


def test_reports_prune_unused_bronze_columns(raw):
    plan = explain_plan(reports.top_towns_by_sales(to_silver(raw)))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", schema)
        == "serial_number date_recorded town sale_amount".split()
    )


def test_price_index_uses_one_scan_with_filter_pushdown_and_no_join(lake, raw):
    refresh.store_silver(lake, raw)
    plan = explain_plan(gold.monthly_price_index(lake.read(lake.silver)))
    (filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(is_valid_sale,true)" in filters
        and "GreaterThan(sale_amount" in filters
    )
    assert "Join" not in plan


def test_latest_filings_use_partial_aggregation_before_shuffle(raw):
    plan = explain_plan(versions.get_latest_filings(raw))
    assert "partial_max" in plan and "Window" not in plan


def test_merge_prunes_unaffected_year_partitions(mergeable_lake, raw, monkeypatch):
    refresh.store_silver(mergeable_lake, raw)
    written_dfs = []
    for writer in ("append", "replace_partitions"):
        monkeypatch.setattr(
            mergeable_lake, writer, lambda _, df, *years: written_dfs.append(df)
        )
    merges.merge_changes(
        mergeable_lake, feed(raw.sparkSession, [change(1, "INSERT", make_filing())])
    )
    for df, table in zip(
        written_dfs, ("applied_changes", "sales_validated"), strict=True
    ):
        (scan,) = re.findall(
            rf"\) Scan parquet \S+{table}\n(?:.+\n)+", explain_plan(df)
        )
        assert re.search(r"PartitionFilters: .*sale_year#\d+ = 2001", scan)


def test_merge_without_broadcast_does_not_shuffle_unchanged_rows(
    plain, tmp_path, monkeypatch
):
    lake = Lake(plain, str(tmp_path), mergeable=True)
    filings = [make_filing(serial_number=str(number)) for number in range(20_000)]
    refresh.store_silver(lake, bronze(plain, filings))
    write_metrics = []

    def record_write_metrics(table, df, years):
        write_metrics.append((df.count(), count_shuffled_rows(df)))

    monkeypatch.setattr(lake, "replace_partitions", record_write_metrics)
    merges.merge_changes(
        lake, feed(plain, [change(n, "DELETE", filings[n]) for n in range(100)])
    )
    ((written_count, shuffled_count),) = write_metrics
    assert written_count == 19_900 and 100 <= shuffled_count < 1000


@pytest.mark.parametrize("job", ["upsert", "double filings"])
def test_hot_key_avoids_skew_without_session_tuning(plain, tmp_path, monkeypatch, job):
    """Hot key rows must be aggregated before the join, which would shuffle them to one task."""
    lake = Lake(plain, str(tmp_path), mergeable=True)
    unique_filings = [
        make_filing(serial_number=str(n), address=f"{n} Oak") for n in range(2, 100)
    ]
    refresh.store_silver(lake, bronze(plain, [make_filing()] * 20_000 + unique_filings))
    original_store = scratch._store
    shuffled_counts = []

    def store_and_count(df):
        shuffled_counts.append(count_shuffled_rows(df.select("*")))
        return original_store(df)

    monkeypatch.setattr(scratch, "_store", store_and_count)
    if job == "upsert":
        merges.upsert(lake, bronze(plain, [make_filing()]))
    else:
        resales.double_filed_sales(lake.read(lake.silver))
    assert 0 < max(shuffled_counts) < 1000
