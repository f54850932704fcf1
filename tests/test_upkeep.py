"""Tests for table maintenance: compaction, star schema loads, repairs and point-in-time gold."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime

import pytest

from deedlake import schemas
from deedlake.incremental import compaction, star
from deedlake.plans import history, refresh
from deedlake.quality import quarantine, repairs
from deedlake.sources.lake import Lake
from tests.support import row_multiset, bronze, make_filing, utc_timestamp, silver

KB = 1024


def file_stats_by_partition(lake, table) -> dict:
    return {
        row.partition: row for row in compaction.get_file_stats(lake, table).collect()
    }


@pytest.mark.parametrize("mergeable", [True, False], ids=["by year", "plain"])
def test_compaction_preserves_data_across_failure_and_retry(
    spark, tmp_path, monkeypatch, mergeable
):
    lake = Lake(spark, str(tmp_path), mergeable=mergeable)
    days = ["3/1/2001", ""] * 20 + ["3/1/2002"]
    rows = [
        make_filing(serial_number=str(n), date_recorded=day)
        for n, day in enumerate(days)
    ]
    refresh.store_silver(lake, bronze(spark, rows).repartition(6))
    expected = row_multiset(lake.read(lake.silver))
    partition_paths = mergeable and lake.partitions(lake.silver)

    def inject_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lake, "_publish", inject_failure)
        compaction.compact(lake, lake.silver)
    assert row_multiset(lake.read(lake.silver)) == expected

    years = (2001, 2002, None) if mergeable else (None,)
    stats_df = compaction.compact(lake, lake.silver)
    assert row_multiset(stats_df, "partition", "files") == {
        (year, 1): 1 for year in years
    }
    assert row_multiset(lake.read(lake.silver)) == expected
    assert not mergeable or lake.partitions(lake.silver)[2002] == partition_paths[2002]

    version = len(lake.journal(lake.silver.name))
    compaction.compact(lake, lake.silver)
    assert len(lake.journal(lake.silver.name)) == version


def test_compaction_splits_oversized_file(mergeable_lake):
    lake, rng = mergeable_lake, random.Random(1)
    rows = [make_filing(assessor_remarks=rng.randbytes(200).hex()) for _ in range(2000)]
    refresh.store_silver(lake, bronze(lake.spark, rows).coalesce(1))
    before = file_stats_by_partition(lake, lake.silver)[2001]
    (after,) = compaction.compact(lake, lake.silver, target_bytes=100 * KB).collect()
    assert after.largest <= 200 * KB < before.largest
    assert after.files <= 1 + 2 * before.bytes / (100 * KB)


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(lake):
    base_filing = make_filing(serial_number="1")
    no_type = make_filing(serial_number="2", property_type=None)
    first_load = [
        base_filing,
        base_filing,
        no_type | {"address": None},
        make_filing(serial_number="3", sale_amount="5"),
    ]
    second_load = [
        base_filing
        | {"serial_number": "4", "address": "1  elm st", "date_recorded": "4/1/2001"},
        no_type | {"serial_number": "5", "address": "", "property_type": ""},
        no_type | {"serial_number": "6", "address": None},
    ]
    star.load_facts(lake, silver(lake.spark, first_load), 1)
    first_load_facts = row_multiset(star.read_facts_with_dimensions(lake))
    for load_no, rows in ((2, second_load), (1, first_load), (2, second_load)):
        star.load_facts(lake, silver(lake.spark, rows), load_no)
    star.check_referential_integrity(lake)

    facts_df = star.read_facts_with_dimensions(lake)
    assert row_multiset(facts_df.filter("load_no = 1")) == first_load_facts
    assert row_multiset(
        facts_df, "serial_number", "address_key", "property_first_load", "sale_quarter"
    ) == {
        ("1", "1 ELM ST", 1, 1): 2,
        ("2", None, 1, 1): 1,
        ("4", "1 ELM ST", 1, 2): 1,
        ("5", "", 2, 1): 1,
        ("6", None, 1, 1): 1,
    }
    for dimension, member_count in zip(star.DIMENSIONS, (3, 3, 2)):
        ids = row_multiset(lake.read(dimension.table), dimension.id)
        assert ids == {(number + 1,): 1 for number in range(member_count)}
    with pytest.raises(ValueError, match="cannot follow"):
        star.load_facts(lake, silver(lake.spark, first_load), 0)

    lake.clear(star.DIMENSIONS[1].table)
    with pytest.raises(RuntimeError, match="type_id . has 0 rows"):
        star.check_referential_integrity(lake)


def test_quarantine_repair_separates_recovered_rows_and_is_idempotent(lake):
    rows = [
        make_filing(),
        make_filing(sale_amount="$5000"),
        make_filing(sale_amount="$6000", date_recorded="x"),
    ]
    quarantine.split_bronze(lake, bronze(lake.spark, rows))
    for _ in range(2):
        repairs.repair_quarantine(lake)
    recovered_df, remaining_df = map(
        lake.read, (repairs.RECOVERED_SALES, repairs.REMAINING_QUARANTINE)
    )
    assert row_multiset(recovered_df, "sale_amount", "data_quality_score") == {
        (5000, 100): 1
    }
    assert row_multiset(remaining_df, "sale_amount", "remaining_checks") == {
        ("$6000", "date"): 1
    }


def test_rebuild_gold_as_of_matches_refresh_of_rows_loaded_by_cutoff(lake, tmp_path):
    cutoff = datetime(2024, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    on_time = [make_filing(), make_filing(sale_amount="50000", load_timestamp=cutoff)]
    late = make_filing(sale_amount="900000", load_timestamp=utc_timestamp(2, hour=0))
    refresh.store_silver(lake, bronze(lake.spark, on_time))
    refresh.refresh_gold(lake)

    as_of_lake = Lake(lake.spark, str(tmp_path / "past"))
    bronze_df = bronze(lake.spark, [*on_time, late])
    history.rebuild_gold_as_of(bronze_df, date(2024, 1, 1), as_of_lake)
    assert row_multiset(history.union_gold_tables(as_of_lake)) == row_multiset(
        history.union_gold_tables(lake)
    )
    assert row_multiset(as_of_lake.read(schemas.MARKET_SUMMARY), "metric_date") == {
        (date(2024, 1, 1),): 6
    }
    with pytest.raises(ValueError, match="lake in use"):
        history.rebuild_gold_as_of(bronze_df, date(2024, 1, 1), lake)
