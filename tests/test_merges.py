"""Tests for merges into the silver table: partition rewrites, idempotency and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from deedlake import scratch
from deedlake.incremental import derived, merges, releases, tables
from deedlake.layers import gold
from deedlake.plans import refresh
from deedlake.schemas import SILVER, TOWN_YEARLY_STATS
from deedlake.sources.lake import Lake
from tests.support import (
    row_multiset,
    bronze,
    change,
    feed,
    make_filing,
    utc_timestamp,
    silver,
)

MISDATED = make_filing(serial_number="1", date_recorded="3/1/1999")
REDATED = MISDATED | {"date_recorded": "3/1/2001"}
UNDATED = make_filing(serial_number="2", date_recorded="")
DUPLICATE_FILING = make_filing(serial_number="3")
# Identical to DUPLICATE_FILING after conversion to silver; only the raw text differs.
CASE_VARIANT_FILING = DUPLICATE_FILING | {"town": "aldmere"}
UNCHANGED_FILING = make_filing(serial_number="4", date_recorded="3/1/2010")

BEFORE = [MISDATED, UNDATED, DUPLICATE_FILING, DUPLICATE_FILING, UNCHANGED_FILING]
AFTER = [REDATED, DUPLICATE_FILING, UNCHANGED_FILING]
CHANGES = [
    change(1, "DELETE", MISDATED),
    change(2, "INSERT", REDATED),
    change(3, "DELETE", UNDATED),
    change(4, "DELETE", DUPLICATE_FILING),
    change(4, "DELETE", DUPLICATE_FILING),
    change(5, "DELETE", CASE_VARIANT_FILING),
]

MERGES = {
    "changes": lambda lake: merges.merge_changes(lake, feed(lake.spark, CHANGES)),
    "reload": lambda lake: merges.merge_reload(lake, bronze(lake.spark, AFTER)),
}


@pytest.fixture
def lake(mergeable_lake):
    refresh.store_silver(mergeable_lake, bronze(mergeable_lake.spark, BEFORE))
    return mergeable_lake


def assert_silver_matches(lake, rows):
    assert row_multiset(lake.read(lake.silver), *SILVER.data_columns) == row_multiset(
        silver(lake.spark, rows)
    )


def files_by_year(lake) -> dict[str, set[Path]]:
    partitions = lake.partitions(lake.silver).items()
    return {
        str(year): set(Path(path.removeprefix("file:")).iterdir())
        for year, path in partitions
    }


@pytest.mark.parametrize("merge", MERGES.values(), ids=MERGES)
def test_merge_rewrites_only_affected_partitions_and_rerun_is_noop(lake, merge):
    before = files_by_year(lake)
    merge(lake)
    after = files_by_year(lake)
    assert_silver_matches(lake, AFTER)
    assert set(after) == {"2001", "2010"}
    assert after["2010"] == before["2010"]
    assert not any(
        file.exists() for year in ("1999", "2001", "None") for file in before[year]
    )

    merge(lake)
    assert files_by_year(lake) == after


@pytest.mark.parametrize("step", ["replace_partitions", "_publish", "_move_partitions"])
@pytest.mark.parametrize("merge", MERGES.values(), ids=MERGES)
def test_interrupted_merge_can_be_retried(lake, monkeypatch, merge, step):
    def inject_failure(table, updates, *_):
        if updates != {}:
            raise OSError("stopped")

    monkeypatch.setattr(lake, step, inject_failure)
    with pytest.raises(OSError, match="stopped"):
        merge(lake)

    reopened = Lake(lake.spark, lake.root, mergeable=True)
    assert_silver_matches(reopened, AFTER if step == "_move_partitions" else BEFORE)
    merge(reopened)
    assert_silver_matches(reopened, AFTER)


def test_out_of_order_delete_cancels_insert_without_broadcast(lake, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    for batch in ([change(2, "DELETE", REDATED)], [change(1, "INSERT", REDATED)]):
        merges.merge_changes(lake, feed(lake.spark, batch))
        assert_silver_matches(lake, BEFORE)
    overlapping_batch = [change(2, "DELETE", REDATED), change(3, "INSERT", REDATED)]
    merges.merge_changes(lake, feed(lake.spark, overlapping_batch))
    assert_silver_matches(lake, [*BEFORE, REDATED])


def test_reload_change_feed_updates_silver_exactly_once(lake):
    old_df = bronze(lake.spark, BEFORE)
    new_df = bronze(lake.spark, AFTER)
    with pytest.raises(RuntimeError, match="in 4 filings"):
        merges.assert_silver_up_to_date(lake, new_df)
    feed_df = derived.store_reload_feed(lake, old_df, new_df)
    merges.merge_changes(lake, feed_df)
    merges.assert_silver_up_to_date(lake, new_df)
    files = files_by_year(lake)
    merges.merge_changes(lake, feed_df)
    assert files_by_year(lake) == files
    assert_silver_matches(lake, AFTER)

    merges.merge_changes(
        lake, derived.store_reload_feed(lake, new_df, old_df, batch_no=2)
    )
    assert_silver_matches(lake, BEFORE)


def test_change_ids_are_deterministic_and_unique_across_batches(spark):
    unkeyed = make_filing(serial_number=" ")
    update = {"town": "Brisk", "load_timestamp": utc_timestamp(9)}
    old = [MISDATED, unkeyed, DUPLICATE_FILING]
    new = [REDATED, unkeyed | update, CASE_VARIANT_FILING, CASE_VARIANT_FILING]

    def collect_changes(old_rows, new_rows, batch_no=1):
        snapshots = bronze(spark, old_rows), bronze(spark, new_rows)
        return sorted(releases.build_change_feed(*snapshots, batch_no).collect())

    changes = collect_changes(old, new)
    assert (
        collect_changes(old[::-1], new[::-1]) == changes
        and collect_changes(old, old) == []
    )
    assert (
        len({row.change_id for row in changes + collect_changes(old, new, batch_no=2)})
        == 14
    )
    assert {row.changed_at.timestamp() for row in changes} == {
        utc_timestamp(9).timestamp()
    }
    updates = [
        (row.serial_number, row.change_action) for row in changes if row.is_update
    ]
    assert updates == [("1", "DELETE"), ("1", "INSERT")]


def test_full_refresh_resets_change_feed_state(lake):
    merges.merge_changes(lake, feed(lake.spark, [change(1, "DELETE", REDATED)]))
    refresh.store_silver(lake, bronze(lake.spark, AFTER))
    merges.merge_changes(lake, feed(lake.spark, [change(2, "INSERT", REDATED)]))
    assert_silver_matches(lake, [*AFTER, REDATED])


def test_incomplete_refresh_blocks_change_feed_merge(lake, monkeypatch):
    def inject_failure(_):
        raise OSError("stopped")

    MERGES["changes"](lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lake, "clear", inject_failure)
        refresh.store_silver(lake, bronze(lake.spark, BEFORE))
    with pytest.raises(RuntimeError, match="finish it before merging"):
        MERGES["changes"](lake)


def test_upsert_rejects_unkeyed_rows_and_is_idempotent(lake):
    latest = make_filing(serial_number="9", load_timestamp=utc_timestamp(2))
    superseded = make_filing(
        serial_number="9", town="Zed", load_timestamp=utc_timestamp(1)
    )
    unkeyed = [make_filing(serial_number=" "), make_filing(serial_number=None)]
    increment_df = bronze(
        lake.spark, [REDATED, CASE_VARIANT_FILING, latest, superseded, *unkeyed]
    )

    actions = dict(merges.upsert(lake, increment_df).collect())
    assert actions == {"1": "updated", "3": "updated", "9": "inserted"}
    merges.upsert(lake, increment_df)
    assert_silver_matches(
        lake, [REDATED, UNDATED, CASE_VARIANT_FILING, UNCHANGED_FILING, latest]
    )
    assert row_multiset(lake.read(tables.REJECTED_INCREMENT)) == row_multiset(
        bronze(lake.spark, unkeyed)
    )


def test_backfill_is_idempotent(lake):
    release_df = bronze(
        lake.spark, [REDATED | {"list_year": "2000.0"}, make_filing(list_year="2005")]
    )
    for _ in range(2):
        merges.backfill_list_year(lake, release_df, 2000)
        assert_silver_matches(lake, [REDATED])


def test_town_stats_update_preserves_unaffected_groups(lake):
    refresh.refresh_gold_table(lake, TOWN_YEARLY_STATS)
    unaffected_rows = row_multiset(lake.read(TOWN_YEARLY_STATS).filter("year = 2010"))
    # Simulate a previous run that failed immediately after merging silver.
    merges.merge_changes(lake, feed(lake.spark, CHANGES))
    merges.update_town_stats(lake, feed(lake.spark, CHANGES))

    expected_df = gold.town_yearly_stats(silver(lake.spark, AFTER))
    assert row_multiset(lake.read_data(TOWN_YEARLY_STATS)) == row_multiset(expected_df)
    assert (
        row_multiset(lake.read(TOWN_YEARLY_STATS).filter("year = 2010"))
        == unaffected_rows
    )


def test_merge_requires_mergeable_lake(spark, tmp_path):
    with pytest.raises(ValueError, match="mergeable"):
        merges.merge_changes(Lake(spark, str(tmp_path)), feed(spark, CHANGES))


def test_deduplication_accounts_for_every_row(spark, tmp_path):
    bronze_df = bronze(spark, [*BEFORE, make_filing(serial_number="")])
    report = derived.store_latest_sales(Lake(spark, str(tmp_path)), bronze_df)
    assert report == derived.DeduplicationReport(kept=4, superseded=1, without_key=1)
