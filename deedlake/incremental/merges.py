"""Jobs that update the silver table in place, rewriting only the affected sale year partitions.

They require a lake opened with `mergeable=True`. Each job is idempotent and can be safely rerun
after an interruption at any point.

A change feed describes changes since the last full snapshot, so it may follow a refresh or a
reload, but must not be mixed with upserts or backfills of the same filings.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions.money import sum_amounts
from deedlake.functions.text import filing_key
from deedlake.incremental import change_log
from deedlake.incremental.releases import diff_row_counts
from deedlake.incremental.tables import REJECTED_INCREMENT
from deedlake.incremental.versions import has_valid_key, get_latest_filings
from deedlake.layers import gold
from deedlake.layers.silver import in_years, market_sales, to_silver
from deedlake.operators.key_sets import KeySet
from deedlake.operators.rows import repeat_rows, union_all
from deedlake.schemas import APPLIED_CHANGES, MERGEABLE_SILVER, TOWN_YEARLY_STATS
from deedlake.sources.lake import Lake, repartition_for_write

Years = set[int | None]

log = logging.getLogger(__name__)


def to_typed_changes(changes: DataFrame) -> DataFrame:
    """Convert inserts and deletes to silver rows with `change_id` and a `delta` of 1 or -1."""
    action = col("change_action")
    delta = when(action == "INSERT", 1).otherwise(-1).alias("delta")
    supported_changes = changes.filter(action.isin("INSERT", "DELETE"))
    return to_silver(supported_changes, keep=[filing_key(), "change_id", delta])


def merge_changes(lake: Lake, changes: DataFrame) -> None:
    """Merge any subset of the bronze change feed into silver, idempotently and in any order.

    A filing's final row count is its count before the first change, plus inserts, minus deletes,
    floored at zero. Changes are logged before silver is written, and row counts are then derived
    from the log rather than adjusted by a delta. As a result, redelivered changes have no effect,
    and an out-of-order delete still cancels its insert.
    """
    with scratch.scope(lake.spark):
        _apply_changes(lake, to_typed_changes(changes).distinct())


def merge_appended(lake: Lake, bronze: DataFrame, batch_id: int) -> None:
    """Append a batch of new bronze rows to silver. Replaying a batch has no effect."""
    filings = to_silver(bronze, keep=[filing_key()])
    deltas = filings.groupBy(*filings.columns).agg(count("*").alias("delta"))
    with scratch.scope(lake.spark):
        # Use negative IDs to avoid collisions with change feed IDs.
        _apply_changes(
            lake, deltas.withColumn("change_id", lit(-1 - batch_id).cast("bigint"))
        )


def merge_reload(lake: Lake, snapshot: DataFrame) -> DataFrame:
    """Sync silver to a new full bronze snapshot and return a reconciliation report per sale year.

    Snapshots are compared using the hashes stored in silver, so the previous bronze snapshot is
    not needed and only hashes are shuffled.
    """
    silver = _open_silver(lake)
    incoming = to_silver(snapshot, keep=[filing_key()])
    keys = ["sale_year", "filing_key"]
    net = col("net")
    deltas = diff_row_counts(silver.select(*keys), incoming.select(*keys)).select(
        "sale_year", net
    )
    merge_plan = scratch.materialize_with_metrics(
        union_all([deltas, silver.select("sale_year", lit(True).alias("was_stored"))])
        .groupBy("sale_year")
        .agg(
            count("was_stored").alias("rows_before"),
            F.sum(greatest(-net, lit(0))).alias("deleted"),
            F.sum(greatest(net, lit(0))).alias("inserted"),
        ),
        years=_collect_sale_years(expr("deleted + inserted > 0")),
    )
    with change_log.restarting(lake):
        _rewrite_year_partitions(
            lake, _get_observed_years(merge_plan), kept=silver.limit(0), added=incoming
        )

    post_merge_stats = (
        lake.read(lake.silver).groupBy("sale_year").agg(*_summary_aggregates())
    )
    return (
        union_all([merge_plan.rows, post_merge_stats])
        .fillna(
            0, ["rows_before", "deleted", "inserted", "record_count", "valid_sales"]
        )
        .groupBy("sale_year")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("rows_before", "deleted", "inserted")
            ],
            F.sum("record_count").alias("rows_after"),
            expr("sum(deleted + inserted) > 0").alias("touched"),
            F.sum("valid_sales").alias("valid_after"),
            sum_amounts("total_volume").alias("volume_after"),
        )
    )


def upsert(lake: Lake, increment: DataFrame) -> DataFrame:
    """Upsert bronze rows into silver by serial number, replacing matches with the latest filing.

    Rows without a valid serial number are quarantined. Returns each merged `serial_number` with its
    `merge_action`, 'updated' or 'inserted'.
    """
    silver = _open_silver(lake)
    lake.replace(REJECTED_INCREMENT, increment.filter(~has_valid_key()))
    latest = scratch.materialize_with_metrics(
        to_silver(get_latest_filings(increment), keep=[filing_key()]),
        years=_collect_sale_years(),
    )
    upsert_keys = KeySet(latest, "serial_number")
    matches = upsert_keys.distinct_matches(silver.select("serial_number", "sale_year"))
    replaced = scratch.materialize_with_metrics(matches, years=_collect_sale_years())
    unchanged = upsert_keys.others(silver)
    _rewrite_year_partitions(
        lake,
        _get_observed_years(latest) | _get_observed_years(replaced),
        kept=unchanged,
        added=latest.rows,
    )

    updated_keys = replaced.rows.select(
        "serial_number", lit("updated").alias("merge_action")
    ).distinct()
    merged_keys = latest.rows.select("serial_number")
    return merged_keys.join(updated_keys, "serial_number", "left").fillna(
        {"merge_action": "inserted"}
    )


def backfill_list_year(lake: Lake, release: DataFrame, list_year: int) -> DataFrame:
    """Backfill one list year of silver from a bronze `release`, leaving other years unchanged.

    Returns the resulting silver counts and volume per list year and sale year.
    """
    silver = _open_silver(lake)
    in_list_year = col("list_year").eqNullSafe(list_year)
    incoming = scratch.materialize_with_metrics(
        to_silver(release, keep=[filing_key()]).filter(in_list_year),
        years=_collect_sale_years(),
    )
    stale_partitions = (
        silver.filter(in_list_year).select("sale_year").distinct().collect()
    )
    years = _get_observed_years(incoming) | {row.sale_year for row in stale_partitions}
    _rewrite_year_partitions(
        lake, years, kept=silver.filter(~in_list_year), added=incoming.rows
    )
    return (
        lake.read(lake.silver)
        .groupBy("list_year", "sale_year")
        .agg(*_summary_aggregates())
    )


def update_town_stats(lake: Lake, changes: DataFrame) -> None:
    """Merge a change feed into silver, then recompute only the affected town-year groups.

    Median, min and max cannot be updated from deltas, so the affected groups are reread from
    silver. Groups with no remaining sales are removed.
    """
    merge_changes(lake, changes)
    groups = scratch.materialize_with_metrics(
        market_sales(to_typed_changes(changes)).select("town", "sale_year").distinct(),
        years=_collect_sale_years(),
    )
    if not groups.count:
        return
    sales = lake.read(lake.silver).filter(in_years(_get_observed_years(groups)))
    recomputed = gold.town_yearly_stats(
        sales.join(groups.lookup, ["town", "sale_year"], "semi")
    )
    unchanged = lake.read(TOWN_YEARLY_STATS).join(
        gold.rename_period_columns(groups.lookup), list(TOWN_YEARLY_STATS.key), "anti"
    )
    conformed = TOWN_YEARLY_STATS.conform(recomputed, lake.as_of)
    lake.replace(TOWN_YEARLY_STATS, unchanged.unionByName(conformed))
    log.info("Recomputed %d town-years", groups.count)


def assert_silver_up_to_date(lake: Lake, bronze: DataFrame) -> None:
    """Raise if silver differs from a full refresh of `bronze`, comparing row hashes."""
    hash_columns = [
        "filing_key",
        xxhash64(*MERGEABLE_SILVER.data_columns).alias("typed_values"),
    ]
    actual = _open_silver(lake)
    expected = to_silver(bronze, keep=[filing_key()])
    if mismatch_count := diff_row_counts(
        actual.select(*hash_columns), expected.select(*hash_columns)
    ).count():
        raise RuntimeError(
            f"Silver differs from a full refresh in {mismatch_count} filings"
        )


def _apply_changes(lake: Lake, changes: DataFrame) -> None:
    """Log deduplicated, typed changes, then reconcile their filings' row counts with the log."""
    silver = _open_silver(lake)
    feed = scratch.materialize_with_metrics(changes, years=_collect_sale_years())
    if not feed.count:
        return
    changed_keys = KeySet(feed, "filing_key")
    in_feed_years = in_years(_get_observed_years(feed))
    logged = changed_keys.matches(change_log.read(lake).filter(in_feed_years))
    existing = changed_keys.matches(silver.filter(in_feed_years).select("filing_key"))
    copy_counts = scratch.materialize_with_metrics(
        _reconcile_copy_counts(feed.rows, logged, existing),
        years=_collect_sale_years(col("is_moved")),
        new_changes=F.sum("new_changes"),
    )

    if copy_counts.metrics["new_changes"]:
        new_changes = feed.rows.join(logged, ["filing_key", "change_id"], "anti")
        initial_counts = copy_counts.lookup_of("filing_key", "opening_copies")
        log_entries = APPLIED_CHANGES.conform(
            new_changes.join(initial_counts, "filing_key")
        )
        lake.append(APPLIED_CHANGES, log_entries.hint("rebalance", "sale_year"))

    target_counts = (
        copy_counts.lookup_of("filing_key", "copies", "is_moved")
        .filter("is_moved")
        .drop("is_moved")
    )
    filings = feed.rows.select(*MERGEABLE_SILVER.data_columns).distinct()
    _rewrite_year_partitions(
        lake,
        _get_observed_years(copy_counts),
        kept=KeySet(copy_counts, "filing_key", only="is_moved").others(silver),
        added=repeat_rows(filings.join(target_counts, "filing_key"), "copies"),
    )


def _open_silver(lake: Lake) -> DataFrame:
    if lake.silver != MERGEABLE_SILVER:
        raise ValueError("Merges need a lake opened with mergeable=True")
    return lake.read(lake.silver)


def _reconcile_copy_counts(
    feed: DataFrame, logged: DataFrame, existing: DataFrame
) -> DataFrame:
    """Compute initial and target row counts per filing in the feed, flagging silver mismatches."""
    entries = union_all(
        [
            feed.select("filing_key", "sale_year", "change_id", "delta"),
            logged,
            existing.select("filing_key", lit(1).alias("stored_copies")),
        ]
    )
    shared_aggs = [
        F.max("sale_year").alias("sale_year"),
        F.max("opening_copies").alias("opening_copies"),
        coalesce(F.sum("stored_copies"), lit(0)).alias("stored_copies"),
    ]
    deduplicated = entries.groupBy("filing_key", "change_id", "delta").agg(*shared_aggs)
    is_new = col("change_id").isNotNull() & col("opening_copies").isNull()
    return (
        deduplicated.groupBy("filing_key")
        .agg(
            *shared_aggs,
            F.sum("delta").alias("net"),
            count_if(is_new).alias("new_changes"),
        )
        .withColumn("opening_copies", coalesce("opening_copies", "stored_copies"))
        .withColumn("copies", greatest(col("opening_copies") + col("net"), lit(0)))
        .withColumn("is_moved", col("copies") != col("stored_copies"))
    )


def _rewrite_year_partitions(
    lake: Lake, years: Years, *, kept: DataFrame, added: DataFrame
) -> None:
    """Overwrite the given year partitions without reading other years or shuffling `kept`."""
    if years:
        new_rows = repartition_for_write(
            lake.silver.conform(added, lake.as_of), "sale_year"
        )
        lake.replace_partitions(
            lake.silver, kept.unionByName(new_rows).filter(in_years(years)), years
        )
    log.info("Rewrote %d sale years of silver", len(years))


def _collect_sale_years(condition: Column | None = None) -> Column:
    """Aggregate the distinct sale years, wrapping each in an array to preserve nulls."""
    year = array("sale_year")
    return collect_set(year if condition is None else when(condition, year))


def _get_observed_years(materialized: scratch.MaterializedTable) -> Years:
    return {year for (year,) in materialized.metrics["years"]}


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("record_count"),
        count_if("is_valid_sale").alias("valid_sales"),
        sum_amounts(when(col("is_valid_sale"), col("sale_amount"))).alias(
            "total_volume"
        ),
    ]
