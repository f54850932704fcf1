"""Run the incremental jobs against a temporary lake, using the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake import scratch
from deedlake.incremental import derived, merges, releases, star, tables
from deedlake.layers.silver import to_silver
from deedlake.plans import refresh
from deedlake.schemas import SILVER, TOWN_YEARLY_STATS
from deedlake.sources import datasets
from deedlake.sources.lake import Lake

REPUBLISHED_LIST_YEAR = 2022


def create_seeded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary mergeable lake with silver seeded from the bronze extract."""
    lake = Lake.temporary(spark, mergeable=True)
    refresh.store_silver(lake, datasets.raw_sales(spark, data_dir))
    return lake


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver, keeping the latest filing for each serial number."""
    lake = Lake.temporary(spark)
    derived.store_latest_sales(lake, datasets.raw_sales(spark, data_dir))
    return lake.read_data(tables.LATEST_SALES)


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every sale in the bronze extract and its increment."""
    lake = Lake.temporary(spark)
    filings = datasets.raw_sales(spark, data_dir).unionByName(
        datasets.increment(spark, data_dir)
    )
    derived.store_history(lake, filings)
    return lake.read_data(tables.SALE_HISTORY)


def bronze_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted and deleted by the reload."""
    lake = Lake.temporary(spark)
    derived.store_snapshot_changes(lake, *_load_releases(spark, data_dir))
    return lake.read_data(tables.SNAPSHOT_CHANGES)


def release_field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level corrections in the reload."""
    return releases.find_field_corrections(*_load_releases(spark, data_dir))


def price_index_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how and why the reload restates the monthly price index."""
    return releases.index_restatement(*map(to_silver, _load_releases(spark, data_dir)))


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into silver and return the resulting table."""
    lake = create_seeded_lake(spark, data_dir)
    merges.merge_changes(lake, datasets.changes(spark, data_dir))
    return lake.read(lake.silver).select(*SILVER.data_columns)


def silver_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reload into silver and return a reconciliation report per sale year."""
    return merges.merge_reload(
        create_seeded_lake(spark, data_dir), datasets.reload(spark, data_dir)
    )


def reload_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reload as a change feed, after merging it into silver and verifying the result."""
    lake, (old, new) = create_seeded_lake(spark, data_dir), _load_releases(
        spark, data_dir
    )
    feed = derived.store_reload_feed(lake, old, new)
    merges.merge_changes(lake, feed)
    merges.assert_silver_up_to_date(lake, new)
    return feed


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and then its increment, and return the facts joined to their dimensions."""
    lake = Lake.temporary(spark)
    for load_no, read_extract in enumerate(
        (datasets.raw_sales, datasets.increment), start=1
    ):
        star.load_facts(lake, to_silver(read_extract(spark, data_dir)), load_no)
    star.check_referential_integrity(lake)
    return star.read_facts_with_dimensions(lake)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the increment into silver and return every row with its `merge_action`."""
    lake = create_seeded_lake(spark, data_dir)
    actions = merges.upsert(lake, datasets.increment(spark, data_dir))
    return (
        lake.read(lake.silver)
        .select(*SILVER.data_columns)
        .join(scratch.lookup(actions), "serial_number", "left")
        .fillna({"merge_action": "kept"})
    )


def list_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the republished list year in silver and return a summary of the result."""
    lake = create_seeded_lake(spark, data_dir)
    return merges.backfill_list_year(
        lake, datasets.reload(spark, data_dir), REPUBLISHED_LIST_YEAR
    )


def town_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the town statistics after an incremental update from the change feed."""
    lake = create_seeded_lake(spark, data_dir)
    refresh.refresh_gold_table(lake, TOWN_YEARLY_STATS)
    merges.update_town_stats(lake, datasets.changes(spark, data_dir))
    return lake.read_data(TOWN_YEARLY_STATS)


def _load_releases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return datasets.raw_sales(spark, data_dir), datasets.reload(spark, data_dir)
