"""Run the ingestion and refresh jobs on the extracts in a data directory, using a temporary lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from deedlake import schemas, scratch
from deedlake.layers import extracts, gold
from deedlake.plans import history, nightly, refresh, routines, setup
from deedlake.plans.ingest import TRIAL_LIMIT, ingest
from deedlake.schemas import Table
from deedlake.sources import csv_files, datasets
from deedlake.sources.lake import Lake
from deedlake.sources.landing import land_csv_files

AUDITED_DAY = date(2020, 12, 31)
_DRILL_ERROR = "Stopped on purpose by the restart drill"


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and their empty tables, and list their columns from the catalog."""
    lake = Lake.temporary(spark)
    setup.reset_layers(lake)
    setup.require_table_columns(
        lake, schemas.BRONZE, spark.read.parquet(f"{data_dir}/raw_sales.parquet")
    )
    return setup.list_columns(lake)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files and load them into bronze."""
    lake = Lake.temporary(spark)
    ingest(lake, _land_export_files(spark, data_dir), allow_empty=True)
    return lake.read_data(schemas.BRONZE)


def bronze_ingest_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files and run a trial load limited to their first records."""
    lake = Lake.temporary(spark)
    ingest(
        lake, _land_export_files(spark, data_dir), limit=TRIAL_LIMIT, allow_empty=True
    )
    return lake.read_data(schemas.BRONZE)


def csv_tolerant_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files and read them with lenient parsing, mapping columns by position."""
    return csv_files.read_by_position(spark, _land_export_files(spark, data_dir))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table."""
    lake = Lake.temporary(spark)
    refresh.refresh_silver(lake, datasets.raw_sales(spark, data_dir))
    return lake.read_data(schemas.SILVER)


def silver_refresh_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table with the scheduled routine, which accepts a blank town."""
    lake = Lake.temporary(spark)
    routines.rebuild_silver(lake, datasets.raw_sales(spark, data_dir))
    return lake.read_data(schemas.SILVER)


def town_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the yearly statistics per town."""
    return _rebuild_gold_table(
        schemas.TOWN_YEARLY_STATS, extracts.silver_for_town_stats(spark, data_dir)
    )


def property_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quarterly trends, including growth."""
    return _rebuild_gold_table(
        schemas.PROPERTY_TYPE_TRENDS, extracts.silver_for_trends(spark, data_dir)
    )


def quarterly_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quarterly trends with the scheduled routine, which leaves growth null."""
    lake = Lake.temporary(spark)
    routines.rebuild_trends(lake, extracts.silver_for_trends(spark, data_dir))
    return lake.read_data(schemas.PROPERTY_TYPE_TRENDS)


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly price index."""
    return _rebuild_gold_table(
        schemas.MONTHLY_PRICE_INDEX, extracts.read_silver(spark, data_dir)
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the market summary and return its metrics as typed columns."""
    silver = extracts.materialize_silver(spark, data_dir, "town", "date_recorded")
    return gold.typed_metrics(_rebuild_gold_table(schemas.MARKET_SUMMARY, silver))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, rebuild all gold tables from it, and return their row counts."""
    lake = Lake.temporary(spark)
    refresh.store_silver(lake, datasets.raw_sales(spark, data_dir))
    refresh.refresh_gold(lake)
    return setup.table_counts(lake, schemas.GOLD_TABLES).select(
        "table_name", "record_count"
    )


def gold_refresh_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, run the scheduled gold routine, and return its status and per-table counts."""
    lake = Lake.temporary(spark)
    refresh.store_silver(lake, datasets.raw_sales(spark, data_dir))
    status = routines.rebuild_gold(lake)

    tables = {"town": schemas.TOWN_YEARLY_STATS, "trend": schemas.PROPERTY_TYPE_TRENDS}
    agg_exprs = [
        F.max(when(col("table_name") == table.name, col(column))).alias(
            f"{prefix}_{suffix}"
        )
        for suffix, column in (("rows", "record_count"), ("sales", "sales_covered"))
        for prefix, table in tables.items()
    ]
    return setup.table_counts(lake, tables.values()).agg(
        lit(status).alias("status"), *agg_exprs
    )


def gold_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all four gold tables as of the end of `AUDITED_DAY`."""
    lake = Lake.temporary(spark)
    history.rebuild_gold_as_of(datasets.raw_sales(spark, data_dir), AUDITED_DAY, lake)
    return history.union_gold_tables(lake)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files and run the full nightly pipeline on them."""
    landing_dir = _land_export_files(spark, data_dir)
    return nightly.refresh_all(Lake.temporary(spark), landing_dir, allow_empty=True)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: inject a failure into the town table write, then rerun the nightly pipeline."""
    lake = Lake.temporary(spark)
    landing_dir = _land_export_files(spark, data_dir)
    town_table = schemas.TOWN_YEARLY_STATS

    def fail_while_writing() -> None:
        stats = gold.town_yearly_stats(lake.read(lake.silver))
        failing_row = spark.range(1).select(raise_error(_DRILL_ERROR).alias("town"))
        lake.replace(
            town_table, stats.unionByName(failing_row, allowMissingColumns=True)
        )

    stages = {
        **nightly.build_stages(lake, landing_dir, allow_empty=True),
        town_table: fail_while_writing,
    }
    try:
        nightly.run_stages(lake, landing_dir, stages)
    except Exception as error:
        if _DRILL_ERROR not in str(error):
            raise
    else:
        raise RuntimeError(
            "The drill did not stop the nightly run, so it tests no restart"
        )
    nightly.refresh_all(Lake(spark, lake.root), landing_dir, allow_empty=True)
    return lake.read_data(town_table)


def _land_export_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch.new_path(spark, "landing")
    land_csv_files(datasets.export_records(spark, data_dir), landing_dir)
    return landing_dir


def _rebuild_gold_table(table: Table, silver: DataFrame) -> DataFrame:
    lake = Lake.temporary(silver.sparkSession)
    refresh.refresh_gold_table(lake, table, silver)
    return lake.read_data(table)
