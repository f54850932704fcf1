"""Entry points that run the data quality checks on the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.layers import gold
from deedlake.layers.extracts import read_silver, materialize_silver
from deedlake.quality import (
    checks,
    drift,
    keys,
    profiles,
    quarantine,
    reliability,
    repairs,
    spelling,
    trial_sample,
)
from deedlake.sources import datasets
from deedlake.sources.lake import Lake


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in silver and in the gold rows derived from it."""
    key_columns = ("serial_number", "town", "property_type", "residential_type")
    period_columns = ("sale_year", "sale_quarter", "sale_month")
    return keys.key_violations(
        materialize_silver(spark, data_dir, *key_columns, *period_columns)
    )


def invalid_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid sales and quarantine tables, and return the quarantined rows."""
    lake = Lake.temporary(spark)
    quarantine.split_bronze(lake, datasets.raw_sales(spark, data_dir))
    return lake.read(quarantine.QUARANTINE)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid filings, repair them where possible, and return each filing's outcome."""
    lake = Lake.temporary(spark)
    quarantine.split_bronze(lake, datasets.raw_sales(spark, data_dir))
    return repairs.repair_quarantine(lake)


def annual_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each list year and the previous one."""
    return drift.release_drift(read_silver(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts with the gold town statistics, by year."""
    town_totals = gold.town_year_totals(read_silver(spark, data_dir))
    return checks.reconcile(datasets.raw_sales(spark, data_dir), town_totals)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sale column."""
    return profiles.column_profile(datasets.raw_sales(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and ragged records per exported file."""
    return profiles.file_audit(datasets.export_records(spark, data_dir))


def town_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incomplete and late filings per town and list year."""
    return checks.town_scorecard(datasets.raw_sales(spark, data_dir))


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows that fail cross-field consistency checks."""
    return checks.cross_field_conflicts(read_silver(spark, data_dir))


def town_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare town spellings and suggest corrections."""
    return spelling.town_variants(read_silver(spark, data_dir))


def repeat_filing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and corrections inflate published sales and volume per town."""
    return reliability.repeat_filing_impact(datasets.raw_sales(spark, data_dir))


def filing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each month's sales loaded within a month, a quarter and a year."""
    return reliability.filing_completeness(datasets.raw_sales(spark, data_dir))


def stratified_trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 1% sample of bronze, stratified to cover every town."""
    bronze = datasets.raw_sales(spark, data_dir)
    return trial_sample.store_trial_extract(Lake.temporary(spark), bronze).drop(
        "source_file"
    )
