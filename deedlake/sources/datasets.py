"""Read the Parquet extracts in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.schemas import BRONZE, CHANGE_FEED

EXPORT_RECORDS_SCHEMA = "file_id bigint, record_no bigint, record_text string"


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze sales extract."""
    return _read(spark, data_dir, "raw_sales", BRONZE.schema)


def increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze rows from incremental loads: new sales, corrections and resent duplicates."""
    return _read(spark, data_dir, "raw_sales_increment", BRONZE.schema)


def reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows of the next full snapshot."""
    return _read(spark, data_dir, "raw_sales_reload", BRONZE.schema)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze change feed."""
    return _read(spark, data_dir, "raw_sales_changes", CHANGE_FEED.schema)


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV exports, stored as one row per record."""
    return _read(spark, data_dir, "export_records", EXPORT_RECORDS_SCHEMA)


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
