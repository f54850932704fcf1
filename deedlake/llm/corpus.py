"""Readers for the Parquet tables in a corpus directory, and fold assignment for holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return _read(spark, data_dir, "labels")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training data: `item_id` and `text`."""
    return _read(spark, data_dir, "benchmark")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages: `page_id`, `url` and `html`."""
    return _read(spark, data_dir, "pages")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat turns: `conv_id`, `turn`, `role` and `text`."""
    return _read(spark, data_dir, "conversations")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the `doc_id` string's CRC-32 modulo `num_folds` is `fold`. Nulls match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
