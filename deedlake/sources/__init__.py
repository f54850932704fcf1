"""Readers and writers for CSV files, Parquet extracts and data lake tables."""
