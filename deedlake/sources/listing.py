"""File listing utilities that use only metadata and never read file contents."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from deedlake.files import HadoopPath

# Files, directories to search recursively, or glob patterns.
Paths = str | list[str]

FILE_PATH = "_metadata.file_path"
MAX_FILES_PER_BATCH = 10_000
# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the `file_path` and `file_size` of every non-empty file."""
    return _read_binary_files(spark, paths).select(FILE_PATH, "_metadata.file_size")


def natural_sort_key() -> Column:
    """Return a natural sort key for `file_path`, so that `part=9` sorts before `part=10`."""
    tokens = regexp_extract_all("file_path", lit(r"(?<==)-\d+|\d+|=|[^\d=]+"), 0)
    return transform(
        tokens, lambda token: struct(token.try_cast("decimal(38,0)"), token)
    )


def watch_files(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the `file_path` of every file that lands in a directory, regardless of file age."""
    HadoopPath(spark.sparkContext, directory).make_folder()
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .load(directory)
        .select(FILE_PATH)
    )


def digest(spark: SparkSession, paths: Paths) -> str:
    """Return a fingerprint that changes when a file is added, removed or modified."""
    hash_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    file_count, combined_hash = (
        _read_binary_files(spark, paths).agg(count("*"), hash_expr).first()
    )
    return f"{file_count}:{combined_hash}"


def to_glob_escaped_paths(uris: Iterable[str]) -> list[str]:
    """Decode file URIs reported by Spark and escape glob characters so they are read literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _read_binary_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
