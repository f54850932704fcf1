"""Materialize intermediate tables in the cluster's shared storage.

Results that are reused or feed the next iteration of a loop are written as Parquet under
`spark.checkpoint.dir`. This truncates their lineage and lets them survive executor loss. The write
can also collect size metrics, so a table is broadcast only if it is known to be small.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from deedlake.files import ManagedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 8
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any]
    _folder: ManagedDirectory

    def discard(self) -> None:
        """Delete the table's files immediately. The table must not be read afterwards."""
        self._folder.remove()

    def is_small(self, *columns: str) -> bool:
        """Return whether the given columns fit within the broadcast threshold."""
        return (
            sum(self.column_bytes[column] for column in columns) <= MAX_BROADCAST_BYTES
        )

    @property
    def lookup(self) -> DataFrame:
        """The table as the right side of a join, with a broadcast hint if it is small enough."""
        return self.lookup_of(*self.column_bytes)

    def lookup_of(self, *columns: str) -> DataFrame:
        """Return `lookup` for a projection, which may be broadcastable even if the table is not."""
        df = self.rows.select(*columns)
        return broadcast(df) if self.is_small(*columns) else df


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path shared by all executors, removed when the scope or application ends."""
    return f"{_SCOPE.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote inside the block.

    Use for indefinitely repeating work, like micro-batches, where no DataFrame outlives the block.
    """
    directory = ManagedDirectory(
        spark.sparkContext, _application_folder(spark), "scope"
    )
    token = _SCOPE.set(str(directory))
    try:
        yield
    finally:
        _SCOPE.reset(token)
        directory.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a scan of the stored result."""
    return _store(rows)[0]


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `rows`, collecting the row count, column sizes and `metrics` in the same pass."""
    sizes_sql = ", ".join(
        f"coalesce(sum({_size_sql(f'`{field.name}`', field.dataType)}), 0)"
        for field in rows.schema
    )
    observation = Observation()
    materialized, directory = _store(
        rows.observe(
            observation,
            expr("count(*) AS _count"),
            expr(f"array({sizes_sql}) AS _sizes"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    observed = dict(observation.get)
    column_bytes = dict(zip(rows.columns, observed.pop("_sizes"), strict=True))
    return MaterializedTable(
        materialized, observed.pop("_count"), column_bytes, observed, directory
    )


def lookup(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the right side of a join; see `MaterializedTable.lookup`."""
    return materialize_with_metrics(rows).lookup


def _store(rows: DataFrame) -> tuple[DataFrame, ManagedDirectory]:
    spark = rows.sparkSession
    directory = ManagedDirectory(
        spark.sparkContext, _SCOPE.get() or _application_folder(spark), "table"
    )
    rows.write.parquet(str(directory), mode="append")
    return spark.read.schema(rows.schema).parquet(str(directory)), directory


def _application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return _create_application_subfolder(context, shared_dir)


@functools.cache
def _create_application_subfolder(context: SparkContext, shared: str) -> str:
    directory = ManagedDirectory(context, shared, "deedlake")
    directory.remove_on_exit()
    return str(directory)


def _size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    terms = [str(_BYTES_PER_VALUE)]
    if isinstance(data_type, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({value}), 0)")
    elif isinstance(data_type, StructType):
        terms += [
            _size_sql(f"{value}.`{field.name}`", field.dataType) for field in data_type
        ]
    elif isinstance(data_type, MapType):
        terms.append(_size_sql(f"map_keys({value})", ArrayType(data_type.keyType)))
        terms.append(_size_sql(f"map_values({value})", ArrayType(data_type.valueType)))
    elif isinstance(data_type, ArrayType):
        item_size = _size_sql("item", data_type.elementType)
        terms.append(
            f"coalesce(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
        )
    elif not isinstance(data_type, AtomicType) or isinstance(data_type, VariantType):
        raise TypeError(f"Cannot measure values of type {data_type.simpleString()}")
    return " + ".join(terms)
