"""Manage the bronze, silver and gold layers as Parquet tables in the Spark catalog.

Data is not overwritten in place. Rows are written to a new directory, which is committed to the
journal and then the catalog only after the write completes. A failed job leaves the table unchanged.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from deedlake import schemas, scratch
from deedlake.files import HadoopPath, ManagedDirectory
from deedlake.schemas import Table
from deedlake.sources import listing
from deedlake.sources.journal import Journal

ROOT_SETTING = "spark.deedlake.root"
NAME_SETTING = "spark.deedlake.name"
MERGEABLE_SETTING = "spark.deedlake.mergeable"
BATCH_BYTES_SETTING = "spark.deedlake.maxBytesPerBatch"
MAX_BYTES_PER_BATCH = 256 * 1024**3
MAX_TASKS_WITHOUT_REBALANCE = 1000

_BYTES_PER_TASK = 128 * 1024**2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_LOG = "_spark_metadata"

Partitions = Collection[int | None]


class TableOwnerError(RuntimeError):
    """Raised on a writer conflict: a stream that appends to a table must be its only writer."""


@dataclass(frozen=True)
class _TableLocation:
    """A table's base directory and partition location overrides (`moved`; None means dropped)."""

    folder: str
    moved: Mapping[int | None, str | None] = field(default_factory=dict)

    def uses(self, directory: str) -> bool:
        return directory == self.folder or directory in self.moved.values()


class Lake:
    """The tables under one root directory, in the databases `<name>_bronze`, `_silver` and `_gold`.

    Tables are external and registered on first use, so a lake can be opened from a new session
    with or without a persistent metastore. A `mergeable` lake stores silver in the layout that
    `deedlake.incremental` requires. `as_of` pins the audit timestamp on written rows. Concurrent
    writes to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        *,
        mergeable: bool = False,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.root = str(HadoopPath(spark.sparkContext, root))
        self.name = (
            name or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not self.name.isidentifier():
            raise ValueError(
                f"A lake's name must be a plain identifier, not {self.name!r}"
            )
        self.silver = schemas.MERGEABLE_SILVER if mergeable else schemas.SILVER
        self.as_of = as_of
        self._declared: dict[Table, _TableLocation] = {}
        self._declaring = threading.Lock()
        self._made: dict[str, list[ManagedDirectory]] = {}

    @classmethod
    def configured(cls) -> Lake:
        """Open the lake configured by the active session's `spark.deedlake.*` settings."""
        spark = SparkSession.active()
        root = spark.conf.get(ROOT_SETTING, None)
        if not root:
            raise RuntimeError(f"Pass a lake, or set {ROOT_SETTING} to its root folder")
        mergeable = spark.conf.get(MERGEABLE_SETTING, "false").lower() == "true"
        return cls(spark, root, spark.conf.get(NAME_SETTING, None), mergeable=mergeable)

    @classmethod
    def temporary(cls, spark: SparkSession, *, mergeable: bool = False) -> Lake:
        """Create an empty lake whose files are deleted when the application ends."""
        return cls(spark, scratch.new_path(spark, "lake"), mergeable=mergeable)

    @property
    def core_tables(self) -> tuple[Table, ...]:
        return (schemas.BRONZE, self.silver, *schemas.GOLD_TABLES)

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def path(self, table: Table) -> str:
        """Return the table's base directory. Individually replaced partitions are stored elsewhere."""
        return self._placement(table).folder

    def journal(self, name: str) -> Journal:
        """Return the journal for a table or job."""
        return Journal(self.spark, f"{self.root}/journal/{name}")

    def declare(self, table: Table) -> str:
        """Sync the table's catalog entry with the journal and return its qualified name."""
        full_name = self._full_name(table)
        # Lock so that other threads cannot see the table before its partitions are registered.
        with self._declaring:
            location, registered = self._placement(table), self._declared.get(table)
            if registered is None or registered.folder != location.folder:
                self._create_table(table, location.folder)
                registered = _TableLocation(location.folder)
            self._move_partitions(
                table, dict(location.moved.items() - registered.moved.items())
            )
            self._declared[table] = location
        return full_name

    def recreate(self, table: Table) -> None:
        """Drop the table and recreate it empty, regardless of its previous layout or writer."""
        self._create_layer(table.layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full_name(table)}")
        self._publish(table, self._new_folder(table))

    def clear(self, table: Table) -> None:
        """Truncate the table. This is a no-op if it was never written to."""
        if self.has_files(table):
            self.recreate(table)

    def has_files(self, table: Table) -> bool:
        """Return whether the table has been written to since it was last truncated."""
        location = self._placement(table)
        return bool(
            location.moved or self._location(f"{location.folder}/*").matching_names()
        )

    def read(self, table: Table) -> DataFrame:
        """Refresh and read a table."""
        full_name = self.declare(table)
        self.spark.catalog.refreshTable(full_name)
        return self.spark.table(full_name).select(*table.columns)

    def read_data(self, table: Table) -> DataFrame:
        """Read a table without its audit columns, which differ between runs."""
        return self.read(table).select(*table.data_columns)

    def read_stream(self, table: Table) -> DataFrame:
        """Stream files added to a table, regardless of age, in size-limited micro-batches."""
        self.declare(table)
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(MAX_BYTES_PER_BATCH))
        return (
            self.spark.readStream.schema(table.schema)
            .options(
                maxFileAge=listing.UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
            )
            .parquet(self.path(table))
        )

    def stream_target(self, table: Table) -> str:
        """Return the streaming sink path. The sink's commit log would hide other writers' rows."""
        if self.has_files(table) and not self._is_streamed(table):
            raise TableOwnerError(
                f"{table.name} holds rows from a batch job; reset it first"
            )
        return self.path(table)

    def partitions(self, table: Table) -> dict[int | None, str]:
        """Return a mapping of the table's partition values to their directories."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.declare(table)}"
        ).collect()
        location = self._placement(table)
        return {
            value: _partition_path(
                location.moved.get(value) or location.folder, table, value
            )
            for value in (_partition_value(row.partition) for row in partition_rows)
        }

    def append(self, table: Table, df: DataFrame) -> None:
        self._insert(table, self._arranged(table, df), overwrite=False)

    def add_partition(self, table: Table, df: DataFrame, value: int) -> None:
        """Atomically add one partition. `df` must not contain the partition column."""
        partition_df = df.selectExpr("*", f"{value:d} AS {table.partition_by}")
        self._insert(table, table.conform(partition_df, self.as_of), overwrite=True)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from the same table."""
        self._publish(table, self._write(table, self._arranged(table, df)))

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Partitions
    ) -> None:
        """Replace the partitions present in `df` and drop any others listed in `values`.

        The rows are written once, without repartitioning.
        """
        directory = self._write(table, table.conform(df, self.as_of))
        written_values = map(
            _partition_value, (directory / f"{table.partition_by}=*").matching_names()
        )
        old_location = self._placement(table)
        overrides = {
            **old_location.moved,
            **dict.fromkeys(values),
            **dict.fromkeys(written_values, str(directory)),
        }
        self._publish(table, directory, _TableLocation(old_location.folder, overrides))

    def superseded_folders(self) -> list[str]:
        """List directories that no table references, including those of in-progress writes.

        An instance only deletes what it wrote, so cleanup of earlier runs is left to their owner.
        """
        unreferenced = []
        for layer in schemas.LAYER_COMMENTS:
            for name in sorted(
                self._location(f"{self.root}/{layer}/*").matching_names()
            ):
                table = Table(layer, name.partition("-")[0], comment="", fields=())
                directory, location = f"{self.root}/{layer}/{name}", self._placement(
                    table
                )
                if location.uses(directory):
                    unreferenced += [
                        f"{directory}/{partition}"
                        for partition in self._left_behind(location, directory)
                    ]
                else:
                    unreferenced.append(directory)
        return unreferenced

    def _full_name(self, table: Table) -> str:
        return f"{self.database(table.layer)}.{table.name}"

    def _location(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark.sparkContext, path)

    def _is_streamed(self, table: Table) -> bool:
        return self._location(f"{self.path(table)}/{_STREAM_LOG}").exists()

    def _left_behind(self, location: _TableLocation, directory: str) -> list[str]:
        """List the stale partitions in a directory that have been relocated or dropped."""
        names = (
            self._location(f"{directory}/*=*").matching_names()
            if location.moved
            else []
        )
        return [
            n
            for n in names
            if location.moved.get(_partition_value(n), directory) != directory
        ]

    def _placement(self, table: Table) -> _TableLocation:
        entry = self.journal(table.name).latest()
        layer_dir = f"{self.root}/{table.layer}"
        overrides = {
            value: name and f"{layer_dir}/{name}"
            for value, name in entry.get("moved", [])
        }
        return _TableLocation(
            f"{layer_dir}/{entry.get('folder', table.name)}", overrides
        )

    def _new_folder(self, table: Table) -> ManagedDirectory:
        return ManagedDirectory(
            self.spark.sparkContext, f"{self.root}/{table.layer}", table.name
        )

    def _open_for_batch(self, table: Table) -> str:
        if self._is_streamed(table):
            raise TableOwnerError(f"{table.name} belongs to a stream; reset it first")
        return self.declare(table)

    def _insert(self, table: Table, df: DataFrame, *, overwrite: bool) -> None:
        full_name = self._open_for_batch(table)
        # Inserting into a dropped partition would make its stale files visible again.
        if None in self._placement(table).moved.values():
            raise ValueError(
                f"{table.name} has dropped partitions; merge rows into it instead"
            )
        # insertInto resolves columns by position, and the catalog lists the partition column last.
        column_order = sorted(
            table.columns, key=lambda column: column == table.partition_by
        )
        df.select(*column_order).write.insertInto(full_name, overwrite=overwrite)

    def _write(self, table: Table, df: DataFrame) -> ManagedDirectory:
        self._open_for_batch(table)
        directory = self._new_folder(table)
        try:
            df.write.parquet(
                str(directory), mode="append", partitionBy=table.partition_by
            )
        except Exception:
            directory.remove()
            raise
        return directory

    def _publish(
        self,
        table: Table,
        new_dir: ManagedDirectory,
        location: _TableLocation | None = None,
    ) -> None:
        """Commit a write by recording the table's location (default: `new_dir`) in the journal."""
        location = location or _TableLocation(str(new_dir))
        self.journal(table.name).record(
            columns=table.columns,
            folder=_basename(location.folder),
            moved=[
                (value, path and _basename(path))
                for value, path in location.moved.items()
            ],
        )
        self.declare(table)
        previous_dirs, self._made[table.name] = self._made.get(table.name, []), [
            new_dir
        ]
        for directory in previous_dirs:
            if location.uses(str(directory)):
                self._made[table.name].append(directory)
                for partition in self._left_behind(location, str(directory)):
                    directory.remove(partition)
            else:
                directory.remove()

    def _create_layer(self, layer: str) -> None:
        database = self.database(layer)
        directory = f"{self.root}/{layer}"
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} "
                f"COMMENT {_sql_string_literal(schemas.LAYER_COMMENTS[layer])} LOCATION {_sql_string_literal(directory)}"
            )
        elif unquote(self.spark.catalog.getDatabase(database).locationUri) != unquote(
            directory
        ):
            raise ValueError(
                f"The database {database} belongs to a lake outside {self.root}"
            )

    def _create_table(self, table: Table, directory: str) -> None:
        """Register the table at `directory` and recover its existing partitions."""
        full_name = self._full_name(table)
        catalog = self.spark.catalog
        self._create_layer(table.layer)
        self._require_columns(table, self.journal(table.name).latest().get("columns"))
        self._location(directory).make_folder()
        if catalog.tableExists(full_name):
            self._require_columns(table, self.spark.table(full_name).columns)
            if not table.partition_by:
                self.spark.sql(
                    f"ALTER TABLE {full_name} SET LOCATION {_sql_string_literal(directory)}"
                )
                return
            # SET LOCATION would not update the partition locations, so recreate the table.
            self.spark.sql(f"DROP TABLE {full_name}")
        columns_ddl = ", ".join(
            f"{column.name} {column.data_type}"
            + (f" DEFAULT {column.default}" if column.default else "")
            + f" COMMENT {_sql_string_literal(column.comment)}"
            for column in table.fields
        )
        partition_ddl = ""
        if table.partition_by:
            partition_ddl = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({table.partition_by})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({columns_ddl}) USING parquet "
            f"{partition_ddl} COMMENT {_sql_string_literal(table.comment)} LOCATION {_sql_string_literal(directory)}"
        )
        if table.partition_by and self.has_files(table):
            catalog.recoverPartitions(full_name)

    def _move_partitions(
        self, table: Table, overrides: Mapping[int | None, str | None]
    ) -> None:
        def format_partition_spec(value: int | None) -> str:
            return f"PARTITION ({table.partition_by} = {'NULL' if value is None else value})"

        alter_sql = f"ALTER TABLE {self._full_name(table)}"
        add_clauses = [
            f"{format_partition_spec(value)} LOCATION {_sql_string_literal(_partition_path(directory, table, value))}"
            for value, directory in overrides.items()
            if directory
        ]
        if overrides:
            self.spark.sql(
                f"{alter_sql} DROP IF EXISTS {', '.join(map(format_partition_spec, overrides))}"
            )
        if add_clauses:
            self.spark.sql(f"{alter_sql} ADD {' '.join(add_clauses)}")

    def _require_columns(self, table: Table, stored_columns: list[str] | None) -> None:
        if stored_columns and set(stored_columns) != set(table.columns):
            raise ValueError(
                f"{self._full_name(table)} is stored with other columns; "
                "was the lake created with another setting of `mergeable`?"
            )

    def _arranged(self, table: Table, df: DataFrame) -> DataFrame:
        conformed_df = table.conform(df, self.as_of)
        return (
            repartition_for_write(conformed_df, table.partition_by)
            if table.partition_by
            else conformed_df
        )


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance `df` only if a partitioned write would otherwise produce too many small files.

    Without a shuffle, every task writes a file to each partition, and a hot partition is spread
    across all tasks. Rebalancing produces full-sized files instead and splits large partitions.
    """
    files = df.inputFiles()
    estimated_tasks = len(files)
    if 0 < estimated_tasks <= MAX_TASKS_WITHOUT_REBALANCE:
        sc = df.sparkSession.sparkContext
        estimated_tasks += (
            sum(HadoopPath(sc, unquote(file)).size() for file in files)
            // _BYTES_PER_TASK
        )
    return (
        df.hint("rebalance", partition_by)
        if estimated_tasks > MAX_TASKS_WITHOUT_REBALANCE
        else df
    )


def _partition_path(directory: str, table: Table, value: int | None) -> str:
    return f"{directory}/{table.partition_by}={_NULL_PARTITION if value is None else value}"


def _partition_value(name: str) -> int | None:
    raw_value = name.partition("=")[2]
    return None if raw_value == _NULL_PARTITION else int(raw_value)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
