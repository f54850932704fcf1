"""Helpers for building small test inputs and comparing results. All generated rows are synthetic."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlake.layers.silver import to_silver
from deedlake.schemas import BRONZE, CHANGE_FEED, CSV_HEADERS, SALE_COLUMNS

EXTRACTS = (
    "raw_sales",
    "raw_sales_increment",
    "raw_sales_reload",
    "raw_sales_changes",
    "export_records",
)
HEADER = ",".join(CSV_HEADERS.values())


def data_dir(name: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(f"Set TEST_DATA_DIR to the folder that holds {name}")
    return f"{base_dir}/{name}"


def utc_timestamp(day: int = 1, hour: int = 7) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def make_filing(**fields: object) -> dict[str, object]:
    """Build a bronze row for a valid market sale, with optional field overrides."""
    return dict.fromkeys(SALE_COLUMNS, "") | {
        "serial_number": "1",
        "list_year": "2000",
        "date_recorded": "03/01/2001",
        "town": "Aldmere",
        "address": "1 Elm St",
        "assessed_value": "70000",
        "sale_amount": "100000",
        "sales_ratio": "0.7",
        "property_type": "Residential",
        "load_timestamp": utc_timestamp(),
        "source_file": "OPEN_DATA",
        **fields,
    }


def change(
    change_id: int, action: str, row: dict[str, object], batch_no: int = 1
) -> dict:
    """Build a change feed row."""
    metadata = {
        "change_id": change_id,
        "changed_at": utc_timestamp(),
        "batch_no": batch_no,
    }
    return row | metadata | {"change_action": action, "is_update": False}


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def bronze(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, BRONZE.schema)


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return to_silver(bronze(spark, rows))


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, CHANGE_FEED.schema)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_duckdb(extracts_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet extracts in a directory."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            path = Path(extracts_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
