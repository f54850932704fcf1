"""Create a lake's layers and report their table schemas and row counts."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from deedlake import schemas
from deedlake.operators.rows import union_all
from deedlake.sources.lake import Lake

_LISTING_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "table_name": pa.string(),
        "column_name": pa.string(),
        "column_no": pa.int32(),
        "data_type": pa.string(),
    }
)

# Per core table, a SQL expression for the number of sales that one row represents.
_SALES_PER_ROW = {
    schemas.BRONZE.name: "1",
    schemas.SILVER.name: "int(is_valid_sale)",
    schemas.TOWN_YEARLY_STATS.name: "total_sales",
    schemas.PROPERTY_TYPE_TRENDS.name: "total_sales",
    schemas.MONTHLY_PRICE_INDEX.name: "sales_volume",
    schemas.MARKET_SUMMARY.name: "if(metric_name = 'total_sales', bigint(metric_value), 0)",
}


def reset_layers(lake: Lake) -> None:
    """Create the three layers if they do not exist, and recreate the six core tables with no rows."""
    for table in lake.core_tables:
        lake.recreate(table)
    lake.clear(schemas.APPLIED_CHANGES)


def require_table_columns(lake: Lake, table: schemas.Table, source: DataFrame) -> None:
    """Raise ValueError if `source` is missing any column of the target table."""
    missing_columns = sorted(set(lake.read(table).columns) - set(source.columns))
    if missing_columns:
        raise ValueError(
            f"The source does not fit {table.name}; it lacks {missing_columns}"
        )


def list_columns(lake: Lake) -> DataFrame:
    """Return one row per column of every lake table registered in the catalog."""
    spark = lake.spark
    columns = [
        dict(
            zip(
                _LISTING_SCHEMA.names,
                (layer, table.tableName, name, position, data_type),
                strict=True,
            )
        )
        for layer in schemas.LAYER_COMMENTS
        if spark.catalog.databaseExists(lake.database(layer))
        for table in spark.sql(f"SHOW TABLES IN {lake.database(layer)}").collect()
        if not table.isTemporary
        for position, (name, data_type) in enumerate(
            spark.table(f"{table.namespace}.{table.tableName}").dtypes, start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns, _LISTING_SCHEMA))


def table_counts(lake: Lake, tables: Iterable[schemas.Table]) -> DataFrame:
    """Count the rows and sales covered in each given core table, to show where sales are dropped."""
    return union_all(
        lake.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS record_count",
            f"coalesce(sum({_SALES_PER_ROW[table.name]}), 0) AS sales_covered",
        )
        for table in tables
    )
