"""Rebuild the gold tables as of a past date, to audit previously published figures."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deedlake import schemas, scratch
from deedlake.layers import gold
from deedlake.layers.silver import to_silver
from deedlake.operators.rows import union_all
from deedlake.plans.refresh import GOLD_BUILDERS, store_gold
from deedlake.plans.threads import run_concurrently
from deedlake.schemas import GOLD_TABLES, Table
from deedlake.sources.lake import Lake

_UNUSED_BY_GOLD = (
    "serial_number",
    "address",
    "assessor_remarks",
    "opm_remarks",
    "location",
)
_GOLD_KEY_COLUMNS = (
    "town property_type residential_type year quarter month metric_name".split()
)


def rebuild_gold_as_of(bronze_df: DataFrame, as_of_date: date, target: Lake) -> None:
    """Rebuild the four gold tables in `target` from rows loaded by the end of `as_of_date` (UTC).

    Later loads are ignored, even if they contain late-arriving sales. `target` must be a separate
    lake: one that has a bronze or silver table is rejected to protect the published tables.
    """
    if any(target.has_files(table) for table in (schemas.BRONZE, target.silver)):
        raise ValueError(
            f"{target.root} is a lake in use; choose another folder for past tables"
        )
    snapshot_df = bronze_df.filter(
        col("load_timestamp") <= datetime.combine(as_of_date, time.max, UTC)
    )
    silver_df = scratch.materialize(to_silver(snapshot_df).drop(*_UNUSED_BY_GOLD))

    def rebuild(table: Table) -> None:
        gold_df = GOLD_BUILDERS[table](silver_df).withColumn(
            "metric_date", lit(as_of_date)
        )
        store_gold(target, table, gold_df)

    dict(
        run_concurrently(
            target.spark, {table: partial(rebuild, table) for table in GOLD_TABLES}
        )
    )


def union_gold_tables(lake: Lake) -> DataFrame:
    """Union the four gold tables, keeping all columns and tagging each row with `table_name`."""

    def read_gold_table(table: Table) -> DataFrame:
        stored_df = lake.read_data(table)
        typed_df = (
            gold.typed_metrics(stored_df)
            if table == schemas.MARKET_SUMMARY
            else stored_df
        )
        return typed_df.withColumn("table_name", lit(table.name))

    union_df = union_all(map(read_gold_table, GOLD_TABLES))
    keys = ["table_name", *_GOLD_KEY_COLUMNS]
    return union_df.select(*keys, *union_df.drop(*keys).columns)
