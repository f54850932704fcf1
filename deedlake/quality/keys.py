"""Validate declared keys. Parquet does not enforce them, and silver keeps duplicates by design."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, when

from deedlake import schemas
from deedlake.layers import gold
from deedlake.layers.silver import market_sales, priced
from deedlake.operators.rows import union_all


def find_key_violations(df: DataFrame, table: schemas.Table) -> DataFrame:
    """Return one row for each key value that contains a null or is duplicated."""
    key_parts = [
        coalesce(col(column).cast("string"), lit("<null>")) for column in table.key
    ]
    violation_type = when(~gold.has_non_null_key(table), "null_key").when(
        col("count") > 1, "duplicate"
    )
    return (
        df.groupBy(*table.key)
        .count()
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *key_parts).alias("key_text"),
            violation_type.alias("problem"),
            col("count").alias("row_count"),
        )
        .filter(col("problem").isNotNull())
    )


def key_violations(silver: DataFrame) -> DataFrame:
    """Find key violations in silver and in the derived gold rows, before null keys are dropped.

    Only the gold key columns are computed, so this check is cheap to run before a refresh.
    """
    gold_inputs = {
        schemas.TOWN_YEARLY_STATS: gold.rename_period_columns(market_sales(silver)),
        schemas.PROPERTY_TYPE_TRENDS: gold.select_trend_sales(silver),
        schemas.MONTHLY_PRICE_INDEX: gold.rename_period_columns(priced(silver)),
    }
    metric_names = explode(lit(list(gold.METRIC_NAMES))).alias("metric_name")
    dfs_by_table = {
        schemas.SILVER: silver,
        **{
            table: sales.select(*table.key).distinct()
            for table, sales in gold_inputs.items()
        },
        schemas.MARKET_SUMMARY: silver.sparkSession.range(1, numPartitions=1).select(
            metric_names
        ),
    }
    return union_all(
        find_key_violations(df, table) for table, df in dfs_by_table.items()
    )
