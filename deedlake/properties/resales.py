"""Analyse filings that share an address or transaction: resales, duplicates and package sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    pmod,
    product,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions.money import pct_change
from deedlake.functions.text import address_key
from deedlake.layers.silver import market_sales, priced
from deedlake.schemas import VOLUME

QUICK_RESALE_DAYS = 365
HOLDING_YEARS = (1, 2, 5, 10, 20)
DOUBLE_FILING_DAYS = 14
FILINGS_PER_SLICE = 1000


def filter_with_address_key(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-empty address and add `address_key`."""
    return sales.filter("address != ''").withColumn(
        "address_key", address_key(col("address"))
    )


def repeat_sale_pairs(silver: DataFrame) -> DataFrame:
    """Pair each market sale of a property with its previous sale.

    Same-day sales are deduplicated first, keeping the highest price, so even a placeholder address
    with billions of rows contributes at most one row per calendar day to the window.
    """
    amount = col("sale_amount")
    prior_amount = col("prior_amount")
    property_window = Window.partitionBy("town", "address_key").orderBy("date_recorded")
    held_days = datediff("date_recorded", "prior_date")
    return (
        filter_with_address_key(market_sales(silver))
        .groupBy("town", "address_key", "date_recorded")
        .agg(F.max(amount).alias("sale_amount"))
        .withColumns(
            {
                "prior_date": lag("date_recorded").over(property_window),
                "prior_amount": lag(amount).over(property_window),
            }
        )
        .filter(col("prior_date").isNotNull())
        .withColumns(
            {
                "held_days": held_days,
                "gain_pct": pct_change(
                    amount.cast("double"), prior_amount.cast("double")
                ),
                "is_quick_resale": held_days <= QUICK_RESALE_DAYS,
            }
        )
    )


def resale_survival(
    silver: DataFrame, horizons: Sequence[int] = HOLDING_YEARS
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of resale within `held_years` for each town.

    Every market sale starts a holding period. Periods still open on the latest sale date are
    right-censored, so recent sales are not mistaken for properties that never resell.
    Periods are pre-aggregated by duration, so a town's curve has at most one row per day.
    """
    property_window = Window.partitionBy("town", "address_key").orderBy("date_recorded")
    resold_after = datediff(
        lead("date_recorded").over(property_window), "date_recorded"
    )
    open_since = when(col("resold_after").isNull(), unix_date("date_recorded"))
    holding_counts = scratch.materialize_with_metrics(
        filter_with_address_key(market_sales(silver))
        .select("town", "address_key", "date_recorded")
        .distinct()
        .withColumn("resold_after", resold_after)
        .groupBy("town", "resold_after", open_since.alias("open_since"))
        .count(),
        last_day=F.max("open_since"),
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    censored_days = lit(holding_counts.metrics["last_day"]) - col("open_since")
    is_resale = col("resold_after").isNotNull()
    within_horizon = expr("days <= 365 * held_years")
    at_risk = F.sum("count").over(Window.partitionBy("town").orderBy(desc("days")))
    survival_factor = when(
        is_resale & within_horizon, 1 - col("count") / col("at_risk")
    ).otherwise(1.0)
    return (
        holding_counts.rows.withColumn("days", coalesce("resold_after", censored_days))
        .withColumn("at_risk", at_risk)
        .withColumn("held_years", explode(lit(list(horizons))))
        .groupBy("town", "held_years")
        .agg(
            F.sum("count").alias("holdings"),
            sum_counts_if(is_resale & within_horizon).alias("resold"),
            sum_counts_if(~within_horizon).alias("still_held"),
            (1 - product(survival_factor)).alias("resale_probability"),
        )
    )


def double_filed_sales(
    silver: DataFrame, max_days: int = DOUBLE_FILING_DAYS
) -> DataFrame:
    """Find pairs of serial numbers filed for the same address and price at most `max_days` apart.

    Almost every transaction has one serial number, so a first pass over the key hash finds the few
    with more. Their filings are self-joined only within the same or adjacent date blocks, and
    transactions with very many filings are salted to spread the join across tasks.
    """
    transaction_keys = ["town", "address_key", "sale_amount"]
    sales = filter_with_address_key(priced(silver)).select(
        *transaction_keys,
        "serial_number",
        "date_recorded",
        xxhash64(*transaction_keys).alias("deal_hash"),
    )
    duplicate_hashes = (
        sales.groupBy("deal_hash").count().filter("count > 1").select("deal_hash")
    )
    # Join last: Spark does not split a skewed join key if an aggregation reuses its partitioning.
    filings = scratch.materialize(
        sales.distinct().join(scratch.lookup(duplicate_hashes), "deal_hash", "semi")
    )
    salt_counts = (
        filings.groupBy("deal_hash")
        .count()
        .filter("count > 1")
        .select("deal_hash", ceil(col("count") / FILINGS_PER_SLICE).alias("slices"))
    )
    filings = filings.join(scratch.lookup(salt_counts), "deal_hash")

    date_block = floor(unix_date("date_recorded") / (max_days + 1))
    first_filings = filings.select(
        *transaction_keys,
        col("serial_number").alias("first_serial"),
        col("date_recorded").alias("first_date"),
        explode(array(date_block, date_block + 1)).alias("block"),
        pmod(xxhash64("serial_number"), "slices").alias("slice"),
    )
    second_filings = filings.select(
        *transaction_keys,
        col("serial_number").alias("second_serial"),
        col("date_recorded").alias("second_date"),
        date_block.alias("block"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
    )
    return (
        first_filings.join(
            second_filings.hint("merge"), [*transaction_keys, "block", "slice"]
        )
        .drop("block", "slice")
        .withColumn("days_apart", datediff("second_date", "first_date"))
        .filter(col("days_apart").between(0, max_days))
        .filter(
            "first_serial < second_serial OR (days_apart > 0 AND first_serial > second_serial)"
        )
    )


def package_sales(silver: DataFrame) -> DataFrame:
    """Find lots with the same town, date and price, likely one transaction counted multiple times."""
    transaction_keys = ["town", "date_recorded", "sale_amount"]
    overstated_volume = col("sale_amount") * (col("record_count") - 1)
    return (
        filter_with_address_key(priced(silver))
        .groupBy(*transaction_keys, "address_key")
        .agg(
            count("*").alias("records"), F.max("assessed_value").alias("assessed_value")
        )
        .groupBy(*transaction_keys)
        .agg(
            count("*").alias("lot_count"),
            F.sum("records").alias("record_count"),
            F.min("address_key").alias("first_lot"),
            F.sum("assessed_value").cast(VOLUME).alias("total_assessed"),
        )
        .filter("lot_count > 1")
        .withColumn("overstated_volume", overstated_volume.cast(VOLUME))
    )
