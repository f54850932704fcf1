"""Compare full source releases to find changed rows, fields and published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.functions.text import filing_key
from deedlake.incremental.versions import has_valid_key
from deedlake.layers import gold
from deedlake.operators.key_sets import KeySet
from deedlake.operators.rows import (
    evaluate_once,
    repeat_rows_with_index,
    repeat_rows,
    union_all,
    with_offsets,
)
from deedlake.schemas import MONTHLY_PRICE_INDEX, SALE_COLUMNS

_IDS_PER_BATCH = 2**42


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with `net` as the new count minus the old.

    A single aggregation finds both inserts and deletes; `exceptAll` would need two.
    """
    deltas = old.withColumn("net", lit(-1)).unionByName(new.withColumn("net", lit(1)))
    return (
        deltas.groupBy(*old.columns).agg(F.sum("net").alias("net")).filter("net != 0")
    )


def find_changed_filings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `diff_row_counts` for the sale fields of two bronze snapshots, with `filing_key`.

    Snapshots are compared by hash, so the full text is shuffled only for changed filings.
    """
    snapshots = (df.select(*SALE_COLUMNS) for df in (old, new))
    keyed_snapshots = [evaluate_once(df, filing_key=filing_key()) for df in snapshots]
    deltas = scratch.materialize_with_metrics(
        diff_row_counts(*(df.select("filing_key") for df in keyed_snapshots))
    )
    filings = KeySet(deltas, "filing_key").distinct_matches(union_all(keyed_snapshots))
    return filings.join(deltas.lookup, "filing_key")


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the INSERT and DELETE rows that transform bronze snapshot `old` into `new`."""
    changes = find_changed_filings(old, new).select(
        _change_action(), *SALE_COLUMNS, F.abs("net").alias("copies")
    )
    return repeat_rows(changes, "copies")


def build_change_feed(old: DataFrame, new: DataFrame, batch_no: int) -> DataFrame:
    """Return `snapshot_changes` as a change feed batch that can be merged into silver.

    A serial number with exactly one DELETE and one INSERT is an update, and its DELETE has the
    lower ID. IDs are derived from row content, within a range reserved for `batch_no`.
    `changed_at` is the latest load timestamp across both snapshots.
    """
    if not 0 <= batch_no < 2**63 // _IDS_PER_BATCH:
        raise ValueError(f"batch_no must be from 0 to {2**63 // _IDS_PER_BATCH - 1}")
    changes = scratch.materialize(find_changed_filings(old, new))
    net, copies = col("net"), F.abs("net")
    updates = (
        changes.filter(has_valid_key())
        .groupBy("serial_number")
        .agg(((F.sum(copies) == 2) & (F.sum(net) == 0)).alias("is_update"))
        .filter("is_update")
    )
    flagged = changes.join(scratch.lookup(updates), "serial_number", "left").fillna(
        False
    )
    # Only an update's DELETE and INSERT must be colocated; other serial numbers may be hot keys.
    partition_key = when(col("is_update"), xxhash64("serial_number"))
    partition_key = partition_key.otherwise(xxhash64("filing_key"))
    indexed = with_offsets(flagged, partition_key, ["net", "filing_key"], copies)

    load_timestamps = union_all(df.select("load_timestamp") for df in (old, new))
    (last_load_micros,) = load_timestamps.agg(
        unix_micros(F.max("load_timestamp"))
    ).first()
    return repeat_rows_with_index(indexed.withColumn("copy", copies), "copy").select(
        (col("offset") + col("copy") + batch_no * _IDS_PER_BATCH).alias("change_id"),
        timestamp_micros(lit(last_load_micros).cast("bigint")).alias("changed_at"),
        lit(batch_no).alias("batch_no"),
        _change_action(),
        "is_update",
        *SALE_COLUMNS,
    )


def find_field_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per field that differs between bronze snapshots, with old and new values.

    Only serial numbers with exactly one distinct filing in each snapshot are compared.
    """
    fields = SALE_COLUMNS[1:]

    def tag_filings(bronze: DataFrame, side: str) -> DataFrame:
        return bronze.filter(has_valid_key()).select(
            *SALE_COLUMNS, lit(side).alias("side")
        )

    side = col("side")
    distinct_filings = (
        tag_filings(old, "old")
        .unionByName(tag_filings(new, "new"))
        .groupBy(*SALE_COLUMNS)
        .agg(
            bool_or(side == "old").alias("in_old"),
            bool_or(side == "new").alias("in_new"),
        )
    )
    # A filing present in both snapshots cannot be part of a correction, so drop its field values.
    corrected = (
        distinct_filings.select(
            "serial_number",
            when(~col("in_new"), struct(*fields)).alias("old"),
            when(~col("in_old"), struct(*fields)).alias("new"),
        )
        .groupBy("serial_number")
        .agg(
            count("*").alias("filings"),
            F.max("old").alias("old"),
            F.max("new").alias("new"),
        )
        .filter("filings = 2 AND old IS NOT NULL AND new IS NOT NULL")
    )
    comparisons = [
        struct(
            lit(field).alias("column_name"),
            col(f"old.{field}").alias("old_value"),
            col(f"new.{field}").alias("new_value"),
        )
        for field in fields
    ]
    return corrected.select("serial_number", inline(array(*comparisons))).filter(
        "old_value IS DISTINCT FROM new_value"
    )


def index_restatement(
    old_silver: DataFrame, new_silver: DataFrame, base_year: int = gold.BASE_YEAR
) -> DataFrame:
    """Compare the monthly price index of two releases and label the cause of each difference.

    A month can be restated by changes to its own sales, or by a revision of the base year, which
    affects every index value for that property type.
    """
    keys = list(MONTHLY_PRICE_INDEX.key)

    def compute_index(silver: DataFrame, side: str) -> DataFrame:
        monthly = gold.drop_null_keys(gold.monthly_totals(silver), MONTHLY_PRICE_INDEX)
        return gold.with_price_index(monthly, base_year).select(
            *keys,
            col("sales_volume").alias(f"{side}_volume"),
            col("total_volume").alias(f"{side}_total"),
            col("price_index").alias(f"{side}_index"),
        )

    joined = compute_index(old_silver, "old").join(
        compute_index(new_silver, "new"), keys, "full"
    )
    is_revised = expr("old_volume != new_volume OR old_total != new_total")
    base_is_revised = bool_or(is_revised & (col("year") == base_year)).over(
        Window.partitionBy("property_type")
    )
    cause = (
        when(col("old_volume") == 0, "added")
        .when(col("new_volume") == 0, "removed")
        .when(is_revised, "sales")
        .when(base_is_revised, "base")
        .otherwise("unchanged")
    )
    return joined.fillna(0, ["old_volume", "new_volume"]).select(
        *keys,
        "old_volume",
        "new_volume",
        "old_index",
        "new_index",
        cause.alias("cause"),
    )


def _change_action() -> Column:
    return when(col("net") > 0, "INSERT").otherwise("DELETE").alias("change_action")
