"""Extract recurring themes from remarks and summarize the sales that mention them.

Remarks consist of boilerplate phrases, so this uses frequent phrase mining, not a topic model.
Each remark is split on punctuation, infrequent phrases are dropped, and phrases that are usually
adjacent, such as "vacant" and "pipes drained", are merged into one theme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from deedlake import scratch
from deedlake.functions.money import round_to_cents
from deedlake.functions.parsing import parse_code
from deedlake.operators.components import connected_components
from deedlake.operators.quantiles import Quantile, summarize

MIN_REMARK_COUNT = 3
# Merge two phrases if they are adjacent in at least this fraction of the remarks containing either.
MIN_ATTACHMENT = 0.6

_SOURCE_COLUMNS = ["assessor_remarks", "opm_remarks"]
_THEME_KEY = ["source", "theme"]


def discover_themes(
    silver: DataFrame, min_remarks: int = MIN_REMARK_COUNT
) -> DataFrame:
    """Return one row of statistics per remarks column and theme.

    A phrase must appear in at least `min_remarks` remarks of its column, regardless of table size.

    `mentions` counts the silver rows with the theme, and `coded_pct` is the percentage of those
    with a non-use code. `top_code` is their most frequent code number, `top_code_pct` is its share
    of the mentions, and `top_code_lift` is that share divided by its share of all silver rows.
    `median_price` and `median_price_to_assessed` are exact medians over the priced sales among the
    mentions.
    """
    price = when(col("is_valid_sale") & (col("sale_amount") > 0), col("sale_amount"))
    assessed = col("assessed_value").cast("double")
    sales = silver.withColumns(
        {
            "code_no": parse_code(col("non_use_code")),
            "price": price,
            "price_to_assessed": when(assessed > 0, price / assessed),
        }
    )
    sale_cols = ["is_arms_length", "code_no", "price", "price_to_assessed"]
    remarks = scratch.materialize(
        sales.unpivot(sale_cols, _SOURCE_COLUMNS, "source", "text")
        .filter("text != ''")
        .select(
            monotonically_increasing_id().alias("remark_id"),
            "source",
            _extract_phrases(col("text")).alias("phrases"),
            *sale_cols,
        )
    )
    mentions = scratch.materialize(
        remarks.withColumn("phrase", explode("phrases"))
        .join(
            scratch.lookup(_map_phrases_to_themes(remarks, min_remarks)),
            ["source", "phrase"],
        )
        .select("remark_id", *_THEME_KEY, *sale_cols)
        .distinct()
    )

    theme_stats = summarize(
        mentions,
        _THEME_KEY,
        {
            "median": Quantile("price"),
            "median_price_to_assessed": Quantile("price_to_assessed"),
        },
        {"coded": (F.sum, (~col("is_arms_length")).cast("int"))},
    )
    top_code_share = col("top_code_mentions") / col("row_count")
    return theme_stats.join(
        _top_code_per_theme(mentions, sales), _THEME_KEY, "left"
    ).select(
        *_THEME_KEY,
        col("row_count").alias("mentions"),
        (col("coded") * 100 / col("row_count")).alias("coded_pct"),
        col("code_no").alias("top_code"),
        (top_code_share * 100).alias("top_code_pct"),
        (top_code_share / col("overall_share")).alias("top_code_lift"),
        round_to_cents(col("median")).alias("median_price"),
        "median_price_to_assessed",
    )


def _extract_phrases(text: Column) -> Column:
    """Split text on punctuation into lowercase phrases, replacing each number with `#`."""
    normalized = regexp_replace(regexp_replace(lower(text), r"\d++", "#"), r"\h++", " ")
    return array_remove(
        transform(split(normalized, r"[,;.\v]"), lambda part: trim(part)), ""
    )


def _map_phrases_to_themes(remarks: DataFrame, min_remarks: int) -> DataFrame:
    """Map each `source` and `phrase` to a `theme`, named by its phrases in mean position order."""
    sequence_counts = scratch.materialize(
        remarks.groupBy("source", array_distinct("phrases").alias("phrases")).count()
    )
    occurrences = sequence_counts.select(
        "*", posexplode("phrases").alias("place", "node")
    )
    frequent_phrases = scratch.lookup(
        occurrences.groupBy("source", "node")
        .agg(
            F.sum("count").alias("uses"),
            expr("sum(place * count) / sum(count)").alias("place"),
        )
        .filter(col("uses") >= min_remarks)
    )

    def select_phrase_counts(endpoint: str) -> DataFrame:
        return frequent_phrases.selectExpr(
            "source", f"node AS {endpoint}", f"uses AS {endpoint}_uses"
        )

    union_count = col("node_uses") + col("other_uses") - col("uses")
    edges = (
        occurrences.groupBy(
            "source", "node", expr("get(phrases, place + 1)").alias("other")
        )
        .agg(F.sum("count").alias("uses"))
        .join(select_phrase_counts("node"), ["source", "node"])
        .join(select_phrase_counts("other"), ["source", "other"])
        .filter(col("uses") >= MIN_ATTACHMENT * union_count)
    )
    ordered_phrases = sort_array(collect_list(struct("place", "node")))["node"]
    return (
        connected_components(edges, scope=["source"])
        .unionByName(frequent_phrases, allowMissingColumns=True)
        .groupBy("source", "node")
        .agg(F.max("place").alias("place"), F.max("component").alias("component"))
        .groupBy("source", coalesce("component", "node"))
        .agg(ordered_phrases.alias("members"))
        .select(
            "source",
            explode("members").alias("phrase"),
            array_join("members", ", ").alias("theme"),
        )
    )


def _top_code_per_theme(mentions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each theme's most frequent `code_no`, with its mention count and overall share."""
    code_counts = scratch.materialize_with_metrics(
        sales.groupBy("code_no").count(), total=F.sum("count")
    )
    code_shares = code_counts.lookup.select(
        "code_no",
        (col("count") / (code_counts.metrics["total"] or 1)).alias("overall_share"),
    )
    return (
        mentions.filter(col("code_no").isNotNull())
        .groupBy(*_THEME_KEY, "code_no")
        .count()
        .groupBy(*_THEME_KEY)
        .agg(
            max_by("code_no", struct("count", -col("code_no"))).alias("code_no"),
            F.max("count").alias("top_code_mentions"),
        )
        .join(code_shares, "code_no")
    )
