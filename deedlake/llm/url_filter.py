"""Classify URLs as allowed or blocked using explicit rules and rules mined from labelled URLs.

FP-growth finds the token combinations that predict a label (Liu, Hsu and Ma, 1998). After pruning,
these association rules are stored in an inverted index keyed by their rarest token, so a URL is
tested only against rules whose key it contains. All processing runs in the JVM.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.llm.columns import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)#?(.*)"
_INVALID_ESCAPE_PATTERN = r"%(?!\p{XDigit}{2})"
_MINED_RULE_SCHEMA = (
    "tokens array<string>, verdict string, confidence double, support long, key string"
)


class ListedRule(NamedTuple):
    """An allowlist or blocklist entry for a host and its subdomains, matched by `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Return the ASCII-lowercased host, path and query; all empty if `url` is null or lacks `://`."""
    host, path, query = (
        regexp_extract(text_or_empty(url), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def url_tokens(url: Column | str) -> Column:
    """Return the sorted, distinct tokens of a URL.

    Tokens are the query parameter names and the words in the host, path, query values and fragment.
    Query values and the fragment are percent-decoded. Digit sequences in the path, query values and
    fragment are normalized to 0.
    """

    def tokenize(prefix: str, text: Column, separators: str) -> Column:
        words = array_remove(split(lower(text), separators), "")
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    def decode_and_tokenize(prefix: str, text: Column) -> Column:
        decoded = url_decode(regexp_replace(text, _INVALID_ESCAPE_PATTERN, " "))
        return tokenize(
            prefix, regexp_replace(decoded, r"\d+", "0"), r"[^\p{L}\p{M}\p{N}]+"
        )

    host, path, query = split_url(url)
    tokens = concat(
        tokenize("host", host, "[.-]+"),
        tokenize("path", regexp_replace(path, r"\d+", "0"), "[/._-]+"),
        tokenize("query", regexp_replace(query, "=[^&]*", ""), "&"),
        decode_and_tokenize("value", regexp_replace(query, "(&|^)[^=&]*", " ")),
        decode_and_tokenize(
            "fragment", regexp_extract(text_or_empty(url), _URL_PATTERN, 4)
        ),
    )
    return sort_array(array_distinct(tokens))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.9,
    basket_tokens: int = 11,
) -> DataFrame:
    """Mine association rules from (`url`, `verdict`) rows, mapping `tokens` to a `verdict`.

    A rule must hold for a `min_support` fraction of the rows and at least `min_count` rows, and be
    correct for a `min_confidence` fraction of the rows that contain its tokens. It is pruned if a
    token can be removed without lowering its confidence. Each rule includes its `confidence`, its
    `support` as a row count, and its rarest token as `key`.

    All qualifying rules are found regardless of URL length. Tokens that always co-occur are mined
    as a single item. FP-growth enumerates all 2^n subsets of an n-token basket, so if any URL still
    has more than `basket_tokens` frequent tokens, mining falls back to a level-wise search that
    extends rules while their confidence can improve. Both algorithms return the same rules.

    Rows whose verdict is not `allow` or `block` are ignored, and duplicates are counted separately.
    Empty input returns no rules.
    """
    if basket_tokens < 1:
        raise ValueError("basket_tokens must be positive")
    examples = scratch.materialize_with_metrics(
        labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
            monotonically_increasing_id().alias("example"),
            url_tokens("url").alias("url_tokens"),
            col("verdict").alias("label"),
        )
    )
    min_rows = max(math.ceil(min_support * examples.count), min_count, 1)
    frequent_tokens = scratch.materialize_with_metrics(
        _find_frequent_tokens(examples.rows, min_rows)
    )
    if not frequent_tokens.count:
        empty_rules = inline(array().cast(f"array<struct<{_MINED_RULE_SCHEMA}>>"))
        return frequent_tokens.rows.select(empty_rules)
    max_basket_size = F.max(size("url_tokens"))
    baskets = scratch.materialize_with_metrics(
        _build_baskets(examples.rows, frequent_tokens.lookup_of("token")),
        longest=max_basket_size,
    )
    if baskets.metrics["longest"] <= basket_tokens:
        rules = _mine_association_rules(baskets, min_rows, min_confidence)
    else:
        rules = _mine_rules_levelwise(baskets.rows, min_rows, min_confidence)
    strong_rules = scratch.materialize_with_metrics(
        rules, longest=F.max(size("tokens"))
    )
    return _expand_equivalent_tokens(
        _prune_redundant_rules(strong_rules.rows, frequent_tokens.lookup),
        strong_rules.metrics["longest"] or 1,
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify (`page_id`, `url`) rows, returning `host`, `path`, the listed `rule` and `verdict`.

    The verdict comes from the longest match in `listed_rules`, then the highest-confidence match in
    `mined_rules`, then `default`. The best mined match is always reported as `mined_rule` and
    `confidence`. Ties are broken by higher support, then in favor of `block`, then by tokens.

    A URL that is null or lacks `://` has an empty host and path and gets `default`. All rows are
    returned, including duplicates and null ids. Other input columns are ignored.
    """
    host, path, _ = split_url("url")
    urls = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        url_tokens("url").alias("url_tokens"),
    )
    # Match rules once per distinct token set to avoid repeating the work for every page of a site.
    rule_priority = struct("confidence", "support", "verdict", "tokens")
    matches = _match_rules(urls.select("url_tokens").distinct(), mined_rules)
    best_matches = matches.groupBy("url_tokens").agg(
        F.max(rule_priority).alias("mined")
    )
    return (
        urls.join(scratch.lookup(best_matches), "url_tokens", "left")
        .withColumn(
            "listed", _find_longest_match(listed_rules, col("host"), col("path"))
        )
        .select(
            "page_id",
            "host",
            "path",
            "listed.rule",
            coalesce("listed.verdict", "mined.verdict", lit(default)).alias("verdict"),
            array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _find_frequent_tokens(examples: DataFrame, min_rows: int) -> DataFrame:
    """Return one representative `token` per group of equivalent frequent tokens (`twins`).

    Tokens are equivalent if they occur in exactly the same examples. Sets of examples are compared
    by their size and a 128-bit digest.
    """
    digest = array(*[bit_xor(xxhash64(lit(seed), "example")) for seed in (0, 1)])
    return (
        examples.select("example", explode("url_tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("count"), digest.alias("digest"))
        .filter(col("count") >= min_rows)
        .groupBy("count", "digest")
        .agg(F.min("token").alias("token"), collect_list("token").alias("twins"))
        .drop("digest")
    )


def _build_baskets(examples: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Build a basket per example, with one representative for each group of equivalent tokens."""
    return (
        examples.select("example", "label", explode("url_tokens").alias("token"))
        .join(frequent_tokens, "token")
        .groupBy("example", "label")
        .agg(sort_array(collect_list("token")).alias("url_tokens"))
        .drop("example")
    )


def _mine_association_rules(
    baskets: scratch.MaterializedTable, min_rows: int, min_confidence: float
) -> DataFrame:
    items = baskets.rows.select(array_append("url_tokens", col("label")).alias("items"))
    fp_growth = FPGrowth(
        minSupport=(min_rows - 0.5) / baskets.count, minConfidence=min_confidence
    )
    rules = fp_growth.fit(items).associationRules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * baskets.count).cast("long").alias("support"),
    )
    return rules.filter(col("verdict").isin(ALLOW, BLOCK))


def _mine_rules_levelwise(
    baskets: DataFrame, min_rows: int, min_confidence: float
) -> DataFrame:
    """Mine full baskets level by level for rules in which every token excludes a counterexample.

    A token that excludes no counterexample cannot raise the confidence of its rule or any superset
    of that rule. Those rules would be pruned, so they need not be counted. The remaining rules form
    a prefix tree in which each `node` extends its `parent` with a `token` that sorts later. Each
    basket traverses only the edges for tokens it contains.
    """
    # The data is small but expensive per row, so repartition to avoid running in a single task.
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    basket_counts = scratch.materialize(
        baskets.groupBy("url_tokens", "label").count().repartition(num_partitions)
    )
    candidates = (
        basket_counts.withColumn("verdict", explode(lit([ALLOW, BLOCK])))
        .withColumn("parent", lit(-1))
        .withColumn("token", explode("url_tokens"))
    )
    rules = _count_rule_support(candidates, min_rows).withColumn(
        "tokens", array("token")
    )
    levels = []
    can_improve = col("wrong") > 0
    edge_keys = ["verdict", "parent", "token"]
    while True:
        rules_with_ids = rules.withColumn("node", monotonically_increasing_id())
        level = scratch.materialize_with_metrics(
            rules_with_ids, growing=count_if(can_improve)
        )
        levels.append(level.rows)
        if not level.metrics["growing"]:
            break
        candidates = (
            candidates.join(
                level.lookup_of(*edge_keys, "node", "wrong").filter(can_improve),
                edge_keys,
            )
            .selectExpr(
                *basket_counts.columns, "verdict", "node AS parent", "token AS previous"
            )
            .withColumn("token", explode("url_tokens"))
            .filter(col("token") > col("previous"))
        )
        rules = _filter_improving_rules(
            _count_rule_support(candidates, min_rows), level.rows.filter(can_improve)
        )
    confidence = col("support") / (col("support") + col("wrong"))
    return (
        functools.reduce(DataFrame.unionByName, levels)
        .select("tokens", "verdict", confidence.alias("confidence"), "support")
        .filter(col("confidence") >= min_confidence)
    )


def _count_rule_support(candidates: DataFrame, min_rows: int) -> DataFrame:
    """Return frequent rules with their correct (`support`) and incorrect (`wrong`) row counts."""
    support = F.sum(when(col("label") == col("verdict"), col("count")))
    return (
        candidates.groupBy("verdict", "parent", "token")
        .agg(support.alias("support"), (F.sum("count") - support).alias("wrong"))
        .filter(col("support") >= min_rows)
    )


def _filter_improving_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Keep rules where removing any one token gives a rule in `parent_rules` with more errors."""
    subrules = parent_rules.selectExpr(
        "tokens AS rest", "verdict", "wrong AS rest_wrong"
    )
    return (
        rules.join(parent_rules.selectExpr("node AS parent", "tokens"), "parent")
        .withColumn("tokens", array_append("tokens", col("token")))
        .withColumn("left_out", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("left_out")))
        .join(subrules, ["rest", "verdict"])
        .groupBy(*rules.columns, "tokens")
        .agg(count_if(col("rest_wrong") > col("wrong")).alias("needed"))
        .filter(col("needed") == size("tokens"))
        .drop("needed")
    )


def _prune_redundant_rules(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Drop rules with redundant tokens and add each token's equivalents (`twins`), rarest first."""
    subrules = rules.select(
        col("tokens").alias("rest"),
        "verdict",
        col("confidence").alias("rest_confidence"),
    )
    tokens_by_frequency = sort_array(collect_list(struct("count", "token", "twins")))
    return (
        rules.withColumn("token", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("token")))
        .join(subrules, ["rest", "verdict"], "left")
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
        .agg(
            tokens_by_frequency["twins"].alias("twins"),
            count_if(col("rest_confidence") >= col("confidence")).alias("spare_tokens"),
        )
        .filter(col("spare_tokens") == 0)
        .drop("spare_tokens")
    )


def _expand_equivalent_tokens(rules: DataFrame, max_rule_length: int) -> DataFrame:
    """Expand each rule to all combinations of equivalent tokens, with the rarest token as `key`."""
    choice_cols = [f"choice_{position}" for position in range(max_rule_length)]
    for position, choice_col in enumerate(choice_cols):
        rules = rules.withColumn(choice_col, explode_outer(get("twins", position)))
    tokens = sort_array(array_compact(array(*choice_cols))).alias("tokens")
    return rules.select(
        tokens, "verdict", "confidence", "support", col(choice_cols[0]).alias("key")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules on the rule `key`, keeping rules whose tokens are all in `url_tokens`."""
    return (
        urls.withColumn("key", explode("url_tokens"))
        .join(scratch.lookup(rules), "key")
        .filter(size(array_except("tokens", "url_tokens")) == 0)
    )


def _find_longest_match(
    listed_rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null if none matches."""
    sorted_rules = sorted(
        listed_rules,
        key=lambda r: (len(r.host + r.path), r.verdict, r.host),
        reverse=True,
    )
    match_exprs = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return coalesce(*match_exprs, lit(None)).cast("struct<rule string, verdict string>")
