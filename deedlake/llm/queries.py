"""Queries that run the operators with production settings on the tables in a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from deedlake import scratch
from deedlake.llm import (
    corpus,
    decontamination,
    language_id,
    language_model,
    packing,
    simhash,
    toxicity,
    url_filter,
)
from deedlake.llm.url_filter import ALLOW, BLOCK, ListedRule

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def tokenizer_file(directory: str | None = None) -> Path:
    """Return the tokenizer path used for packing; `directory` defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding labels in the `held_out` third from training."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(1, 3)
    model = toxicity.fit(docs, corpus.labels(spark, data_dir).filter(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bigram log-probability, training on all but a `held_out` seventh."""
    return language_model.score(corpus.documents(spark, data_dir), corpus.in_fold(2, 7))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the listed rules, falling back to rules mined from labelled pages.

    The number in a page's path is its `doc_id`. A page is labelled as blocked for rule mining if
    that document is labelled toxic or low quality.
    """
    pages = corpus.pages(spark, data_dir)
    _, path, _ = url_filter.split_url("url")
    doc_id = regexp_extract(path, r"\d+", 0).try_cast("long")
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    verdict = F.max(when(should_block, BLOCK).when(~should_block, ALLOW))
    labels = (
        corpus.labels(spark, data_dir).groupBy("doc_id").agg(verdict.alias("verdict"))
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        scratch.lookup(labels), "doc_id"
    )
    return url_filter.classify_urls(
        pages, LISTED_URL_RULES, url_filter.mine_rules(labelled)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps with a benchmark item."""
    docs = corpus.documents(spark, data_dir)
    items = corpus.benchmark(spark, data_dir)
    return decontamination.report(docs, decontamination.find_passages(docs, items))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-trigram SimHash, with a maximum Hamming distance of two."""
    return simhash.cluster_near_duplicates(
        corpus.documents(spark, data_dir), shingle_words=3, radius=2
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fifth from training."""
    docs = corpus.documents(spark, data_dir)
    held_out = corpus.in_fold(0, 5)
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 2,048 tokens."""
    sequences = packing.pack(corpus.documents(spark, data_dir), tokenizer_file())
    return packing.pieces(sequences).drop("ids")
