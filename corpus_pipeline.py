"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory, which contains
the labels and the benchmark. Every stage except the last only filters rows, without modifying them.
See each operator for how it handles nulls, duplicate rows, empty inputs and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake import scratch
from deedlake.llm import (
    corpus,
    decontamination,
    language_id,
    packing,
    simhash,
    toxicity,
)
from deedlake.llm.queries import tokenizer_file


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language clearly."""
    return language_id.filter_by_language(
        docs, language_id.fit(corpus.documents(spark, sf_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the corpus labels and drop documents with a toxic passage. Keep empty ones."""
    model = toxicity.fit(corpus.documents(spark, sf_dir), corpus.labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.deduplicate(docs, shingle_words=3, radius=2)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 20% of its words changed."""
    return decontamination.drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return packing.pieces(packing.pack(docs, tokenizer_file()))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
