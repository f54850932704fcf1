"""Classifiers over a `tokens` array column of words, categorical values and binned numbers."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    regexp_extract_all,
    signum,
    struct,
    upper,
    when,
)

from deedlake import scratch

_HASH_BUCKETS = 2**13
_ITERATIONS = 20
_REGULARIZATION = 0.02
_SMOOTHING_ROWS = 10
# Decimal sums are order-independent, so partitioning cannot affect tie-breaking.
_EXACT_SUM_TYPE = "decimal(8,5)"


def words(text: Column) -> Column:
    """Tokenize text into uppercase alphabetic words. Null yields an empty array."""
    tokens = regexp_extract_all(upper(text), lit(r"\p{L}++"), 0)
    return when(text != "", tokens).otherwise(array())


def categorical_tokens(**features: Column) -> Column:
    """Build one `name=value` token per feature, treating null as its own category."""
    return array(
        *[concat_ws("=", lit(name), value) for name, value in features.items()]
    )


def bin_index(value: Column, width: float, limit: float) -> Column:
    """Return the value's fixed-width bin index after clamping it to [-`limit`, `limit`]."""
    return floor(
        when(F.abs(value) > limit, signum(value) * limit).otherwise(value) / width
    )


def with_probability(df: DataFrame, train_df: DataFrame, label: Column) -> DataFrame:
    """Add the `probability` that the boolean `label` is true, using logistic regression.

    Duplicate examples are collapsed into one weighted row. If `train_df` has a single class, that
    class is predicted with certainty. If it is empty, the probability is 0.
    """
    examples = scratch.materialize_with_metrics(
        train_df.groupBy("tokens", label.cast("double").alias("label")).count(),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if examples.metrics["lowest"] == examples.metrics["highest"]:
        return df.withColumn("probability", lit(examples.metrics["highest"] or 0.0))

    estimator = LogisticRegression(
        weightCol="count", maxIter=_ITERATIONS, regParam=_REGULARIZATION
    )
    # Save and reload the model to drop its training summary. In Spark 4.1 the summary cannot be
    # serialized to executors once the session has used an Observation.
    model_path = scratch.new_path(df.sparkSession, "model")
    estimator.fit(_hash_features(examples.rows)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(_hash_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_predicted_label(
    df: DataFrame, train_df: DataFrame, label: Column
) -> DataFrame:
    """Add the naive Bayes prediction of `label` as `likeliest`; null only if `train_df` is empty.

    The model is a table of counts per token and label, so neither has a cardinality limit. A row's
    candidates are the majority label and any label seen with one of its tokens. Smoothing is
    proportional to the label's prior, so a token never seen with a label adds nothing to its score.
    """
    tokens = array_distinct("tokens")
    label_counts = scratch.materialize_with_metrics(
        train_df.groupBy(label.alias("label")).agg(count("*").alias("size")),
        total=F.sum("size"),
        commonest=F.max(struct("size", "label")),
    )
    prior = col("size") / (label_counts.metrics["total"] or 1)
    weight = log1p(col("count") / (_SMOOTHING_ROWS * prior))
    token_weights = (
        train_df.select(explode(tokens).alias("token"), label.alias("label"))
        .groupBy("token", "label")
        .count()
        .join(label_counts.lookup, "label")
        .select("token", "label", "size", weight.cast(_EXACT_SUM_TYPE).alias("gain"))
    )
    best_labels = (
        df.select("tokens")
        .distinct()
        .withColumn("token", explode(tokens))
        .join(scratch.lookup(token_weights), "token")
        .groupBy("tokens", "label", "size")
        .agg((log("size") + F.sum("gain")).alias("score"))
        .groupBy("tokens")
        .agg(F.max(struct("score", "label")).alias("best"))
    )
    majority_count, majority_label = label_counts.metrics["commonest"] or (1, None)
    prediction = when(col("best.score") > math.log(majority_count), col("best.label"))
    return df.join(scratch.lookup(best_labels), "tokens", "left").select(
        *df.columns, prediction.otherwise(majority_label).alias("likeliest")
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    ).transform(df)
