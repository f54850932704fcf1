"""Impute missing property types."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, split

from deedlake import scratch
from deedlake.functions.text import address_key, is_filled
from deedlake.models.nested_effects import NestedEffectsModel
from deedlake.models.token_classifier import (
    bin_index,
    categorical_tokens,
    with_predicted_label,
)

HOLDOUT_SUFFIX = "0"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImputedTypes:
    """Predictions for unlabelled and holdout rows, with the holdout error rate."""

    rows: DataFrame
    holdout_error_rate: float | None


def impute_types(silver: DataFrame) -> ImputedTypes:
    """Predict the property type for all unlabelled rows and a 10% holdout of labelled rows.

    A property's type is assumed stable, so if all training rows for an address share one type, it
    is used. Otherwise a classifier predicts from address tokens and value relative to the town.
    """
    has_type = is_filled("property_type")
    df = silver.withColumns(
        {
            "is_holdout": has_type & col("serial_number").endswith(HOLDOUT_SUFFIX),
            "address_key": address_key(col("address")),
        }
    )
    is_training = has_type & ~col("is_holdout")

    log_value = coalesce(F.log("assessed_value"), F.log("sale_amount"))
    value_model = NestedEffectsModel.fit(
        df.filter(is_training), log_value, "sale_year", ["town"]
    )
    tokens = concat(
        split(coalesce("address_key", lit("")), " "),
        categorical_tokens(
            value=bin_index(log_value - col("town_level"), width=0.25, limit=3)
        ),
    )
    features_df = value_model.predict(df, "town_level").withColumn("tokens", tokens)
    classified_df = with_predicted_label(
        features_df.filter(~is_training),
        features_df.filter(is_training),
        col("property_type"),
    )

    unambiguous_types = (
        df.filter(is_training & is_filled("town") & is_filled("address"))
        .groupBy("town", "address_key")
        .agg(
            F.min("property_type").alias("address_type"),
            F.max("property_type").alias("rival"),
        )
        .filter("address_type = rival")
        .drop("rival")
    )
    predictions = scratch.materialize_with_metrics(
        classified_df.join(
            scratch.lookup(unambiguous_types), ["town", "address_key"], "left"
        ).select(
            "serial_number",
            "town",
            "address",
            "property_type",
            "is_holdout",
            coalesce("address_type", "likeliest").alias("predicted_type"),
        ),
        error_rate=expr(
            "avg(if(is_holdout, int(NOT predicted_type <=> property_type), NULL))"
        ),
    )
    log.info("Error rate on the held-out rows: %s", predictions.metrics["error_rate"])
    return ImputedTypes(predictions.rows, predictions.metrics["error_rate"])
