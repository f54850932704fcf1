"""Detect likely non-arm's-length sales that the town did not flag with a non-use code."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, floor

from deedlake import scratch
from deedlake.layers.silver import priced
from deedlake.models.token_classifier import (
    bin_index,
    categorical_tokens,
    with_probability,
    words,
)

FIRST_TEST_YEAR = 2020
_SCORE_STEPS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskScores:
    """Scored sales and their ROC AUC, which is None unless both classes are present."""

    rows: DataFrame
    area_under_roc: float | None


def score_sales(
    silver: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> RiskScores:
    """Train on sales before `first_test_year` and score sales from that year onwards.

    Labels come from non-use codes. Features include remark text and the price-to-assessment ratio.
    """
    amount = col("sale_amount").cast("double")
    tokens = concat(
        words(col("assessor_remarks")),
        words(col("opm_remarks")),
        categorical_tokens(
            markup=bin_index(
                F.log(amount) - F.log("assessed_value"), width=0.15, limit=2.5
            ),
            price=bin_index(F.log(amount), width=1, limit=17),
            is_round=amount % 100 == 0,
            property_type=col("property_type"),
        ),
    )
    sales = priced(silver).withColumn("tokens", tokens)
    is_test = col("sale_year") >= first_test_year
    predictions = with_probability(
        sales.filter(is_test), sales.filter(~is_test), ~col("is_arms_length")
    )
    scores = scratch.materialize(
        predictions.select(
            "serial_number",
            "town",
            "date_recorded",
            "sale_amount",
            "is_arms_length",
            col("probability").alias("risk_score"),
        )
    )
    result = RiskScores(scores, area_under_roc(scores))
    log.info("Area under the ROC curve: %s", result.area_under_roc)
    return result


def area_under_roc(scores: DataFrame) -> float | None:
    """Compute ROC AUC with non-arm's-length sales as the positive class. Ties count as half.

    Scores are binned to four decimal places, replacing a global sort with a small histogram.
    """
    histogram = scores.groupBy(floor(col("risk_score") * _SCORE_STEPS)).agg(
        count_if(~col("is_arms_length")), count_if("is_arms_length")
    )
    concordant_pairs = total_pos = total_neg = 0
    for _, pos_count, neg_count in sorted(histogram.collect()):
        concordant_pairs += pos_count * (total_neg + neg_count / 2)
        total_pos = total_pos + pos_count
        total_neg = total_neg + neg_count
    return (
        concordant_pairs / (total_pos * total_neg) if total_pos and total_neg else None
    )
