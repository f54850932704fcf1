"""Predict property sale prices from historical sales."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, percentile_approx, when

from deedlake import scratch
from deedlake.functions.calendar import list_year_of
from deedlake.layers.silver import market_sales
from deedlake.models.nested_effects import NestedEffectsModel

FIRST_TEST_YEAR = 2023
REVALUATION_YEARS = 5
# Prices beyond this factor of the assessed value are likely data errors; the markup fit skips them.
_MAX_PLAUSIBLE_FACTOR = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceEstimates:
    """Predictions, with the median relative error of the model and of the town-median baseline."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def estimate_prices(
    silver: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> PriceEstimates:
    """Train on market sales before `first_test_year` and predict prices from that year onwards.

    The assessed value already captures differences between properties, so the model fits the markup
    over it by year, town and position in the revaluation cycle. Sales without an assessed value
    fall back to the price level for their town, property type and residential type.
    """
    amount = col("sale_amount").cast("double")
    assessed = col("assessed_value").cast("double")
    sales = market_sales(silver).withColumn(
        "cycle_year", list_year_of("date_recorded") % REVALUATION_YEARS
    )
    train_df = sales.filter(col("sale_year") < first_test_year)

    is_plausible = amount.between(
        assessed / _MAX_PLAUSIBLE_FACTOR, assessed * _MAX_PLAUSIBLE_FACTOR
    )
    log_markup = when(is_plausible, F.log(amount) - F.log(assessed))
    markup_model = NestedEffectsModel.fit(
        train_df, log_markup, "sale_year", ["town", "cycle_year"]
    )
    price_model = NestedEffectsModel.fit(
        train_df,
        F.log(amount),
        "sale_year",
        ["property_type", "town", "residential_type"],
    )

    test_df = sales.filter(col("sale_year") >= first_test_year)
    log_prediction = coalesce(F.log(assessed) + col("log_markup"), col("log_price"))
    predictions = scratch.materialize(
        price_model.predict(
            markup_model.predict(test_df, "log_markup"), "log_price"
        ).select(
            "serial_number",
            "town",
            "date_recorded",
            "assessed_value",
            "sale_amount",
            exp(log_prediction).alias("predicted_amount"),
        )
    )
    model_error, baseline_error = _median_relative_errors(predictions, train_df)
    log.info(
        "Median relative error: model %s, baseline %s", model_error, baseline_error
    )
    return PriceEstimates(predictions, model_error, baseline_error)


def _median_relative_errors(
    predictions: DataFrame, train_df: DataFrame
) -> tuple[float | None, float | None]:
    """Return the model and baseline errors. These are diagnostics, so medians are approximate."""

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5)

    def median_relative_error(prediction: Column) -> Column:
        return approx_median(F.abs(prediction / col("sale_amount") - 1))

    town_medians = scratch.materialize_with_metrics(
        train_df.rollup("town").agg(
            approx_median(col("sale_amount").cast("double")).alias("baseline")
        ),
        overall=F.max(when(col("town").isNull(), col("baseline"))),
    )
    baseline = coalesce("baseline", lit(town_medians.metrics["overall"]))
    eval_df = predictions.join(town_medians.lookup, "town", "left")
    return tuple(
        eval_df.agg(
            median_relative_error(col("predicted_amount")),
            median_relative_error(baseline),
        ).first()
    )
