"""Tests for queries with no SQL equivalent: holdout accuracy, error bounds and brute-force fits."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pytest

from deedlake.layers.extracts import read_silver
from deedlake.market import queries as market
from deedlake.models import queries as models
from deedlake.models.non_market_risk import score_sales
from deedlake.models.property_type import impute_types
from deedlake.models.remark_themes import discover_themes
from deedlake.models.sale_price import estimate_prices
from deedlake.models.sales_forecast import forecast_monthly_sales
from deedlake.plans.threads import run_concurrently
from deedlake.properties.queries import repeat_sale_pairs
from deedlake.quality.queries import stratified_trial_sample
from deedlake.quality.trial_sample import stratified_sample
from deedlake.sources import datasets
from tests.awkward_data import write_extracts
from tests.support import (
    row_multiset,
    bronze,
    data_dir,
    make_filing,
    utc_timestamp,
    silver,
)


@pytest.fixture(scope="module")
def data():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(spark, data) -> pd.DataFrame:
    silver_pdf = (
        read_silver(spark, data).toPandas().rename(columns={"sale_year": "year"})
    )
    return silver_pdf.astype({"sale_amount": float})


@pytest.fixture(scope="module")
def sales(rows) -> pd.DataFrame:
    return rows.query("is_valid_sale and is_arms_length and sale_amount > 0")


def group_at_all_grains(sales: pd.DataFrame, values: pd.Series) -> dict[tuple, list]:
    groups = defaultdict(list)
    for town, year, value in zip(sales.town, sales.year, values):
        for key in product((town, None), (year, None)):
            groups[key].append(value)
    return groups


def test_approximate_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data, sales
):
    groups = group_at_all_grains(sales, sales.sale_amount)
    estimates = market.approx_price_quantiles(spark, data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = np.array(groups[row.town, row.year])
        assert row.grain == (
            "_".join(key for key in ("town", "year") if row[key]) or "all"
        )
        assert row.total_sales == len(prices)
        for quantile, price in zip(
            (0.1, 0.5, 0.9), map(float, (row.p10, row.p50, row.p90))
        ):
            assert price in prices
            assert (
                (prices < price).mean() - 0.01
                <= quantile
                <= (prices <= price).mean() + 0.01
            )


def test_approximate_property_counts_are_within_five_percent(spark, data, rows):
    valid_pdf = rows[rows.is_valid_sale & (rows.address.fillna("") != "")]
    property_keys = (
        valid_pdf.town
        + "|"
        + valid_pdf.address.str.upper().str.replace(" +", " ", regex=True)
    )
    groups = group_at_all_grains(valid_pdf, property_keys)
    estimates = market.approx_distinct_properties(spark, data).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        exact_count = len(set(groups[row.town, row.year]))
        assert row.total_sales == len(groups[row.town, row.year])
        assert abs(row.property_count - exact_count) <= 0.05 * exact_count


def test_mix_adjusted_index_matches_dense_least_squares(spark, data, sales):
    month_dummies = pd.get_dummies(sales.year * 12 + sales.sale_month - 1, dtype=float)
    regression_pdf = month_dummies.drop(columns=2001 * 12).assign(
        price=np.log(sales.sale_amount)
    )
    segments = [
        sales.town,
        sales.property_type.fillna("?"),
        sales.residential_type.fillna("?"),
    ]
    demeaned_pdf = regression_pdf - regression_pdf.groupby(segments).transform("mean")
    coefficients = np.linalg.lstsq(
        demeaned_pdf.drop(columns="price"), demeaned_pdf.price
    )[0]
    has_variation = demeaned_pdf.abs().sum() > 0
    expected = {2001 * 12: 100} | {
        month: 100 * math.exp(effect) if has_variation[month] else None
        for month, effect in zip(regression_pdf.columns, coefficients)
    }
    index_rows = market.mix_adjusted_index(spark, data).collect()
    index_by_month = {
        row.year * 12 + row.month - 1: row.price_index for row in index_rows
    }
    assert index_by_month == pytest.approx(expected, rel=1e-9)
    assert sum(row.sales_volume for row in index_rows) == len(sales)


def test_repeat_sales_index_matches_dense_least_squares(spark, data):
    def to_quarter(day):
        return day.year, (day.month + 2) // 3

    pairs = [
        (
            to_quarter(row.prior_date),
            to_quarter(row.date_recorded),
            row.sale_amount / row.prior_amount,
        )
        for row in repeat_sale_pairs(spark, data).collect()
        if to_quarter(row.prior_date) != to_quarter(row.date_recorded)
    ]
    pair_counts = Counter(q for *quarters, _ in pairs for q in quarters)
    non_base_quarters = [q for q in pair_counts if q != (2001, 1)]
    design = [
        [(sold == q) - (bought == q) for q in non_base_quarters]
        for bought, sold, _ in pairs
    ]
    coefficients = np.linalg.lstsq(
        design, [math.log(price_ratio) for *_, price_ratio in pairs]
    )[0]

    index_rows = market.repeat_sales_index(spark, data).collect()
    assert {
        (row.year, row.quarter): row.pair_count for row in index_rows
    } == pair_counts
    assert {
        (row.year, row.quarter): row.price_index for row in index_rows
    } == pytest.approx(
        {(2001, 1): 100} | dict(zip(non_base_quarters, 100 * np.exp(coefficients))),
        rel=1e-9,
    )


def test_trimmed_ratios_match_reference_sigma_clipping(spark, data, sales):
    trimmed = {
        row[:2]: row[2:] for row in market.trimmed_sales_ratio(spark, data).collect()
    }
    groups = sales.query("sales_ratio > 0").groupby(["town", "year"]).sales_ratio
    assert len(trimmed) == len(groups)
    for key, ratios in groups:
        inliers, iterations = ratios, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std() + 1e-15
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected = (
            len(ratios),
            ratios.mean(),
            len(inliers),
            inliers.mean(),
            iterations,
        )
        assert trimmed[key] == pytest.approx(expected)


def test_stratified_sample_has_exact_quotas_and_is_deterministic(spark, data):
    raw_df = datasets.raw_sales(spark, data).drop("source_file")
    sample_df = stratified_trial_sample(spark, data)
    stratum_sizes = Counter(
        row.town and row.town.strip(" ").upper() for row in raw_df.collect()
    )
    assert row_multiset(sample_df, "stratum_town", "stratum_rows") == {
        (town, size): math.ceil(size / 100) for town, size in stratum_sizes.items()
    }
    assert row_multiset(sample_df, *raw_df.columns) <= row_multiset(raw_df)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    assert row_multiset(stratified_trial_sample(other_session, data)) == row_multiset(
        sample_df
    )


def test_stratified_sample_selects_duplicates_independently(spark, tmp_path):
    distinct_rows = [
        make_filing(serial_number=str(serial)) for serial in range(2, 4002)
    ]
    write_extracts(tmp_path, raw_sales=[make_filing()] * 2000 + distinct_rows)
    sample_counts = row_multiset(
        stratified_sample(datasets.raw_sales(spark, str(tmp_path)), 0.1),
        "serial_number",
    )
    assert sample_counts.total() == 600
    assert 150 < sample_counts[("1",)] < 250


def test_stratified_sample_is_stable_across_reloads(spark):
    rows = [make_filing(serial_number=str(i // 2)) for i in range(2000)]
    reloaded = [row | {"load_timestamp": utc_timestamp(9)} for row in reversed(rows)]
    first_df, second_df = (
        stratified_sample(bronze(spark, batch), 0.05) for batch in (rows, reloaded)
    )
    assert row_multiset(first_df, "serial_number") == row_multiset(
        second_df, "serial_number"
    )


def test_price_model_halves_town_median_baseline_error(spark, data, sales):
    result = estimate_prices(read_silver(spark, data))
    test_pdf = result.rows.toPandas().astype({"sale_amount": float})
    train_pdf = sales.query("year < 2023")
    medians = test_pdf.town.map(train_pdf.groupby("town").sale_amount.median())
    baseline_error = (
        (medians.fillna(train_pdf.sale_amount.median()) / test_pdf.sale_amount - 1)
        .abs()
        .median()
    )
    model_error = (test_pdf.predicted_amount / test_pdf.sale_amount - 1).abs().median()

    assert len(test_pdf) == len(sales) - len(train_pdf)
    assert (
        np.isfinite(test_pdf.predicted_amount).all()
        and (test_pdf.predicted_amount > 0).all()
    )
    assert model_error <= baseline_error / 2
    assert (result.model_error, result.baseline_error) == pytest.approx(
        (model_error, baseline_error), abs=0.02
    )


def test_risk_model_meets_auc_threshold(spark, data):
    result = score_sales(read_silver(spark, data))
    scores_pdf = result.rows.toPandas()
    positive_scores = scores_pdf.risk_score[~scores_pdf.is_arms_length].to_numpy()
    negative_scores = scores_pdf.risk_score[scores_pdf.is_arms_length].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert scores_pdf.risk_score.between(0, 1).all()
    assert auc >= 0.8
    assert result.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_type_model_beats_majority_class_baseline(spark, data):
    result = impute_types(read_silver(spark, data))
    holdout_pdf = result.rows.where("is_holdout").toPandas()
    error_rate = (holdout_pdf.predicted_type != holdout_pdf.property_type).mean()
    assert error_rate <= 0.7 * (holdout_pdf.property_type != "RESIDENTIAL").mean()
    assert result.holdout_error_rate == pytest.approx(error_rate)


def test_type_model_handles_many_classes_and_long_tokens(spark):
    def make_sale(serial, label):
        address = f"{serial} Boulevard{'x' * label}"
        return make_filing(
            serial_number=serial, address=address, property_type=f"Type {label}"
        )

    train_rows = [
        make_sale(f"{label}-{n}1", label)
        for label in range(70)
        for n in range(75 - label)
    ]
    result = impute_types(
        silver(
            spark, train_rows + [make_sale(f"{label}-0", label) for label in range(70)]
        )
    )
    assert (result.rows.count(), result.holdout_error_rate) == (70, 0)


def test_segments_converge_with_lower_inertia_than_price_quartiles(spark, data):
    towns_pdf = (
        models.town_market_segments(spark, data)
        .toPandas()
        .astype({"median_price": float})
    )
    features = np.log(towns_pdf[["median_price", "total_sales"]]).join(
        towns_pdf.residential_share
    )
    scaled = (features - features.mean()) / features.std(ddof=0)

    def inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(towns_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(scaled.to_numpy()[:, None] - centroids, axis=2)
    assert set(towns_pdf.segment) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == towns_pdf.segment).all()
    assert inertia(towns_pdf.segment) <= 0.8 * inertia(
        pd.qcut(towns_pdf.median_price, 4, labels=False)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data, rows):
    forecast_pdf = models.monthly_sales_forecast(spark, data).toPandas()
    valid_pdf = rows[rows.is_valid_sale]
    counts = Counter(zip(valid_pdf.town, valid_pdf.year, valid_pdf.sale_month))
    assert len(forecast_pdf) == 12 * len(
        {town for town, year, _ in counts if year == 2022}
    )
    for town, month, actual, last_year, _ in forecast_pdf.to_numpy():
        assert (actual, last_year) == (
            counts[town, 2023, month],
            counts[town, 2022, month],
        )
    squared_errors = (
        forecast_pdf[["forecast_sales", "last_year_sales"]].sub(
            forecast_pdf.actual_sales, axis=0
        )
        ** 2
    )
    assert (
        squared_errors.forecast_sales.sum()
        <= 0.75 * squared_errors.last_year_sales.sum()
    )


def test_models_have_no_target_leakage(spark):
    non_market_land = {
        "non_use_code": "2",
        "property_type": "Open Land",
        "sale_amount": "9000",
    }
    train_rows = [
        make_filing(
            serial_number=f"{n}1",
            address=f"{n} Elm",
            date_recorded=f"3/1/{year}",
            **overrides,
        )
        for n in range(6)
        for year in (2015, 2022)
        for overrides in ({}, non_market_land)
    ]
    test_row = make_filing(
        serial_number="10", date_recorded="3/1/2023", town="Unseen", address=None
    )
    cases = [
        (
            lambda df: estimate_prices(df).rows.select("predicted_amount"),
            {"sale_amount": "250000"},
        ),
        (lambda df: score_sales(df).rows.select("risk_score"), {"non_use_code": "2"}),
        (
            lambda df: impute_types(df).rows.select("predicted_type"),
            {"property_type": "Open Land"},
        ),
        (
            lambda df: forecast_monthly_sales(df).select("forecast_sales"),
            {"town": "Aldmere"},
        ),
    ]

    def collect_predictions(predict, row):
        return sorted(
            value for (value,) in predict(silver(spark, [*train_rows, row])).collect()
        )

    jobs = {
        (predict, perturbed): partial(
            collect_predictions,
            predict,
            test_row | overrides if perturbed else test_row,
        )
        for (predict, overrides), perturbed in product(cases, (False, True))
    }
    predictions = dict(run_concurrently(spark, jobs))
    for predict, _ in cases:
        assert predictions[predict, False]
        assert predictions[predict, False] == pytest.approx(predictions[predict, True])


def test_themes_merge_cooccurring_phrases_and_report_non_use_code(spark):
    lender_rows = [
        make_filing(
            assessor_remarks=f"Vacant, pipes  drained; {suffix}",
            non_use_code=code,
            sale_amount="35000",
        )
        for suffix, code in [
            ("new roof", "02"),
            ("book 12", "2"),
            ("once", "02 - Lender"),
            ("", ""),
        ]
    ]
    roof_rows = [
        make_filing(assessor_remarks=f"NEW ROOF\nnew roof; {word}")
        for word in ("a", "b", "c")
    ]
    book_rows = [make_filing(assessor_remarks=f"book {number}") for number in range(5)]
    themes_df = discover_themes(silver(spark, lender_rows + roof_rows + book_rows))
    themes = {row.theme: row for row in themes_df.collect()}
    assert {name: row.mentions for name, row in themes.items()} == {
        "vacant, pipes drained": 4,
        "new roof": 4,
        "book #": 6,
    }
    assert themes["vacant, pipes drained"][3:] == (75, 2, 75, 3, 35000, 0.5)


def test_rare_theme_is_retained_regardless_of_corpus_size(spark):
    rows = [make_filing(opm_remarks="deed checked")] * 12 + [
        make_filing(assessor_remarks="as is")
    ] * 30_000
    themes_df = discover_themes(silver(spark, rows))
    assert row_multiset(themes_df, "theme", "mentions") == {
        ("deed checked", 12): 1,
        ("as is", 30_000): 1,
    }
