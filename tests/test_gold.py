"""Tests for the gold tables and standard reports against hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from deedlake.layers import gold, reports
from tests.support import row_multiset, make_filing, silver


@pytest.fixture(scope="module")
def mixed(spark):
    cases = [
        ("01/15/2001", " Aldmere ", "1 Elm", "100,000.00", "0.5", ""),
        ("2/5/2001", "aldmere", "2 Elm", "200000.01", "0.5", None),
        ("03/01/2001", "Aldmere", "3 Elm", "900000", "0", "07"),
        ("03/01/2001", "Brisk", "", "2000", "", " "),
        ("03/01/2001", "Brisk", "5 Oak", "1999.50", "-1", ""),
        ("03/01/2001", "Brisk", "6 Oak", "1999.49", "", ""),
        ("2001-03-01", "Brisk", "7 Oak", "5000", "", ""),
        ("03/01/2001", "", "8 Oak", "5000", "", ""),
        ("03/01/2001", "Brisk", "9 Oak", "$5000", "", ""),
        ("03/01/2002", "Brisk", "10 Oak", "10000000000", "", ""),
        ("02/30/2001", "Brisk", "", "5000", "nan", ""),
        ("", "", "", "", "", ""),
    ]
    columns = (
        "date_recorded",
        "town",
        "address",
        "sale_amount",
        "sales_ratio",
        "non_use_code",
    )
    return silver(
        spark,
        [
            make_filing(assessed_value="1,000", **dict(zip(columns, row)))
            for row in cases
        ],
    )


def sales(spark, *rows: tuple[str, int, int, int]):
    return silver(
        spark,
        [
            make_filing(
                property_type=property_type,
                date_recorded=f"{month}/1/{year}",
                sale_amount=str(amount),
            )
            for property_type, year, month, amount in rows
        ],
    )


def test_town_statistics_round_half_cents_up(mixed):
    def parse_decimals(text):
        return map(Decimal, text.split())

    assert set(row_multiset(gold.town_yearly_stats(mixed))) == {
        (
            "ALDMERE",
            2001,
            2,
            *parse_decimals("300000.01 150000.01 150000.01 100000 200000.01 1000"),
            0.5,
        ),
        (
            "BRISK",
            2001,
            2,
            *parse_decimals("3999.50 1999.75 1999.75 1999.50 2000 1000"),
            -1.0,
        ),
    }


def test_mean_just_below_half_cent_is_not_double_rounded(spark):
    sales_df = silver(
        spark, [make_filing(sale_amount="5000.00"), make_filing(sale_amount="5000.01")]
    )
    replicated_df = sales_df.selectExpr(
        "*", "explode(sequence(1, if(sale_amount > 5000, 20000, 20001)))"
    )
    assert gold.town_yearly_stats(replicated_df).first().avg_sale_price == Decimal(
        "5000.00"
    )


def test_market_summary(mixed):
    assert set(row_multiset(gold.typed_metrics(gold.market_summary(mixed)))) == {
        ("total_sales", 6, None, None),
        ("total_volume_billions", 0, None, None),
        ("avg_sale_price", 240800, None, None),
        ("median_sale_price", 100000, None, None),
        ("total_towns", 3, None, None),
        ("date_range", None, date(2001, 1, 15), date(2002, 3, 1)),
    }


def test_reports_are_sorted_by_rank(mixed):
    assert reports.quality_summary(mixed).collect() == [
        (12, 6, 11, Decimal("77.08"), date(2001, 1, 15), date(2002, 3, 1))
    ]
    assert reports.quality_distribution(mixed).collect() == [
        (1, "Excellent (100)", 5, Decimal("41.67")),
        (2, "Good (75-99)", 5, Decimal("41.67")),
        (3, "Fair (50-74)", 1, Decimal("8.33")),
        (4, "Poor (<50)", 1, Decimal("8.33")),
    ]
    assert reports.invalid_reasons(mixed).collect() == [
        (1, "Missing date", 3),
        (2, "Missing town", 1),
        (3, "Other", 1),
        (4, "Sale amount too low", 1),
    ]
    assert reports.top_towns_by_sales(mixed).collect() == [
        (1, "ALDMERE", 3, 400000, Decimal("1.20")),
        (2, "BRISK", 3, 2000, 0),
    ]


@pytest.mark.parametrize(
    ("lag", "after_gap"), [("rows", (50, None)), ("calendar", (None, 50))]
)
def test_index_base_is_mean_of_monthly_means(spark, lag, after_gap):
    sales_df = sales(
        spark,
        *[("A", 2001, 1, 100_000)] * 3,
        ("A", 2001, 2, 200_000),
        ("A", 2002, 2, 300_000),
        ("B", 2002, 1, 100_000),
        ("B", 2002, 2, 100_000),
    )
    index_df = gold.monthly_price_index(sales_df, lag=lag).orderBy(
        "property_type", "year", "month"
    )
    assert [row[-3:] for row in index_df.collect()] == [
        pytest.approx((200 / 3, None, None)),
        pytest.approx((400 / 3, 100, None)),
        pytest.approx((200, *after_gap)),
        (None, None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("lag", "growth"),
    [("rows", [None, 50]), ("calendar", [40, 400 / 11]), (None, [None, None])],
)
def test_yoy_growth_with_missing_quarter(spark, lag, growth):
    prices = {
        (2001, 1): 100,
        (2001, 4): 110,
        (2001, 10): 130,
        (2002, 1): 140,
        (2002, 4): 150,
    }
    sales_df = sales(
        spark, *[("C", *period, price * 1000) for period, price in prices.items()]
    )
    trends = (
        gold.property_type_trends(sales_df, lag).orderBy("year", "quarter").collect()
    )
    assert [row.price_growth_yoy for row in trends] == pytest.approx(
        [None] * 3 + growth
    )
