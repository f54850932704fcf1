"""Tests that run queries on small synthetic inputs and check hand-computed results.

The cases focus on ties, gaps, null keys and boundary values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

import pytest
from pyspark import inheritable_thread_target

from tests.awkward_data import write_extracts
from tests.support import make_filing, utc_timestamp
from tests.test_queries import QUERIES

A, HOME = "ALDMERE", "RESIDENTIAL"
# Passes sale validation but overflows the amount column.
HUGE_NUMBER = 10**10


@dataclass(frozen=True)
class Case:
    sales: list[dict]
    expected: list[tuple]
    columns: str = "*"
    reload: list[dict] = field(default_factory=list)


def make_sale(amount=100_000, day="3/1/2001", serial="1", **overrides) -> dict:
    return make_filing(
        sale_amount=str(amount), date_recorded=day, serial_number=serial, **overrides
    )


def make_assessed_sales(
    town: str, year: int, ratio: float, count: int = 10
) -> list[dict]:
    return [
        make_sale(town=town, list_year=str(year), assessed_value=f"{ratio * 1e5:.0f}")
    ] * count


CASES = {
    "top_towns_by_price": Case(
        [
            *[make_sale(10_000, "1/1/2023", town=f"T{n:02}") for n in range(11)],
            make_sale("20000.00", "1/1/2023", town="Zed"),
            make_sale("20000.01", "12/31/2023", town="Zed"),
            make_sale(900_000, "1/1/2023", town="T10", non_use_code="2"),
            make_sale(900_000, "12/31/2022", town="T09"),
        ],
        [
            (1, "ZED", 2023, 2, 20_000.01, 20_000.01),
            *[(n + 2, f"T0{n}", 2023, 1, 10_000, 10_000) for n in range(9)],
        ],
    ),
    "property_type_distribution": Case(
        [
            make_sale(3000, property_type=" land"),
            make_sale(6000, property_type="LAND", non_use_code="2"),
            make_sale(HUGE_NUMBER, property_type="Land"),
            make_sale(2000, property_type=""),
            make_sale(HUGE_NUMBER, property_type=None),
            make_sale(1999, property_type="Shop"),
        ],
        [("LAND", 3, 4500), ("", 1, 2000), (None, 1, None)],
    ),
    "index_base_prices": Case(
        [
            *[
                make_sale(10_000, "1/1/2001"),
                make_sale(30_000, "1/2/2001"),
                make_sale(50_000, "2/1/2001"),
            ],
            *[
                make_sale(day="1/1/2002"),
                make_sale(day="1/1/2002", property_type="Land"),
            ],
            make_sale(property_type=None),
        ],
        [(HOME, 2, 3, 35_000)],
    ),
    "key_violations": Case(
        [
            *[
                make_sale(serial=serial)
                for serial in ("1", "1", "1 ", "", "", "", None, None)
            ],
            *[
                make_sale(serial="2", property_type=None),
                make_sale(serial="3", property_type=None),
            ],
        ],
        [
            ("sales_validated", "1", "duplicate", 2),
            ("sales_validated", "", "duplicate", 3),
            ("property_type_trends", "<null>||2001|1", "null_key", 1),
            ("monthly_price_index", "2001|3|<null>", "null_key", 1),
        ],
    ),
    "invalid_sales_quarantine": Case(
        [
            make_sale("1999.50", serial="", address=""),
            *[make_sale("1999.49")] * 2,
            make_sale(serial=None),
            make_sale("$5000", "2/29/2001", serial=None, town=" "),
        ],
        [
            *[("1", "1999.49", "amount")] * 2,
            (None, "100000", "serial"),
            (None, "$5000", "serial,amount,date,town"),
        ],
        "serial_number sale_amount failed_checks",
    ),
    "layer_reconciliation": Case(
        [
            *[
                make_sale(5, serial=None),
                make_sale(1999, non_use_code="2"),
                make_sale(HUGE_NUMBER, non_use_code="2"),
            ],
            *[
                make_sale(non_use_code="2"),
                make_sale(2000),
                make_sale(3000, town="Brisk"),
                make_sale(day=""),
            ],
        ],
        [(2001, 6, 1, 1, 1, 1, 2, 5000), (None, 1, 0, 1, 0, 0, 0, 0)],
    ),
    "town_quality_scorecard": Case(
        [
            *[
                make_sale(day="10/3/2023"),
                make_sale(5, "10/2/2023", address=""),
                make_sale(day=""),
            ],
            make_sale(day="1/2/2024", town=None, list_year=""),
        ],
        [(A, 2000, 3, 1, 1, 1, 75, 90.5, 1), (None, None, 1, 0, 0, 0, 75, -1, 0)],
    ),
    "cross_field_checks": Case(
        [
            make_sale(day="9/30/2001", serial="1", sales_ratio="0.705"),
            make_sale(day="10/1/2001", serial="2"),
            make_sale(day="", serial="3", sales_ratio="0.72"),
            make_sale(serial="4", list_year="", assessed_value="0", sales_ratio="9"),
        ],
        [
            ("2", A, date(2001, 10, 1), 2000, 2001, 0.7, 0.7, True, False),
            ("3", A, None, 2000, None, 0.72, 0.7, False, True),
        ],
    ),
    "repeat_filing_impact": Case(
        [
            *[make_sale(10_000), make_sale(30_000, load_timestamp=utc_timestamp(2))],
            *[make_sale(5000, serial=" ")] * 2,
            *[
                make_sale(8000, "1/1/2002", "2"),
                make_sale(8000, "1/1/2003", "2", load_timestamp=utc_timestamp(2)),
            ],
        ],
        [
            (A, 2001, 4, 50_000, 3, 40_000, 25),
            (A, 2002, 1, 8000, 0, 0, None),
            (A, 2003, 1, 8000, 1, 8000, 0),
        ],
    ),
    "filing_completeness": Case(
        [
            make_sale(day="12/1/2023", load_timestamp=utc_timestamp(30, hour=23)),
            make_sale(day="12/31/2023", load_timestamp=utc_timestamp(31, hour=0)),
            *[make_sale(day="12/31/2022"), make_sale(5, "11/1/2023")],
        ],
        [(2023, 12, 2, 50, 100, 100), (2022, 12, 1, 0, 0, 0)],
    ),
    "bronze_snapshot_changes": Case(
        [make_sale(), make_sale(), make_sale(), make_sale(serial="2")],
        [
            *[("DELETE", n, "") for n in "112"],
            ("INSERT", "2", None),
            ("INSERT", None, ""),
        ],
        "change_action serial_number location",
        [
            make_sale(load_timestamp=utc_timestamp(9)),
            make_sale(serial="2", location=None),
            make_sale(serial=None),
        ],
    ),
    "release_field_corrections": Case(
        [
            make_sale(),
            make_sale(),
            make_sale(serial=" "),
            make_sale(serial="2"),
            make_sale(serial="gone"),
        ],
        [("1", "town", "Aldmere", "aldmere"), ("1", "location", "", None)],
        reload=[
            *[
                make_sale(town="aldmere", location=None),
                make_sale(5, serial=" "),
                make_sale(serial="new"),
            ],
            *[make_sale(serial="2"), make_sale(5, serial="2")],
        ],
    ),
    "price_index_restatement": Case(
        [
            *[
                make_sale(10_000, "1/1/2001"),
                make_sale(30_000, "2/1/2001"),
                make_sale(40_000, "1/1/2002"),
            ],
            *[
                make_sale(10_000, "2/1/2002"),
                make_sale(day="1/1/2002", property_type="Land"),
            ],
        ],
        [
            (2001, 1, HOME, 1, 1, 50, 25, "base"),
            (2001, 2, HOME, 1, 1, 150, 175, "sales"),
            (2002, 1, HOME, 1, 1, 200, 100, "base"),
            (2002, 2, HOME, 1, 0, 50, None, "removed"),
            (2002, 3, HOME, 0, 1, None, 50, "added"),
            (2002, 1, "LAND", 1, 1, None, None, "unchanged"),
        ],
        reload=[
            *[
                make_sale(10_000, "1/1/2001"),
                make_sale(70_000, "2/1/2001"),
                make_sale(40_000, "1/1/2002"),
            ],
            *[
                make_sale(20_000, "3/1/2002"),
                make_sale(day="1/9/2002", property_type="Land"),
            ],
        ],
    ),
    "price_index_calendar": Case(
        [
            *[make_sale(10_000, "11/1/2001"), make_sale(30_000, "12/1/2001")],
            *[
                make_sale(40_000, "2/1/2002"),
                make_sale(15_000, "11/1/2002"),
                make_sale(property_type=None),
            ],
        ],
        [
            (HOME, 2001, 11, 1, 50, False, None, None),
            (HOME, 2001, 12, 1, 150, False, 200, None),
            (HOME, 2002, 1, 0, 150, True, None, None),
            (HOME, 2002, 2, 1, 200, False, None, None),
            *[(HOME, 2002, month, 0, 200, True, None, None) for month in range(3, 11)],
            (HOME, 2002, 11, 1, 75, False, None, 50),
        ],
    ),
    "town_price_index": Case(
        [
            *[
                make_sale(5000, "3/1/1999"),
                make_sale(10_000, "3/1/2003"),
                make_sale(30_000, "4/1/2003"),
            ],
            *[make_sale(15_000, "3/1/2004"), make_sale(20_000, "3/1/2006")],
            make_sale(7000, "3/1/2000", town="Brisk"),
        ],
        [
            (A, HOME, 1999, 3, 1, 5000, 2003, 25, None),
            (A, HOME, 2003, 3, 1, 10_000, 2003, 50, None),
            (A, HOME, 2003, 4, 1, 30_000, 2003, 150, None),
            (A, HOME, 2004, 3, 1, 15_000, 2003, 75, 50),
            (A, HOME, 2006, 3, 1, 20_000, 2003, 100, None),
            ("BRISK", HOME, 2000, 3, 1, 7000, None, None, None),
        ],
    ),
    "town_growth_ranking": Case(
        [
            make_sale(amount, f"1/1/{year}", town=town)
            for town, prices in {
                "A": {2001: 10_000, 2002: 11_000, 2003: 12_100, 2005: 9075},
                "B": {2001: 20_000, 2002: 22_000, 2003: 22_000},
                "C": {2001: 20_000, 2002: 20_001},
            }.items()
            for year, amount in prices.items()
        ],
        [
            ("A", 2001, 10_000, None, None, 0, 0),
            ("A", 2002, 11_000, 10, 1, 1, 0),
            ("A", 2003, 12_100, 10, 1, 2, 0),
            ("A", 2005, 9075, None, None, 0, 25),
            ("B", 2001, 20_000, None, None, 0, 0),
            ("B", 2002, 22_000, 10, 1, 1, 0),
            ("B", 2003, 22_000, 0, 2, 0, 0),
            ("C", 2001, 20_000, None, None, 0, 0),
            ("C", 2002, 20_001, 0.01, 3, 1, 0),
        ],
    ),
    "market_cube": Case(
        [
            make_sale(10_000),
            make_sale("20000.01", property_type=None, non_use_code="2"),
            make_sale(HUGE_NUMBER),
        ],
        [
            row
            for level, town, year in [
                (0, A, 2001),
                (1, A, None),
                (4, None, 2001),
                (5, None, None),
            ]
            for row in [
                (level, town, HOME, year, 1, 10_000, 10_000, 10_000),
                (level, town, None, year, 1, 20_000.01, 20_000.01, 20_000.01),
                (level + 2, town, None, year, 2, 30_000.01, 15_000.01, 15_000.01),
            ]
        ],
    ),
    "rolling_town_median": Case(
        [
            *[
                make_sale(10_000, "1/1/2001"),
                make_sale(20_000, "1/31/2001"),
                make_sale(90_000, "12/31/2001"),
            ],
            *[make_sale("30000.01", "1/1/2002"), make_sale(5000, "1/1/2004")],
        ],
        [
            (A, 2001, 1, 2, 2, 30_000, 15_000),
            (A, 2001, 12, 1, 3, 120_000, 20_000),
            (A, 2002, 1, 1, 2, 120_000.01, 60_000.01),
            (A, 2004, 1, 1, 1, 5000, 5000),
        ],
    ),
    "seasonal_pattern": Case(
        [
            *[
                make_sale(10_000, "1/1/2001"),
                make_sale(20_000, "7/1/2001"),
                make_sale(40_000, "7/1/2001"),
            ],
            *[make_sale(50_000, "1/1/2003"), make_sale(property_type=None)],
        ],
        [(HOME, 1, 2, 2, 6, 0.75), (HOME, 7, 2, 1, 6, 1.5)],
    ),
    "price_outliers": Case(
        [
            *[
                make_sale(amount)
                for amount in (35_000, 50_000, 55_000, 60_000, "75000.01")
            ],
            *[
                make_sale(n, property_type=None)
                for n in ("34999.99", 50_000, 55_000, 60_000, 75_000)
            ],
            *[
                make_sale(amount, town="Brisk")
                for amount in (5000, 5000, 5000, 9_000_000)
            ],
        ],
        [
            ("1", A, HOME, 2001, 75_000.01, 5, 50_000, 60_000, "high"),
            ("1", A, None, 2001, 34_999.99, 5, 50_000, 60_000, "low"),
        ],
    ),
    "non_use_code_discounts": Case(
        [
            *[make_sale(non_use_code=" "), make_sale(non_use_code="x2")],
            *[
                make_sale(50_000, non_use_code="02 - Lender"),
                make_sale(70_000, non_use_code="2"),
            ],
            make_sale(9000, town="Brisk", non_use_code=" 02"),
        ],
        [(2, 2001, 3, 60, 2, 0.6), (None, 2001, 1, 20, 1, 1)],
    ),
    "assessment_ratio_study": Case(
        [
            *[
                make_sale(10_000, assessed_value="5000"),
                make_sale(20_000, assessed_value="14000"),
            ],
            *[
                make_sale(70_000, assessed_value="63000"),
                make_sale(assessed_value="0"),
                make_sale(list_year=""),
            ],
            make_sale(town="Brisk", sales_ratio="9"),
        ],
        [
            (A, 2000, 3, 0.7, 0.7, 0.82, 19.047619, 0.853659),
            ("BRISK", 2000, 1, 0.7, 0.7, 0.7, 0, 1),
        ],
    ),
    "assessment_by_price_band": Case(
        [
            *[make_sale(n * 10_000, assessed_value=str(n * 10_000)) for n in (1, 2, 3)],
            *[
                make_sale(n * 10_000, assessed_value=str(n * 5000))
                for n in (4, 5, 6, 7)
            ],
            *[make_sale(n * 10_000, assessed_value=str(n * 2500)) for n in (8, 9)],
            *[make_sale(town="Brisk")] * 7,
        ],
        [(2000, 1, 3, 2), (2000, 2, 2, 1), (2000, 3, 2, 1), (2000, 4, 2, 0.5)],
    ),
    "package_sales": Case(
        [
            make_sale(50_000, address="1 Elm", assessed_value="7000"),
            make_sale(50_000, address="1  elm", assessed_value="9000"),
            make_sale(50_000, address="2 Elm", assessed_value=""),
            *[
                make_sale(50_000, address=""),
                make_sale(50_000, "3/2/2001"),
                make_sale(60_000),
                make_sale(60_000),
            ],
        ],
        [(A, date(2001, 3, 1), 50_000, 2, 3, "1 ELM", 9000, 100_000)],
    ),
    "misplaced_locations": Case(
        [
            *[make_sale(location=f"POINT (10 {lat})") for lat in (0, 0, 0, 0.22, 0.23)],
            *[
                make_sale(location=text)
                for text in ("POINT (0 0)", "POINT (180.1 0)", " ", None)
            ],
            make_sale(town="", location="POINT (180 90)"),
        ],
        [
            ("1", A, "POINT (10 0.23)", "far", 25.574833),
            ("1", A, "POINT (0 0)", "malformed", None),
            ("1", A, "POINT (180.1 0)", "malformed", None),
        ],
    ),
    # Prices rise 25% per year. Town A is revalued in 2001 and town B in 2002.
    "revaluation_years": Case(
        [
            *make_assessed_sales("A", 2000, 0.5)
            + make_assessed_sales("A", 2001, 0.6)
            + make_assessed_sales("A", 2002, 0.48),
            *make_assessed_sales("B", 2000, 1.0)
            + make_assessed_sales("B", 2001, 0.8)
            + make_assessed_sales("B", 2002, 0.32),
            *make_assessed_sales("C", 2000, 0.5)
            + make_assessed_sales("C", 2001, 0.4)
            + make_assessed_sales("C", 2002, 0.32),
            *make_assessed_sales("D", 2000, 0.5)
            + make_assessed_sales("D", 2002, 0.9)
            + make_assessed_sales("D", 2003, 0.1, 9),
        ],
        [
            *[(town, 2000, None, None, None, None) for town in "ABCD"],
            ("A", 2001, 1.2, 0.8, 1.5, True),
            ("A", 2002, 0.8, 0.8, 1, False),
            ("B", 2001, 0.8, 0.8, 1, False),
            ("B", 2002, 0.4, 0.8, 0.5, True),
            ("C", 2001, 0.8, 0.8, 1, False),
            ("C", 2002, 0.8, 0.8, 1, False),
            ("D", 2002, None, 0.8, None, None),
            ("D", 2003, None, None, None, None),
        ],
        "town list_year ratio_change market_change assessment_jump is_revaluation",
    ),
    # Aldmere has resales after 365 and 731 days, and holdings censored at 0, 365 and 366 days.
    "resale_survival": Case(
        [
            *[
                make_sale(day="1/1/2001"),
                make_sale(5000, "1/1/2001"),
                make_sale(day="1/1/2002"),
            ],
            *[
                make_sale(day="1/1/2001", address="2 Elm"),
                make_sale(day="1/2/2003", address="2  ELM"),
            ],
            *[
                make_sale(day="1/2/2002", address="3 Elm"),
                make_sale(day="1/1/2009", address=""),
            ],
            make_sale(day="1/1/2001", town="Brisk"),
        ],
        [
            (A, 1, 5, 1, 2, 0.25),
            (A, 2, 5, 1, 1, 0.25),
            *[(A, years, 5, 2, 0, 1) for years in (5, 10, 20)],
            *[("BRISK", years, 1, 0, 1, 0) for years in (1, 2)],
            *[("BRISK", years, 1, 0, 0, 0) for years in (5, 10, 20)],
        ],
    ),
    "annual_release_drift": Case(
        [
            *[
                make_sale(100_000, sales_ratio="-1"),
                make_sale(100_002, town="Brisk", non_use_code="2"),
            ],
            *[
                make_sale(n, list_year="2001", sales_ratio="70")
                for n in (100_001, 100_002, 100_003)
            ],
            make_sale(100_004, list_year="2001", sales_ratio="", non_use_code=" "),
            *[make_sale(list_year="2003"), make_sale(list_year="")],
        ],
        [
            (2001, "town", 4, 2, 0, 0, 0.5),
            (2001, "property_type", 4, 2, 0, 0, 0),
            (2001, "residential_type", 4, 2, 1, 1, None),
            (2001, "non_use_code", 4, 2, 1, 0.5, None),
            (2001, "assessed_value", 4, 2, 0, 0, 0),
            (2001, "sale_amount", 4, 2, 0, 0, 0.5),
            (2001, "sales_ratio", 4, 2, 0.25, 0, 1),
        ],
    ),
    "quarantine_repair": Case(
        [
            make_sale(" $5,000", "2001-02-28", "1"),
            make_sale("$$5000", "2/28/2001 25:00", "2"),
            make_sale("$1999", " 2/29/04", "3"),
            make_sale(day="2/29/01", serial=None),
            *[
                make_sale(address="9 Oak"),
                make_sale(serial="4", town=" ", address=" 9  oak"),
            ],
            *[make_sale(address="7 Ash"), make_sale(address="7 Ash", town="Brisk")],
            *[
                make_sale(serial="5", town=None, address="7 Ash"),
                make_sale(serial="6", town=""),
            ],
        ],
        [
            ("1", A, date(2001, 2, 28), 5000, "", True),
            ("2", A, date(2001, 2, 28), None, "amount", False),
            ("3", A, date(2004, 2, 29), 1999, "amount", False),
            (None, A, None, 100_000, "serial,date", False),
            ("4", A, date(2001, 3, 1), 100_000, "", True),
            ("5", None, date(2001, 3, 1), 100_000, "town", False),
            ("6", "", date(2001, 3, 1), 100_000, "town", False),
        ],
        "serial_number town date_recorded sale_amount remaining_checks is_recovered",
    ),
}


def normalize_rows(rows) -> list[tuple]:
    """Sort rows deterministically, converting numbers to floats rounded to six decimal places."""

    def normalize_value(value):
        return (
            round(float(value), 6) + 0
            if type(value) in (int, float, Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and return their futures, keyed by case name."""

    @inheritable_thread_target(spark)
    def run_case(name: str, extracts_dir):
        case = CASES[name]
        write_extracts(extracts_dir, raw_sales=case.sales, raw_sales_reload=case.reload)
        return (
            QUERIES[name](spark, str(extracts_dir))
            .select(*case.columns.split())
            .collect()
        )

    items = [
        item for item in request.session.items if item.originalname == "test_by_hand"
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.mark.parametrize("name", CASES)
def test_by_hand(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(
        CASES[name].expected
    )
