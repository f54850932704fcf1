"""Tests for silver type casting, validation and quality scores. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedlake.functions import parsing
from deedlake.functions.text import filing_key
from deedlake.layers.silver import LENIENT_RULES, Rules, to_silver
from tests.support import row_multiset, bronze, make_filing, make_df, silver

PARSER_CASES = {
    parsing.parse_money: {
        "100,000.00": Decimal("100000.00"),
        " +.5 ": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1.25E+03": Decimal("1250.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "0e99": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(["9999999999.995", "1e2147483647"]),
        **dict.fromkeys(
            ["$5", "5\t", "5\n", "\N{ARABIC-INDIC DIGIT FIVE}", "nan", ".", ""]
        ),
    },
    parsing.parse_int: {
        "2020.0": 2020,
        " 2019.5": 2020,
        "-0.5": -1,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483647.5", "2,020", "unknown"]),
    },
    parsing.parse_ratio: {
        "0.5354": 0.5354,
        "-1": -1.0,
        "1e-400": 0.0,
        **dict.fromkeys(
            ["1e400", "inf", "Infinity", "NaN", "0,5", "0.5d", "0x1p3", "50%"]
        ),
    },
    parsing.parse_date: {
        "04/14/2021": date(2021, 4, 14),
        " 2/5/2001 ": date(2001, 2, 5),
        "2/29/2000": date(2000, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(["2/29/1900", "0/1/2001", "1/1/0000"]),
        **dict.fromkeys(["1/1/01", "2001-03-01", "1/1/2001 0:00"]),
    },
    parsing.parse_code: {
        "02 - Lender resale": 2,
        " 2": 2,
        "999999999x": 999999999,
        **dict.fromkeys(["1234567890", "x2", "\t2", ""]),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsing(spark, parse):
    expected = PARSER_CASES[parse] | {None: None}
    input_df = make_df(
        spark, [(text,) for text in expected], "text string"
    ).repartition(2)
    assert dict(input_df.select("text", parse(col("text"))).collect()) == expected


def test_validation_flags_and_quality_scores(spark):
    cases = [
        ({}, True, True, 100),
        ({"sale_amount": "2000", "address": " ", "non_use_code": " "}, True, True, 75),
        ({"sale_amount": "1999.50"}, True, True, 100),
        ({"sale_amount": "1999.49"}, False, True, 75),
        ({"sale_amount": "1999.495"}, False, True, 75),
        ({"sale_amount": "10000000000"}, True, True, 100),
        ({"sale_amount": "9" * 38}, True, True, 100),
        ({"sale_amount": "9" * 38 + ".5"}, False, True, 75),
        ({"non_use_code": "07"}, True, False, 100),
        ({"non_use_code": None, "town": "\t"}, True, True, 100),
        ({"date_recorded": "02/30/2001", "address": None}, False, True, 50),
        (
            {"town": "", "address": "", "sale_amount": "", "date_recorded": ""},
            False,
            True,
            0,
        ),
    ]
    rows = [
        make_filing(serial_number=str(number), **case[0])
        for number, case in enumerate(cases)
    ]
    quality_cols = ["is_valid_sale", "is_arms_length", "data_quality_score"]
    assert set(row_multiset(silver(spark, rows), "serial_number", *quality_cols)) == {
        (str(number), *case[1:]) for number, case in enumerate(cases)
    }


def test_only_null_serial_numbers_are_dropped(spark):
    rows = [make_filing(serial_number=serial) for serial in (None, "", "1", "1")]
    assert row_multiset(silver(spark, rows), "serial_number") == {("",): 1, ("1",): 2}


def test_lenient_rules_accept_blank_town_but_not_null(spark):
    df = to_silver(
        bronze(spark, [make_filing(town=" "), make_filing(town=None)]), LENIENT_RULES
    )
    assert set(row_multiset(df, "town", "is_valid_sale", "data_quality_score")) == {
        ("", True, 75),
        (None, False, 75),
    }


def test_minimum_amount_is_configurable(spark):
    bronze_df = bronze(
        spark, [make_filing(sale_amount=amount) for amount in ("99.49", "99.5")]
    )
    valid_df = to_silver(bronze_df, Rules(min_amount=100)).filter("is_valid_sale")
    assert row_multiset(valid_df, "sale_amount") == {(Decimal("99.50"),): 1}


def test_filing_key_avoids_collisions_and_ignores_audit_columns(spark):
    pairs = [("", None), (None, ""), ("", "")]
    pairs += [("a:1:b", ""), ("a", "1:b:0:"), ("a", "b"), ("ab", "")]
    rows = [
        make_filing(town=town, address=address, source_file=source)
        for town, address in pairs
        for source in "AB"
    ]
    keys_df = bronze(spark, rows).select(F.hex(filing_key()))
    assert sorted(row_multiset(keys_df).values()) == [2] * len(pairs)
