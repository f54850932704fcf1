"""Compare operators with brute-force results, lowering thresholds to cover every code path."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, row_number, split

from deedlake import scratch
from deedlake.operators import clipping, key_sets, period_effects, quantiles, sequences
from deedlake.operators.components import connected_components
from deedlake.operators.quantiles import Quantile
from deedlake.operators.rows import repeat_rows
from deedlake.operators.similar_names import fuzzy_join_names
from tests.support import row_multiset, make_df


def make_key_value_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return scratch.materialize(make_df(spark, rows, "key string, value double"))


@pytest.mark.parametrize(
    ("max_values", "max_broadcast"), [(10**6, 0), (999, 10**6), (3, 10**6), (3, 0)]
)
def test_quantiles_are_exact(spark, monkeypatch, max_values, max_broadcast):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_GROUP", max_values)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(12, 1) for _ in range(3000)],
        "one bin": [1e6 + rng.random() * 1e-6 for _ in range(500)] + [1.001e6],
        "two clumps": [
            sign * (50 + rng.random() / 1e3) for sign in (-1, 1) for _ in range(100)
        ],
        "ties": [5.0] * 300 + [5.000001] * 300,
        "single": [0.0],
        "only nulls": [None, None],
        None: [None, -1e300, 3.0, 4.0, 1e300, 7.0],
    }
    fractions = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}
    summary_df = quantiles.summarize(
        make_key_value_df(spark, groups),
        ["key"],
        {name: Quantile("value", fraction) for name, fraction in fractions.items()},
        {"top": (F.max, "value")},
    )
    rows = {row.key: row for row in summary_df.collect()}
    assert set(rows) == set(groups)
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        assert (rows[key].row_count, rows[key].top) == (
            len(values),
            max(non_null, default=None),
        )
        for name, q in fractions.items():
            expected = (
                pytest.approx(np.quantile(non_null, q), rel=1e-15) if non_null else None
            )
            assert rows[key][name] == expected


@pytest.mark.parametrize("max_values", [10**6, 3])
def test_medians_of_overlapping_groups_are_exact(spark, monkeypatch, max_values):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_GROUP", max_values)
    rng = random.Random(8)
    groups = {
        "ab": [rng.gauss(100, 3) for _ in range(400)] + [None] * 500,
        "bc": [rng.gauss(-100, 30) for _ in range(400)],
        "cd": [7.0],
        "e": [None],
    }
    summary_df = quantiles.summarize_overlapping_groups(
        make_key_value_df(spark, groups),
        ["key"],
        lambda df: df.withColumn("letter", explode(split("key", ""))),
        ["letter"],
        "value",
    )
    expected = {}
    for letter in "abcde":
        values = [value for key in groups if letter in key for value in groups[key]]
        non_null = [value for value in values if value is not None]
        expected[
            letter, len(values), statistics.median(non_null) if non_null else None
        ] = 1
    assert row_multiset(summary_df) == expected


def test_lag_and_lead_with_hot_key_splitting_match_standard_window(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_ROWS_PER_WINDOW", 20)
    groups = {"hot": range(300), None: range(50), "cold": range(5), "single": [1]}
    df = make_key_value_df(spark, groups)

    def sample_every_50th_row(subset_df):
        numbered_df = sequences.with_lag_and_lead(
            subset_df, ["key"], ["value"], col("value")
        )
        return sequences.with_lag_and_lead(
            numbered_df.filter("position % 50 = 1"), ["key"], ["value"], col("value")
        )

    window = Window.partitionBy("key").orderBy("value")
    expected_df = df.withColumn("number", row_number().over(window)).filter(
        "number % 50 = 1"
    )
    window_cols = [f.over(window) for f in (row_number(), lag("value"), lead("value"))]
    actual_df = sequences.apply_with_hot_key_splitting(
        df, ["key"], ["value"], sample_every_50th_row
    )
    assert row_multiset(actual_df) == row_multiset(
        expected_df.select("key", "value", *window_cols)
    )


def test_connected_components_handles_long_chain_hub_and_separate_scopes(spark):
    chain = [f"c{number}" for number in random.Random(2).sample(range(200), 200)]
    spokes = [f"s{number}" for number in range(100)]
    edges = [
        *[("x", a, b) for a, b in zip(chain, chain[1:])],
        *[("x", "hub", spoke) for spoke in spokes] * 2,
        ("x", "alone", "alone"),
        ("y", "hub", "c1"),
    ]
    edges_df = make_df(spark, edges, "scope string, node string, other string")
    components_df = connected_components(edges_df, ["scope"])
    members = defaultdict(list)
    for scope, node, component in components_df.collect():
        members[scope, component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        [sorted(chain), sorted(["hub", *spokes]), ["c1", "hub"]]
    )


@pytest.mark.parametrize("max_values", [100_000, 60, 0])
def test_sigma_clipping(spark, monkeypatch, max_values):
    monkeypatch.setattr(clipping, "MAX_VALUES_IN_ARRAY", max_values)
    rng = random.Random(3)
    groups = {
        "many passes": [rng.gauss(1, 0.01) for _ in range(58)]
        + [10.0**n for n in range(1, 6)],
        "ends equal": [0.1] * 30 + [99.0],
        "equal": [0.1] * 7,
        "single": [0.7],
        None: [rng.gauss(0, 1) for _ in range(400)] + [-40.0, 35.0],
    }
    clipped_df = clipping.sigma_clip(
        make_key_value_df(spark, groups), ["key"], "value", 3
    )
    rows = {row.key: row for row in clipped_df.collect()}
    for key, values in groups.items():
        inliers, passes = values, 0
        while len(inliers) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        assert rows[key][1:] == pytest.approx(
            (
                len(values),
                statistics.mean(values),
                len(inliers),
                statistics.mean(inliers),
                passes,
            )
        )


@pytest.mark.parametrize("max_periods", [2000, 0])
def test_period_effects_match_dense_least_squares(spark, monkeypatch, max_periods):
    monkeypatch.setattr(period_effects, "MAX_PERIODS_IN_MATRIX", max_periods)
    rng = random.Random(4)
    periods = [3, 10, 11, 12, 20, 21]
    groups = [None, *"abcdefg"]
    connected = [
        (rng.choice(groups), rng.choice(periods), rng.gauss(12, 1)) for _ in range(120)
    ]
    disconnected = [("island", 30, 1.0), ("island", 31, 2.0), ("alone", 15, 3.0)]
    totals_df = (
        make_df(
            spark, connected + disconnected, "segment string, period int, value double"
        )
        .groupBy("segment", "period")
        .agg(F.count("*").alias("weight"), F.sum("value").alias("total"))
    )

    non_base_periods = [period for period in periods if period != 10]
    design_matrix = [
        [period == other for other in non_base_periods]
        + [group == other for other in groups]
        for group, period, _ in connected
    ]
    coeffs = np.linalg.lstsq(
        np.array(design_matrix, float), [value for *_, value in connected]
    )[0]
    expected = dict(zip(non_base_periods, coeffs)) | {
        10: 0,
        15: None,
        30: None,
        31: None,
    }

    fit_df = period_effects.fit_period_effects(
        totals_df, ["segment"], first_base_period=5
    )
    assert dict(fit_df.select("period", "effect").collect()) == pytest.approx(
        expected, abs=1e-10
    )
    no_base_df = period_effects.fit_period_effects(
        totals_df, ["segment"], first_base_period=99
    )
    assert row_multiset(no_base_df, "effect") == {(None,): len(expected)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_fuzzy_join_names_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(5)
    letters = "abô𝔘\t"
    names = set()
    for length in (1, 2, 3, 9, 46, 47, 48, 49, 50, 51, 120):
        base_chars = rng.choices(letters, k=length)
        for _ in range(7):
            chars = list(base_chars)
            for _ in range(rng.randrange(3)):
                pos = rng.choice([0, len(chars), rng.randrange(len(chars) + 1)])
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    letters, k=rng.randrange(2)
                )
            names.add("".join(chars))
    names_df = make_df(spark, [(name,) for name in names], "name string")

    matches_df = fuzzy_join_names(names_df, "name", names_df.toDF("target"), "target")
    candidate_pairs = [
        (a, b) for a in names for b in names if abs(len(a) - len(b)) <= 2
    ]
    distances = [(a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    assert row_multiset(matches_df) == Counter(
        pair for pair in distances if pair[2] <= 2
    )


def test_fit_period_effects_raises_on_non_finite_values(spark):
    rows = [("a", 1, 1, 1.0), ("a", 2, 1, float("nan"))]
    totals_df = make_df(
        spark, rows, "segment string, period int, weight bigint, total double"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        period_effects.fit_period_effects(totals_df, ["segment"], first_base_period=1)


@pytest.mark.parametrize(
    "words", [None, 1, 1000], ids=["broadcast", "full filter", "filter"]
)
def test_key_set_semi_and_anti_joins_are_exact(spark, monkeypatch, words):
    if words:
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(key_sets, "MAX_FILTER_WORDS", words)
    keys_df = spark.range(900).selectExpr("id AS key", "id % 3 = 0 AS is_in")
    keys = key_sets.KeySet(
        scratch.materialize_with_metrics(keys_df), "key", only="is_in"
    )
    values = [None, 0, *range(1000)]
    df = make_df(spark, [("x", value) for value in values], "other string, key bigint")
    matched = Counter(("x", value) for value in values if value in range(0, 900, 3))
    assert (row_multiset(keys.matches(df)), row_multiset(keys.others(df))) == (
        matched,
        row_multiset(df) - matched,
    )
    assert row_multiset(keys.distinct_matches(df)) == dict.fromkeys(matched, 1)


def test_repeat_rows(spark):
    copies = {"none": 0, "negative": -2, "one": 1, "a chunk": 10_000, None: 25_001}
    repeated_df = repeat_rows(
        make_df(spark, copies.items(), "key string, copies bigint"), "copies"
    )
    assert dict(repeated_df.groupBy("key").count().collect()) == {
        key: count for key, count in copies.items() if count > 0
    }
