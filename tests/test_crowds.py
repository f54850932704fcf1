"""Tests for queries on skewed data, with size thresholds lowered to force large groups to split."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from deedlake import plain_sql
from deedlake.incremental.queries import sale_version_history
from deedlake.operators import sequences, tiles
from deedlake.properties import comparables, queries, resales
from tests.awkward_data import write_awkward_extracts, write_extracts
from tests.support import (
    assert_same_rows,
    row_multiset,
    run_duckdb,
    make_filing,
    silver,
)


def assert_matches_sql(spark, query, directory):
    expected = run_duckdb(directory, plain_sql.load_statements()[query.__name__])
    assert expected.num_rows
    assert_same_rows(query(spark, str(directory)).toArrow(), expected)


def day(day_offset: int) -> str:
    return (date(2010, 1, 1) + timedelta(day_offset)).strftime("%m/%d/%Y")


@pytest.mark.parametrize("visits_per_sale", [1000.0, 0.0], ids=["at once", "widening"])
def test_comparables_are_exact_across_tiles(
    spark, tmp_path, monkeypatch, visits_per_sale
):
    monkeypatch.setattr(tiles, "POINTS_PER_TILE", 8)
    monkeypatch.setattr(comparables, "VISITS_PER_SALE", visits_per_sale)
    rng = random.Random(6)

    def sample_near(lon, lat, stddev):
        return (rng.gauss(lon, stddev) + 180) % 360 - 180, min(
            rng.gauss(lat, stddev), 89.99999
        )

    def sample_near_pole():
        return rng.uniform(-180, 180), rng.uniform(89.9, 90)

    sale_specs = [
        *[
            ("Aldmere", sample_near(-41.5, 33.5, 0.05), rng.randrange(900))
            for _ in range(500)
        ],
        *[("Aldmere", sample_near(-41.4, 33.5, 1e-4), 400) for _ in range(80)],
        *[("Aldmere", (-41.5, 33.5), rng.randrange(390, 400)) for _ in range(250)],
        *[
            ("Aldmere", sample_near(33.5, -41.5, 0.05), rng.randrange(900))
            for _ in range(4)
        ],
        *[
            ("Dateline", sample_near(180, 10, 0.05), rng.randrange(300))
            for _ in range(150)
        ],
        *[("Pole", sample_near_pole(), rng.randrange(300)) for _ in range(150)],
        *[("Sparse", (1, 1), day_offset) for day_offset in (0, 365, 366, 732)],
    ]
    rows = [
        make_filing(
            serial_number=str(serial),
            town=town,
            location=f"POINT ({lon:.8f} {lat:.8f})",
            date_recorded=day(day_offset),
            sale_amount=f"{rng.randrange(10, 30)}0000.01",
        )
        for serial, (town, (lon, lat), day_offset) in enumerate(sale_specs)
    ]
    write_extracts(tmp_path, raw_sales=rows + rows[:50])
    assert_matches_sql(spark, queries.nearest_comparable_sales, tmp_path)


def make_sales_burst(num_burst: int, num_earlier: int) -> list[dict]:
    """Build earlier sales in one area, a single-day burst in another, and one sale the next day."""
    rng = random.Random(8)
    sale_specs = (
        [(33.4, n % 50) for n in range(num_earlier)]
        + [(33.5, 60)] * num_burst
        + [(33.5, 61)]
    )
    return [
        make_filing(
            serial_number=str(serial),
            date_recorded=day(day_offset),
            sale_amount=str(rng.randrange(10_000, 900_000)),
            location=f"POINT ({rng.gauss(centre, 0.01):.8f} {rng.gauss(centre, 0.01):.8f})",
        )
        for serial, (centre, day_offset) in enumerate(sale_specs)
    ]


@pytest.mark.parametrize(
    ("burst", "earlier", "per_tile"),
    [(20_000, 5, 1000), (160_000, 5, 1000), (600, 600, 8), (4800, 4800, 8)],
)
def test_tile_visits_stay_bounded_for_single_day_burst(
    spark, monkeypatch, burst, earlier, per_tile
):
    monkeypatch.setattr(tiles, "POINTS_PER_TILE", per_tile)
    original_search = comparables._Index.search
    visit_counts = []

    def search_spy(index, visits_df):
        visit_counts.append(visits_df.count())
        return original_search(index, visits_df)

    monkeypatch.setattr(comparables._Index, "search", search_spy)
    result_df = comparables.nearest_comparables(
        silver(spark, make_sales_burst(burst, earlier))
    )
    assert result_df.filter("comparable_count = 5").count() > burst
    assert sum(visit_counts) / (burst + earlier) < (1.01 if earlier == 5 else 15)


@pytest.mark.parametrize("earlier", [5, 400])
def test_comparables_are_exact_for_single_day_burst(
    spark, tmp_path, monkeypatch, earlier
):
    monkeypatch.setattr(tiles, "POINTS_PER_TILE", 8)
    monkeypatch.setattr(comparables, "VISITS_PER_SHARE", 50)
    write_extracts(tmp_path, raw_sales=make_sales_burst(500, earlier))
    assert_matches_sql(spark, queries.nearest_comparable_sales, tmp_path)


def test_comparables_break_distance_ties_by_latest_sale(spark):
    rows = []
    for town in range(20):
        sign = 1 if town % 2 else -1
        for day_offset, lon_offset in enumerate([-sign, sign, 0], start=1):
            rows.append(
                make_filing(
                    town=f"Town {town}",
                    date_recorded=day(day_offset),
                    sale_amount=f"{day_offset}0000",
                    location=f"POINT ({town * 1.7 + lon_offset / 1000:.3f} 33.5)",
                )
            )
    result_df = comparables.nearest_comparables(silver(spark, rows), k=1)
    assert row_multiset(
        result_df.filter("sale_amount = 30000"), "comparable_median"
    ) == {(20000,): 20}


def test_double_filings_are_reported_once_for_skewed_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resales, "FILINGS_PER_SLICE", 10)
    rng = random.Random(7)
    rows = [
        make_filing(
            serial_number=str(rng.randrange(60)), date_recorded=day(rng.randrange(70))
        )
        for _ in range(150)
    ]
    write_extracts(tmp_path, raw_sales=rows)
    assert_matches_sql(spark, queries.double_filed_sales, tmp_path)


def test_identity_groups_link_transitively_but_skip_high_degree_points(spark, tmp_path):
    chain_edges = [
        (f"{house} Elm", point) for house in range(40) for point in (house, house + 1)
    ]
    degree_four_edges = [(f"{house} Oak", 70) for house in range(4)]
    degree_five_edges = [(f"{house} Ash", 80) for house in range(4)] + [("0 elm", 80)]
    edges = chain_edges + degree_four_edges * 2 + degree_five_edges
    rows = [
        make_filing(address=address, location=f"POINT (1 {point})")
        for address, point in edges
    ]
    write_extracts(tmp_path, raw_sales=rows)
    assert_matches_sql(spark, queries.property_identity_groups, tmp_path)


def test_version_history_matches_sql_for_skewed_serial_number(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_ROWS_PER_WINDOW", 10)
    write_awkward_extracts(tmp_path, seed=2)
    assert_matches_sql(spark, sale_version_history, tmp_path)
