"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

import re
from functools import partial

import pytest

from deedlake import cli
from deedlake.analyses import ANALYSES
from deedlake.incremental import merges
from deedlake.plans.threads import run_concurrently
from deedlake.sources import datasets
from deedlake.sources.lake import Lake
from deedlake.sources.landing import land_csv_files
from tests.support import HEADER, data_dir


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("lake"))


@pytest.fixture(scope="module")
def run(spark, root, tmp_path_factory):
    """Yield a CLI runner for a lake populated by the nightly command."""

    def run_command(*args: str) -> None:
        cli.main(["--lake", root, "--mergeable", *args])

    landing_dir = str(tmp_path_factory.mktemp("landing"))
    land_csv_files(datasets.export_records(spark, data_dir("sf0.001")), landing_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master: spark)
        run_command("nightly", landing_dir)
        yield run_command


def test_every_analysis_runs_on_stored_tables(spark, root, run):
    def count_rows(name: str) -> int:
        return ANALYSES[name](lake).toArrow().num_rows

    lake = Lake(spark, root, mergeable=True)
    counts = dict(
        run_concurrently(spark, {name: partial(count_rows, name) for name in ANALYSES})
    )
    assert (counts["table_counts"], counts["top_towns_by_sales"]) == (6, 10)


def test_report_prints_to_stdout_or_writes_parquet(spark, run, tmp_path, capsys):
    run("report", "market_summary")
    assert "median_sale_price" in capsys.readouterr().out
    run("report", "market_summary", "--output", str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


def test_audit_shows_header_drift(run, tmp_path, capsys):
    (tmp_path / "drifted.csv").write_text(HEADER.replace("Town", "City"))
    run("audit", str(tmp_path))
    assert re.search(r"\| *14\| *Town\| *City\| *false\|", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("setup", "processed_timestamp"),
        ("silver --lenient", "Silver transformation completed"),
        ("gold --table monthly_price_index", "monthly_price_index"),
        ("derive sample", "stratum_town"),
        ("derive latest", "superseded"),
        ("upsert {data}/raw_sales_increment.parquet", "inserted"),
        ("backfill {data}/raw_sales_reload.parquet --list-year 2022", "total_volume"),
        ("merge-reload {data}/raw_sales_reload.parquet", "rows_after"),
        ("merge-changes {data}/raw_sales_changes.parquet", ""),
        ("compact", "largest"),
        ("load-star --load-no 1", ""),
        ("derive quarantine", ""),
        ("repair", "remaining_checks"),
        ("gold-as-of 2100-01-01 --output {new}", "town_yearly_stats"),
        ("superseded", "silver/sales_validated"),
        ("follow-changes town-totals --state-partitions 2", ""),
        ("follow-bronze load-quality", ""),
    ],
)
def test_commands(run, tmp_path, capsys, command, printed):
    run(
        *[arg.format(data=data_dir("sf0.001"), new=tmp_path) for arg in command.split()]
    )
    assert printed in capsys.readouterr().out


def test_merge_changes_applies_reload_feed_output(spark, root, run, tmp_path):
    old_path, new_path = (
        f"{data_dir('sf0.001')}/raw_sales{suffix}.parquet" for suffix in ("", "_reload")
    )
    run("merge-reload", old_path)
    run("reload-feed", old_path, new_path, "--output", str(tmp_path / "feed"))
    run("merge-changes", str(tmp_path / "feed"))
    merges.assert_silver_up_to_date(
        Lake(spark, root, mergeable=True), spark.read.parquet(new_path)
    )
