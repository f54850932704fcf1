"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from deedlake.analyses import ANALYSES
from deedlake.incremental import compaction, derived, merges, star
from deedlake.layers.silver import to_silver
from deedlake.plans import history, nightly, refresh, routines, setup
from deedlake.plans.ingest import TRIAL_LIMIT, audit_files, ingest
from deedlake.quality import quarantine, repairs, trial_sample
from deedlake.schemas import BRONZE, CHANGE_FEED, GOLD_TABLES, Table
from deedlake.session import build_session
from deedlake.sources.lake import Lake
from deedlake.streaming import jobs
from deedlake.streaming.tables import STREAMED_BRONZE

_MAX_DISPLAY_ROWS = 100

_DERIVED_FROM_BRONZE = {
    "latest": derived.store_latest_sales,
    "history": derived.store_history,
    "quarantine": quarantine.split_bronze,
    "sample": trial_sample.store_trial_extract,
}
_BRONZE_STREAM_JOBS = {
    "silver": jobs.follow_bronze,
    "price-index": jobs.follow_price_index,
    "distinct-filings": jobs.follow_distinct_filings,
    "load-quality": jobs.follow_load_quality,
    "price-alerts": jobs.follow_price_alerts,
}
_CHANGE_STREAM_JOBS = {
    "silver": jobs.follow_changes,
    "town-totals": jobs.follow_town_changes,
}

_Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result. Exceptions propagate so schedulers detect failures."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("deedlake").setLevel(logging.INFO)

    lake = Lake(
        build_session(args.master), args.lake, args.name, mergeable=args.mergeable
    )
    result = args.run(lake, args)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)


def _run_setup(lake: Lake, args: _Arguments) -> DataFrame:
    if args.reset:
        setup.reset_layers(lake)
    for table in lake.core_tables:
        lake.declare(table)
    return setup.list_columns(lake)


def _run_silver(lake: Lake, args: _Arguments) -> object:
    return (
        routines.rebuild_silver(lake) if args.lenient else refresh.refresh_silver(lake)
    )


def _run_gold(lake: Lake, args: _Arguments) -> object:
    if args.short:
        return routines.rebuild_gold(lake)
    tables = [
        table for table in GOLD_TABLES if not args.table or table.name in args.table
    ]
    refresh.refresh_gold(lake, tables)
    return setup.table_counts(lake, tables)


def _run_merge_changes(lake: Lake, args: _Arguments) -> None:
    merge_fn = merges.update_town_stats if args.town_stats else merges.merge_changes
    merge_fn(lake, _read_parquet(lake, args.path, CHANGE_FEED))


def _run_bronze_stream(lake: Lake, args: _Arguments) -> None:
    source = STREAMED_BRONZE if args.streamed else BRONZE
    _run_streaming_job(_BRONZE_STREAM_JOBS[args.output], lake, args, source=source)


def _run_streaming_job(
    job: Callable, lake: Lake, args: _Arguments, **job_kwargs: object
) -> None:
    if job in (jobs.follow_distinct_filings, jobs.follow_town_changes):
        job_kwargs["state_partitions"] = args.state_partitions
    job(lake, args.every, **job_kwargs).awaitTermination()


def _run_reload_feed(lake: Lake, args: _Arguments) -> DataFrame:
    old_df = _read_parquet(lake, args.old)
    new_df = _read_parquet(lake, args.new)
    change_feed = derived.store_reload_feed(lake, old_df, new_df, args.batch_no)
    if args.output:
        change_feed.write.parquet(args.output)
    if args.merge:
        merges.merge_changes(lake, change_feed)
        merges.assert_silver_up_to_date(lake, new_df)
    return change_feed.groupBy("change_action", "is_update").count()


def _run_gold_as_of(lake: Lake, args: _Arguments) -> DataFrame:
    target_lake = Lake(lake.spark, args.output)
    history.rebuild_gold_as_of(lake.read(BRONZE), args.day, target_lake)
    return setup.table_counts(target_lake, GOLD_TABLES)


def _run_load_star(lake: Lake, args: _Arguments) -> None:
    silver = (
        to_silver(_read_parquet(lake, args.path))
        if args.path
        else lake.read(lake.silver)
    )
    star.load_facts(lake, silver, args.load_no)
    star.check_referential_integrity(lake)


def _run_report(lake: Lake, args: _Arguments) -> DataFrame | None:
    report_df = ANALYSES[args.analysis](lake)
    return report_df.write.parquet(args.output) if args.output else report_df


def _read_parquet(lake: Lake, path: str, table: Table = BRONZE) -> DataFrame:
    """Read Parquet with its own schema, so a missing column raises instead of reading as null."""
    return table.conform(lake.spark.read.parquet(path), lake.as_of)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "deedlake", description="Load and analyse property sales."
    )
    parser.add_argument("--lake", required=True, help="root folder of the tables")
    parser.add_argument("--name", help="prefix of the lake's databases in the catalog")
    parser.add_argument(
        "--mergeable", action="store_true", help="silver is laid out for merges"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable[[Lake, _Arguments], object]
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "setup", "create the layers and list their columns", _run_setup
    ).add_argument(
        "--reset", action="store_true", help="recreate the six core tables, empty"
    )

    ingest_cmd = add_command(
        "ingest",
        "replace bronze from CSV files",
        lambda lake, args: ingest(
            lake, args.paths, limit=args.limit, allow_empty=args.allow_empty
        ),
    )
    ingest_cmd.add_argument(
        "--limit", type=int, default=0, help="load only the first records"
    )
    ingest_cmd.add_argument(
        "--trial",
        dest="limit",
        action="store_const",
        const=TRIAL_LIMIT,
        help=f"the same as --limit {TRIAL_LIMIT}",
    )
    nightly_cmd = add_command(
        "nightly",
        "replace all layers from CSV files, resuming a stopped run",
        lambda lake, args: nightly.refresh_all(
            lake, args.paths, allow_empty=args.allow_empty
        ),
    )
    audit_cmd = add_command(
        "audit",
        "check CSV files for header drift and ragged records",
        lambda lake, args: audit_files(lake.spark, args.paths),
    )
    for cmd in (ingest_cmd, nightly_cmd, audit_cmd):
        cmd.add_argument("paths", nargs="+", help="files, folders or glob patterns")
    for cmd in (ingest_cmd, nightly_cmd):
        cmd.add_argument(
            "--allow-empty",
            action="store_true",
            help="empty the tables if there is no file",
        )

    add_command("silver", "replace silver from bronze", _run_silver).add_argument(
        "--lenient", action="store_true", help="accept a blank town"
    )
    gold_cmd = add_command("gold", "replace the gold tables from silver", _run_gold)
    group = gold_cmd.add_mutually_exclusive_group()
    group.add_argument(
        "--table", action="append", choices=[table.name for table in GOLD_TABLES]
    )
    group.add_argument(
        "--short", action="store_true", help="only towns, and trends without growth"
    )

    as_of_cmd = add_command(
        "gold-as-of", "rebuild gold as it stood on a past load date", _run_gold_as_of
    )
    as_of_cmd.add_argument(
        "day", type=date.fromisoformat, help="last day of loads, in UTC"
    )
    as_of_cmd.add_argument(
        "--output", required=True, help="root folder for the rebuilt tables"
    )

    merge_changes_cmd = add_command(
        "merge-changes", "apply a change feed to silver", _run_merge_changes
    )
    merge_changes_cmd.add_argument(
        "--town-stats", action="store_true", help="update the town statistics too"
    )
    merge_reload_cmd = add_command(
        "merge-reload",
        "bring silver up to a full bronze snapshot",
        lambda lake, args: merges.merge_reload(lake, _read_parquet(lake, args.path)),
    )
    upsert_cmd = add_command(
        "upsert",
        "merge bronze rows into silver by serial number",
        lambda lake, args: merges.upsert(lake, _read_parquet(lake, args.path))
        .groupBy("merge_action")
        .count(),
    )
    backfill_cmd = add_command(
        "backfill",
        "replace one list year of silver from a bronze snapshot",
        lambda lake, args: merges.backfill_list_year(
            lake, _read_parquet(lake, args.path), args.list_year
        ),
    )
    backfill_cmd.add_argument("--list-year", type=int, required=True)
    for cmd in (merge_changes_cmd, merge_reload_cmd, upsert_cmd, backfill_cmd):
        cmd.add_argument("path", help="Parquet file or folder")

    feed_cmd = add_command(
        "reload-feed", "store the change feed between two snapshots", _run_reload_feed
    )
    feed_cmd.add_argument(
        "old", help="Parquet file or folder of the earlier bronze snapshot"
    )
    feed_cmd.add_argument("new", help="Parquet file or folder of the later one")
    feed_cmd.add_argument(
        "--batch-no", type=int, default=1, help="use another for each reload"
    )
    feed_cmd.add_argument(
        "--output", help="also write the feed to this new Parquet folder"
    )
    feed_cmd.add_argument(
        "--merge", action="store_true", help="merge it into silver and verify"
    )

    add_command(
        "compact",
        "rewrite the years of silver that lie in too many files",
        lambda lake, args: compaction.compact(lake, lake.silver, args.target_bytes),
    ).add_argument("--target-bytes", type=int, default=compaction.TARGET_BYTES)

    star_cmd = add_command(
        "load-star", "add valid sales to the fact and dimension tables", _run_load_star
    )
    star_cmd.add_argument(
        "path", nargs="?", help="bronze rows as Parquet; by default, all of silver"
    )
    star_cmd.add_argument("--load-no", type=int, required=True)

    add_command(
        "repair",
        "win back filings from the stored quarantine",
        lambda lake, args: repairs.repair_quarantine(lake)
        .groupBy("remaining_checks")
        .count(),
    )
    add_command(
        "superseded",
        "list the folders that no table uses any more",
        lambda lake, args: "\n".join(lake.superseded_folders()),
    )

    add_command(
        "derive",
        "store a further table computed from bronze",
        lambda lake, args: _DERIVED_FROM_BRONZE[args.table](lake, lake.read(BRONZE)),
    ).add_argument("table", choices=_DERIVED_FROM_BRONZE)

    follow_files_cmd = add_command(
        "follow-files",
        "stream landing CSV files into bronze",
        lambda lake, args: jobs.follow_csv_files(
            lake, args.folder, args.every
        ).awaitTermination(),
    )
    follow_files_cmd.add_argument("folder")
    follow_bronze_cmd = add_command(
        "follow-bronze", "stream new bronze rows into a table", _run_bronze_stream
    )
    follow_bronze_cmd.add_argument("output", choices=_BRONZE_STREAM_JOBS)
    follow_bronze_cmd.add_argument(
        "--streamed", action="store_true", help="read what follow-files writes"
    )
    follow_changes_cmd = add_command(
        "follow-changes",
        "stream the change feed into a table",
        lambda lake, args: _run_streaming_job(
            _CHANGE_STREAM_JOBS[args.output], lake, args
        ),
    )
    follow_changes_cmd.add_argument("output", choices=_CHANGE_STREAM_JOBS)
    for cmd in (follow_files_cmd, follow_bronze_cmd, follow_changes_cmd):
        cmd.add_argument(
            "--every", help='keep running, with a batch e.g. every "5 minutes"'
        )
    for cmd in (follow_bronze_cmd, follow_changes_cmd):
        cmd.add_argument(
            "--state-partitions",
            type=int,
            default=jobs.STATE_PARTITIONS,
            help="for distinct-filings and town-totals; fixed at the first start",
        )

    report_cmd = add_command(
        "report", "run an analysis on the stored tables", _run_report
    )
    report_cmd.add_argument(
        "analysis", choices=ANALYSES, metavar="NAME", help=", ".join(ANALYSES)
    )
    report_cmd.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    return parser
