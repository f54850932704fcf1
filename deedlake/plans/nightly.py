"""Resumable nightly pipeline that loads landed CSV files into bronze, silver and gold."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from deedlake import schemas
from deedlake.plans import refresh, setup
from deedlake.plans.ingest import ingest
from deedlake.plans.threads import run_concurrently
from deedlake.schemas import Table
from deedlake.sources import listing
from deedlake.sources.lake import Lake

# The job that writes each table. Layers run sequentially; jobs within a layer run concurrently.
Stages = Mapping[Table, Callable[[], object]]

log = logging.getLogger(__name__)


def refresh_all(
    lake: Lake, paths: listing.Paths, *, allow_empty: bool = False
) -> DataFrame:
    """Rebuild all six core tables from the files at `paths`, and return their row counts.

    A failing stage raises its error, leaves its table unchanged, and aborts the run. The next call
    resumes at that stage if the source files are unchanged; otherwise, or after a complete run, it
    starts from the beginning. A source with no files is an error, unless `allow_empty` is set.
    """
    run_stages(lake, paths, build_stages(lake, paths, allow_empty=allow_empty))
    return setup.table_counts(lake, lake.core_tables)


def build_stages(
    lake: Lake, paths: listing.Paths, *, allow_empty: bool = False
) -> Stages:
    """Build the nightly pipeline's stages. Each reads the stored table of its upstream layer."""
    refresh_gold = partial(refresh.refresh_gold_table, lake)
    return {
        schemas.BRONZE: partial(ingest, lake, paths, allow_empty=allow_empty),
        lake.silver: partial(refresh.refresh_silver, lake),
        **{table: partial(refresh_gold, table) for table in schemas.GOLD_TABLES},
    }


def run_stages(lake: Lake, paths: listing.Paths, stages: Stages) -> list[str]:
    """Run the pending stages and return the names of the tables written.

    Stages completed by an interrupted run over the same files are skipped. A stage is checkpointed
    only after it finishes, along with the table version that it wrote. If the table has been
    written to since, the stage runs again, and so do all downstream layers.
    """
    journal = lake.journal("nightly")
    source_digest = listing.digest(lake.spark, paths)
    checkpoint = journal.latest()
    checkpoint_versions = (
        checkpoint["finished"]
        if checkpoint.get("source") == source_digest and not checkpoint["complete"]
        else {}
    )

    def get_version(table: Table) -> int:
        return len(lake.journal(table.name))

    finished_versions, refreshed_tables = {}, []
    for layer in schemas.LAYER_COMMENTS:
        pending_stages = {}
        for table in (table for table in stages if table.layer == layer):
            if not refreshed_tables and checkpoint_versions.get(
                table.name
            ) == get_version(table):
                log.info("Keeping %s from the interrupted run", table.name)
                finished_versions[table.name] = get_version(table)
            else:
                pending_stages[table] = stages[table]
        for table, _ in run_concurrently(lake.spark, pending_stages):
            finished_versions[table.name] = get_version(table)
            journal.record(
                source=source_digest,
                finished=finished_versions,
                complete=len(finished_versions) == len(stages),
            )
        refreshed_tables += [table.name for table in pending_stages]
    return refreshed_tables
