"""Full refresh of silver and gold. Each refresh overwrites its table, so reruns are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if

from deedlake import schemas
from deedlake.functions.text import filing_key
from deedlake.incremental import change_log
from deedlake.layers import gold, reports
from deedlake.layers.silver import STANDARD_RULES, Rules, to_silver
from deedlake.plans.threads import run_concurrently
from deedlake.schemas import Table
from deedlake.sources.lake import Lake

GOLD_BUILDERS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    schemas.TOWN_YEARLY_STATS: gold.town_yearly_stats,
    schemas.PROPERTY_TYPE_TRENDS: gold.property_type_trends,
    schemas.MONTHLY_PRICE_INDEX: gold.monthly_price_index,
    schemas.MARKET_SUMMARY: gold.market_summary,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Record counts of the silver table after a refresh."""

    total_records: int
    valid_records: int


@dataclass(frozen=True)
class GoldReport:
    """Result of a gold table refresh. `left_out` holds the groups dropped for a null key."""

    table_name: str
    record_count: int
    null_key_groups: int
    left_out: DataFrame


def store_silver(lake: Lake, bronze: DataFrame, rules: Rules = STANDARD_RULES) -> None:
    """Overwrite silver with the typed rows of `bronze`. Any change feed restarts from this state."""
    with change_log.restarting(lake):
        lake.replace(lake.silver, to_silver(bronze, rules, keep=[filing_key()]))


def refresh_silver(
    lake: Lake, bronze: DataFrame | None = None, rules: Rules = STANDARD_RULES
) -> SilverReport:
    """Rebuild silver from `bronze` (default: the lake's bronze table) and return record counts."""
    store_silver(lake, lake.read(schemas.BRONZE) if bronze is None else bronze, rules)
    report = SilverReport(*reports.silver_counts(lake.read(lake.silver)).first())
    log.info(
        "Silver holds %d records, %d valid", report.total_records, report.valid_records
    )
    return report


def store_gold(lake: Lake, table: Table, aggregates: DataFrame) -> GoldReport:
    """Overwrite a gold table, dropping rows with a null key, and report written and dropped rows."""
    observation = Observation()
    has_null_key = ~gold.has_non_null_key(table)
    lake.replace(
        table,
        aggregates.observe(observation, count_if(has_null_key).alias("n")).filter(
            ~has_null_key
        ),
    )
    record_count = lake.read(table).count()
    report = GoldReport(
        table.name, record_count, observation.get["n"], aggregates.filter(has_null_key)
    )
    log.info("%s holds %d rows", table.name, report.record_count)
    if report.null_key_groups:
        log.warning(
            "%s leaves out %d groups with a null key",
            table.name,
            report.null_key_groups,
        )
    return report


def refresh_gold_table(
    lake: Lake, table: Table, silver: DataFrame | None = None
) -> GoldReport:
    """Rebuild one gold table from `silver` (default: the lake's silver table)."""
    source = lake.read(lake.silver) if silver is None else silver
    return store_gold(lake, table, GOLD_BUILDERS[table](source))


def refresh_gold(
    lake: Lake, tables: Sequence[Table] = schemas.GOLD_TABLES
) -> list[GoldReport]:
    """Rebuild gold tables concurrently from the same snapshot of the silver table."""
    silver = lake.read(lake.silver)
    jobs = {table: partial(refresh_gold_table, lake, table, silver) for table in tables}
    reports_by_table = dict(run_concurrently(lake.spark, jobs))
    return [reports_by_table[table] for table in tables]
