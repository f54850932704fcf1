"""Scheduler entry points that rebuild tables, require no arguments and return a one-line status.

The lake defaults to the one named in the session config; see `Lake.configured`. These routines
differ from the full refresh in three ways: silver accepts a blank town, trend growth is left null,
and the price index and market summary are not rebuilt.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from deedlake import schemas
from deedlake.layers import gold
from deedlake.layers.silver import LENIENT_RULES
from deedlake.plans import refresh
from deedlake.sources.lake import Lake

log = logging.getLogger(__name__)


def rebuild_silver(lake: Lake | None = None, bronze: DataFrame | None = None) -> str:
    """Rebuild the silver table using the lenient validation rules."""
    report = refresh.refresh_silver(lake or Lake.configured(), bronze, LENIENT_RULES)
    return _log_status(
        f"Silver transformation completed: {report.total_records} records processed"
    )


def rebuild_town_stats(
    lake: Lake | None = None, silver: DataFrame | None = None
) -> str:
    """Rebuild the yearly statistics per town."""
    lake = lake or Lake.configured()
    report = refresh.refresh_gold_table(lake, schemas.TOWN_YEARLY_STATS, silver)
    return _log_status(f"Town stats aggregated: {report.record_count} records")


def rebuild_trends(lake: Lake | None = None, silver: DataFrame | None = None) -> str:
    """Rebuild the quarterly trends, leaving growth null."""
    lake = lake or Lake.configured()
    source = lake.read(lake.silver) if silver is None else silver
    trends = gold.property_type_trends(source, lag=None)
    refresh.store_gold(lake, schemas.PROPERTY_TYPE_TRENDS, trends)
    return _log_status("Property trends aggregated")


def rebuild_gold(lake: Lake | None = None) -> str:
    """Rebuild the town statistics, then the quarterly trends."""
    lake = lake or Lake.configured()
    return _log_status(
        f"Gold aggregation complete. {rebuild_town_stats(lake)}. {rebuild_trends(lake)}"
    )


def _log_status(status: str) -> str:
    log.info(status)
    return status
