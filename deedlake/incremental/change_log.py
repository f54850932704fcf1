"""Log of merged changes, valid only for the silver snapshot it was started from."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from deedlake.schemas import APPLIED_CHANGES
from deedlake.sources.lake import Lake

_JOURNAL_NAME = "silver_snapshot"


def read(lake: Lake) -> DataFrame:
    """Read the change log. Raise if an incomplete write has left its base snapshot unknown."""
    if _has_incomplete_write(lake):
        raise RuntimeError(
            "A refresh or reload of silver was stopped; finish it before merging"
        )
    return lake.read(APPLIED_CHANGES)


@contextmanager
def restarting(lake: Lake) -> Iterator[None]:
    """Clear the change log after the `with` block has written a new silver snapshot."""
    if lake.has_files(APPLIED_CHANGES):
        lake.journal(_JOURNAL_NAME).record(is_changing=True)
    yield
    if _has_incomplete_write(lake):
        lake.clear(APPLIED_CHANGES)
        lake.journal(_JOURNAL_NAME).record(is_changing=False)


def _has_incomplete_write(lake: Lake) -> bool:
    return lake.journal(_JOURNAL_NAME).latest().get("is_changing", False)
