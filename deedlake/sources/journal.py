"""A durable log of job progress."""

from __future__ import annotations

import bisect
import json
from typing import Any

from pyspark.sql import SparkSession

from deedlake.files import HadoopPath


class Journal:
    """An append-only log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopPath(spark.sparkContext, folder)

    def __len__(self) -> int:
        """Count entries by binary search to avoid listing a large directory."""

        def is_missing(entry_no: int) -> bool:
            return not (self._folder / _file_name(entry_no)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        count = len(self)
        return (
            json.loads((self._folder / _file_name(count)).read_text()) if count else {}
        )

    def record(self, **entry: Any) -> None:
        self._folder.add_file(_file_name(len(self) + 1), json.dumps(entry))


def _file_name(entry_no: int) -> str:
    return f"{entry_no:08d}.json"
