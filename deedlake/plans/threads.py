"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> Iterator[tuple[Name, Result]]:
    """Yield each job's name and result as it completes; raise any failure after all have finished.

    Running jobs concurrently uses executors that would be idle during one job's small final stages.
    """
    with ThreadPoolExecutor() as pool:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(job)): name
            for name, job in jobs.items()
        }
        for future in as_completed(future_to_name):
            if future.exception() is None:
                yield future_to_name[future], future.result()
    for future in future_to_name:
        future.result()
