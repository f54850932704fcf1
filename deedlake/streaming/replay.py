"""Replay historical data through a streaming job to backfill its tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` ordered, equal-width ranges of `order_by`.

    `order_by` must be a non-null numeric or timestamp column.
    """
    position = col(order_by).cast("bigint")
    first, last = df.agg(F.min(position), F.max(position)).first()
    if first is None:
        return [df]
    starts = [
        first + (last - first + 1) * i // num_batches for i in range(num_batches + 1)
    ]
    ranges = [(start, end - 1) for start, end in zip(starts, starts[1:]) if start < end]
    return [df.filter(position.between(*bounds)) for bounds in ranges]


def replay(
    batches: Iterable[DataFrame],
    deliver: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
) -> None:
    """Deliver each batch, then restart the query and wait for it to catch up and terminate."""
    for batch_df in batches:
        deliver(batch_df)
        start().awaitTermination()
