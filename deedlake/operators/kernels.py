"""NumPy and Arrow kernels. Each runs on inputs whose size has already been bounded in Spark."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCHES_PER_BATCH = 64
# Quantize distances to whole micrometres so floating-point error does not affect tie-breaking.
_STEPS_PER_KM = 1e9


def first_per_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the non-null column `key`, keeping the first row."""
    for batch in batches:
        key_codes = batch[key].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(key_codes, return_index=True)[1])


def track_quote_state(batches: Iterable[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Track the quote state across blocks of CSV lines, for both possible initial states.

    The inputs per line are its block ID and two flags: whether it ends inside quotes when it starts
    outside them, and when it starts inside. Yields its `line_no` in the block and, for each initial
    state, the offset to its record's first line (`lines_back`) and a continuation flag (`goes_on`).
    """
    current_block = None
    for batch in batches:
        block_ids, opens_quote, stays_quoted = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        line_no = np.empty(len(block_ids), np.int32)
        record_start, continues = np.empty((2, len(block_ids)), np.int32), np.empty(
            (2, len(block_ids)), bool
        )
        for run in np.split(
            np.arange(len(block_ids)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            if block_ids[run[0]] != current_block:
                current_block = block_ids[run[0]]
                line_offset = 0
                in_quotes = np.array([[False], [True]])
                prev_start = -1
            line_no[run] = line_offset + run - run[0]
            # Each line preserves the quote state, toggles it, or resets it to a fixed value.
            is_toggled = np.logical_xor.accumulate(
                opens_quote[run] & ~stays_quoted[run]
            )
            last_reset = np.maximum.accumulate(
                np.where(opens_quote[run] == stays_quoted[run], run - run[0], -1)
            )
            state_after = is_toggled ^ np.where(
                last_reset < 0, in_quotes, (opens_quote[run] ^ is_toggled)[last_reset]
            )
            state_before = np.hstack([in_quotes, state_after[:, :-1]])
            record_start[:, run] = np.maximum.accumulate(
                np.where(state_before, prev_start, line_no[run]), axis=1
            )
            continues[:, run] = state_after
            line_offset = line_offset + len(run)
            in_quotes = state_after[:, -1:]
            prev_start = record_start[:, run[-1:]]
        results_by_state = [
            pa.StructArray.from_arrays(columns, ["lines_back", "goes_on"])
            for columns in zip(line_no - record_start, continues)
        ]
        names = ["line_no", "if_outside", "if_inside"]
        yield pa.StructArray.from_arrays([line_no, *results_by_state], names)


def clip(values: np.ndarray, sigmas: float) -> tuple[int, float, int]:
    """Sigma-clip to convergence. Return the final count, mean and passes that removed values."""
    passes = 0
    while values.min() < values.max():
        is_outlier = np.abs(values - values.mean()) > sigmas * values.std(ddof=1)
        if not is_outlier.any():
            break
        values, passes = values[~is_outlier], passes + 1
    return len(values), values.mean(), passes


def nearest_in_tiles(table: pa.Table, k: int, max_age_days: int) -> pa.Table:
    """Return each query in `table` with the `k` `nearest` recent sales in its tile, in rank order.

    Rows have a `tile`, a `day` and earth-centred `x`, `y` and `z` coordinates. Rows with a `price`
    are sales; the rest are queries, keyed by `market`, `lon`, `lat` and `day`. Each entry of
    `nearest` holds its sort keys (the quantized distance `steps`, the `age` in days and the
    `price`), followed by the unrounded `chord` distance.
    """
    is_sale = table["price"].is_valid().to_numpy()
    queries = table.filter(~is_sale)
    sales = table.filter(is_sale)
    tile_codes = table["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
    # Sort by tile, then by day descending, so each query's candidate sales form a contiguous slice.
    sort_keys = (tile_codes.astype(np.int64) << 32) - table["day"].to_numpy()
    query_keys = sort_keys[~is_sale]
    sale_keys = sort_keys[is_sale]
    prices = sales["price"].to_numpy()
    query_order = np.argsort(query_keys)
    sale_order = np.lexsort((prices, sale_keys))
    query_keys = query_keys[query_order]
    sale_keys = sale_keys[sale_order]
    query_coords = [queries[axis].to_numpy()[query_order] for axis in "xyz"]
    sale_coords = [sales[axis].to_numpy()[sale_order] for axis in "xyz"]
    starts = np.searchsorted(sale_keys, query_keys, side="right")
    ends = np.searchsorted(sale_keys, query_keys + max_age_days, side="right")

    def chord_distances(
        query_rows: slice | np.ndarray, sale_rows: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            sum(
                (a[query_rows, None] - b[sale_rows]) ** 2
                for a, b in zip(query_coords, sale_coords)
            )
        )

    top_k_idx = np.zeros((len(queries), k), dtype=np.int64)
    top_k_distances = np.full((len(queries), k), np.inf)
    for batch in _batch_searches(starts, ends):
        candidates = np.arange(starts[batch][0], ends[batch][-1])
        distances = np.rint(chord_distances(batch, candidates) * _STEPS_PER_KM)
        distances[
            (candidates < starts[batch, None]) | (candidates >= ends[batch, None])
        ] = np.inf
        row_idx = np.arange(len(distances))
        for rank in range(min(k, len(candidates))):
            # argmin returns the first minimum, so ties go to the most recent, then cheapest, sale.
            min_idx = distances.argmin(axis=1)
            top_k_idx[batch, rank], top_k_distances[batch, rank] = (
                candidates[min_idx],
                distances[row_idx, min_idx],
            )
            distances[row_idx, min_idx] = np.inf

    query_idx, rank = np.nonzero(np.isfinite(top_k_distances))
    sale_idx = top_k_idx[query_idx, rank]
    fields = {
        "steps": top_k_distances[query_idx, rank],
        "age": sale_keys[sale_idx] - query_keys[query_idx],
        "price": prices[sale_order][sale_idx],
        "chord": chord_distances(query_idx, sale_idx[:, None]).ravel(),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    nearest = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
    sorted_queries = queries.select(["tile", "market", "lon", "lat", "day"]).take(
        query_order
    )
    return sorted_queries.append_column("nearest", nearest)


def _batch_searches(starts: np.ndarray, ends: np.ndarray) -> list[slice]:
    """Batch consecutive queries with mostly the same candidates to share a small distance matrix."""
    batches, batch_start = [], 0
    while batch_start < len(starts):
        max_end = ends[batch_start] + max(
            ends[batch_start] - starts[batch_start], _SEARCHES_PER_BATCH
        )
        batch_end = min(
            batch_start + _SEARCHES_PER_BATCH,
            np.searchsorted(ends, max_end, side="right"),
        )
        batches.append(slice(batch_start, batch_end))
        batch_start = batch_end
    return batches
