"""NumPy helpers for ragged arrays, hashing and varint encoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, split into rows as in `to_binary_array`."""
    byte_lengths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by `to_varints` into a flat integer array."""
    data, _ = from_binary_array(column)
    end_positions = np.flatnonzero(data < 128)
    byte_lengths = np.diff(end_positions, prepend=-1)
    values = data[end_positions].astype(np.int64)
    for step in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > step)
        values[pending] = (values[pending] << 7) | (
            data[end_positions[pending] - step] & 127
        )
    return values


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    offset_buf = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(data)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buf, data = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
