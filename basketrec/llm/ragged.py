"""Ragged arrays stored as flat values plus offsets (*bounds*): segment ``i`` is ``bounds[i]:bounds[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes or elements a task processes at a time. Limits the size of temporary arrays.
CHUNK_SIZE = 1 << 19


def lengths_to_bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array. Empty segments sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the bounds of an Arrow string or binary array that has no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, values))],
    )


def list_array(values, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_size`` bytes or list elements without splitting any value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    bounds = lengths_to_bounds(lengths.fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + chunk_size, "right") - 1
        )
        yield values[start:stop]
        start = stop
