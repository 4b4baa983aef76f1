"""Columnar NumPy containers for tile data, with Arrow conversion and indexing helpers."""

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Element budget for temporary arrays; kernels process each tile in slices of this size.
SLICE_CELLS = 1_000_000

# Prefix for columns that pack the values of many rows into each array.
PACKED_PREFIX = "_packed_"


class Ragged:
    """A variable-length array column, stored as flattened values and per-row lengths."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths

    def __getitem__(self, rows) -> "Ragged":
        starts = (np.cumsum(self.lengths) - self.lengths)[rows]
        lengths = self.lengths[rows]
        if len(lengths) and lengths.min() == lengths.max():
            return Ragged(
                sliding_window_view(self.values, lengths[0])[starts].ravel(), lengths
            )
        return Ragged(self.values[concat_ranges(starts, lengths)], lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter(np.split(self.values, np.cumsum(self.lengths))[:-1])

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def matrix(self) -> np.ndarray:
        """The values as a 2D array. All rows must have the same length."""
        return self.values.reshape(len(self), self.lengths.max(initial=0))


class Rows(SimpleNamespace):
    """A table of equal-length columns exposed as attributes. Indexing selects rows."""

    def __getitem__(self, rows) -> "Rows":
        return Rows(**{name: column[rows] for name, column in vars(self).items()})

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def sorted_by(self, *names: str) -> "Rows":
        return self[np.lexsort([getattr(self, name) for name in reversed(names)])]

    def of_customers(self, customer_ids: np.ndarray) -> "Rows":
        """Select the rows for ``customer_ids``, in that order. The rows must already be sorted by customer."""
        return self[concat_ranges(*locate_ids(self.customer_id, customer_ids))]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def locate_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each of ``ids`` in ``sorted_ids``."""
    starts = np.searchsorted(sorted_ids, ids, "left")
    return starts, np.searchsorted(sorted_ids, ids, "right") - starts


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(keys[order[1:]] != keys[order[:-1]]) + 1)
        if len(keys)
        else []
    )


def slices(costs: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices, each with a total cost of about ``SLICE_CELLS``."""
    _, starts = np.unique((np.cumsum(costs) - costs) // SLICE_CELLS, return_index=True)
    return map(slice, starts, [*starts[1:], len(costs)])


def sum_by(group_ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum ``rows`` by ``group_ids`` into a matrix with ``count`` rows."""
    width = rows.shape[1]
    if rows.size > 4 * SLICE_CELLS and width > 1:
        return np.hstack(
            [sum_by(group_ids, half, count) for half in np.array_split(rows, 2, axis=1)]
        )
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, rows.ravel(), count * width).reshape(count, width)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to units of 1e-9 so that floating-point noise does not affect ranking."""
    return np.rint(scores * 1e9)


def wrap_arrow_kernel(
    kernel: Callable,
    axes: dict[str, int],
    inputs: dict[str, list[str]],
    schema: pa.Schema,
) -> Callable:
    """Wrap ``kernel`` as a grouped Arrow function; ``operators.tiles`` describes the protocol."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        position = np.unravel_index(table["_tile"][0].as_py(), tuple(axes.values()))
        tile_coords = dict(zip(axes, map(int, position)))
        kernel_inputs = {
            name: to_rows(
                table.select(columns).filter(pc.equal(table["_input"], input_index))
            )
            for input_index, (name, columns) in enumerate(inputs.items())
        }
        for columns in kernel(SimpleNamespace(**tile_coords), **kernel_inputs):
            yield to_batch({**tile_coords, **columns}, schema)

    return apply_kernel


def to_rows(table: pa.Table) -> Rows:
    def convert(column: pa.ChunkedArray):
        if pa.types.is_list(column.type):
            return Ragged(
                pc.list_flatten(column).to_numpy(),
                pc.list_value_length(column).to_numpy(),
            )
        return column.to_numpy()

    def unpack(name: str) -> pa.ChunkedArray:
        return (
            pc.list_flatten(table[name])
            if name.startswith(PACKED_PREFIX)
            else table[name]
        )

    return Rows(
        **{
            name.removeprefix(PACKED_PREFIX): convert(unpack(name))
            for name in table.column_names
        }
    )


def to_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = max(len(column) for column in columns.values() if not np.isscalar(column))

    def convert(column, data_type: pa.DataType) -> pa.Array:
        if column is None:
            return pa.nulls(n_rows, data_type)
        if not pa.types.is_list(data_type):
            return pa.array(
                np.full(n_rows, column) if np.isscalar(column) else column
            ).cast(data_type)
        if not isinstance(column, Ragged):
            column = Ragged(column.ravel(), np.full(n_rows, column.shape[1]))
        offsets = pa.array(np.append(0, np.cumsum(column.lengths)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(column.values).cast(data_type.value_type), data_type
        )

    return pa.record_batch(
        [convert(columns.get(field.name), field.type) for field in schema],
        schema=schema,
    )
