"""Block matrix operations, implemented as a cogroup of several DataFrames over a grid of tiles.

Scoring customers against a catalogue or against each other is a dense computation with a small result.
Partitioning both sides into blocks lets a task compute one tile and emit only the selected results, so the
full cross product is never materialized as rows.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec import kernels, limits
from basketrec.functions.hashing import hash_bucket
from basketrec.kernels.columns import PACKED_PREFIX, wrap_arrow_kernel

# Serialize the kernels by value in the task closures, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(kernels)

# Minimum row counts that justify the overhead of a separate block or task.
_SMALLEST_BLOCK, _SMALLEST_TASK = 1024, 4096

_ROWS_PER_PACK = 16_384


def choose_customer_block_count(
    df: DataFrame, rows: int, n_other_tiles: int = 1, cores: int | None = None
) -> int:
    """Choose a block count that respects the block row limit and, combined with the other axes, uses all cores."""
    cores = cores or df.sparkSession.sparkContext.defaultParallelism
    target_blocks = min(
        limits.count_chunks(cores, n_other_tiles),
        limits.count_chunks(rows, _SMALLEST_BLOCK),
    )
    return max(target_blocks, limits.count_chunks(rows, limits.BLOCK_ROWS.of(df)))


class TileGrid:
    """A grid defined by named axes and their lengths. ``rows`` is the approximate row count across all tiles."""

    def __init__(self, rows: int, **axes: int):
        self.rows = rows
        self.axes = axes

    def hashed(self, axis: str, key: str) -> Column:
        """Hash each id to a block index on ``axis``, consistently across integer types."""
        return hash_bucket(self.axes[axis], F.col(key).cast("long")).cast("int")

    def placed(self, df: DataFrame, **axis_keys: str) -> DataFrame:
        """Add a block index column for each given axis by hashing the corresponding key column."""
        return df.withColumns(
            {axis: self.hashed(axis, key) for axis, key in axis_keys.items()}
        )

    def packed(self, df: DataFrame, rows_per_block: int) -> DataFrame:
        """Pack customer rows into a few rows of arrays. This is transparent to kernels and much cheaper to shuffle,
        which helps when the input is replicated to many tiles or reused across runs. Values must not be null.
        """
        pack_id = hash_bucket(
            limits.count_chunks(rows_per_block, _ROWS_PER_PACK),
            "customer_id",
            "product_id",
        ).alias("_pack")
        arrays = [
            F.collect_list(column).alias(PACKED_PREFIX + column)
            for column in df.columns
            if column not in self.axes
        ]
        return (
            df.groupBy(*[axis for axis in self.axes if axis in df.columns], pack_id)
            .agg(*arrays)
            .drop("_pack")
        )

    def run(self, kernel: Callable, schema: str, **inputs: DataFrame) -> DataFrame:
        """Call ``kernel(coordinates, **inputs)`` on every non-empty tile and return the rows it yields.

        On each axis, a row is routed by the column of the same name, or replicated along the axis if there is no such
        column. The kernel receives the tile's coordinates and each input as ``Rows``. It yields dictionaries of
        arrays or constants; output columns named after an axis default to the tile's coordinate, and others to null.
        """
        n_tasks = self._tasks(next(iter(inputs.values())))
        payload_columns = {
            name: [c for c in df.columns if c not in self.axes]
            for name, df in inputs.items()
        }
        dtypes = {
            name: dtype
            for df in inputs.values()
            for name, dtype in df.dtypes
            if name not in self.axes
        }
        keyed_inputs = [
            self._addressed(df, index, dtypes, n_tasks)
            for index, df in enumerate(inputs.values())
        ]
        combined = reduce(DataFrame.union, keyed_inputs)
        output_schema = StructType.fromDDL(schema)
        udf = wrap_arrow_kernel(
            kernel, self.axes, payload_columns, to_arrow_schema(output_schema)
        )
        return (
            combined.repartitionById(n_tasks, "_task")
            .groupBy("_task", "_tile")
            .applyInArrow(udf, output_schema)
        )

    def _tasks(self, df: DataFrame) -> int:
        target_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            limits.count_chunks(self.rows, _SMALLEST_TASK),
        )
        min_tasks = limits.count_chunks(self.rows, limits.BLOCK_ROWS.of(df))
        return min(math.prod(self.axes.values()), max(target_tasks, min_tasks))

    def _addressed(
        self, df: DataFrame, input_index: int, dtypes: dict[str, str], n_tasks: int
    ) -> DataFrame:
        """Add task, tile and input ids to one input and pad it to the combined schema of all inputs."""
        input_columns, tile_expr = df.columns, "0L"
        for axis, length in self.axes.items():
            if length > 1:
                if axis not in input_columns:
                    df = df.selectExpr(
                        "*", f"explode(sequence(0, {length - 1})) AS {axis}"
                    )
                tile_expr = f"({tile_expr}) * {length} + {axis}"
        key_exprs = (
            f"int(({tile_expr}) % {n_tasks}) AS _task",
            f"{tile_expr} AS _tile",
            f"{input_index}Y AS _input",
        )
        payload = [
            name if name in input_columns else f"{_padding_expr(dtype)} AS {name}"
            for name, dtype in dtypes.items()
        ]
        return df.selectExpr(*key_exprs, *payload)


def _padding_expr(dtype: str) -> str:
    """Return a typed NULL, or an empty array for array types since Spark converts null arrays to Arrow much slower."""
    return f"CAST({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype})"
