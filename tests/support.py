"""Helpers for building inputs, running queries and comparing results."""

import io
import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrec import limits
from basketrec.frames import create_local_df

# Limits low enough that a few hundred rows exercise the code paths for very large tables.
TINY_LIMITS = {
    limits.BROADCAST_BYTES.key: 0,
    limits.HOT_KEY_ROWS.key: 20,
    limits.BLOCK_ROWS.key: 14,
    limits.MERGE_FAN_IN.key: 4,
    limits.CHUNK_PRODUCTS.key: 6,
    limits.DENSE_PRODUCTS.key: 6,
    limits.SHARD_RATINGS.key: 14,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], ddl
    )


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return ``df`` with an assertion that fails during execution on the first row matching ``condition``."""
    return df.filter(F.assert_true(~condition, "stopped on purpose").isNull())


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_selected_queries(
    request, spark: SparkSession, input_dir: str
) -> dict[Callable, Future]:
    """Run the ``query`` parameter of each selected test that uses the requesting fixture.

    Return futures keyed by query. Running the queries concurrently saves minutes.
    """
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, input_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(got, wanted), f"{got} != {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table.schema.types[i])
    )

    def sort_key(row: tuple) -> list:
        values = [
            repr(row[i]) if isinstance(row[i], list) else row[i] for i in column_order
        ]
        return [
            (2, 0) if value is None else (1, 0) if value != value else (0, value)
            for value in values
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
