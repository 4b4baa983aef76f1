"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketrec.frames import column, unused_column_name
from basketrec.llm.ragged import CHUNK_SIZE, iter_chunks


def whole_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish different rows that share an id."""
    return F.xxhash64(*[F.xxhash64(column(name).cast("string")) for name in df.columns])


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns, overwriting columns with the same name."""
    tmp_col = unused_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: tmp_df[tmp_col][name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def apply_chunked_udf(
    func: Callable[[pa.Array], Mapping],
    values: Column,
    ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to each chunk of ``values`` in an Arrow UDF and return its named arrays as a struct column.

    Each task gets its own copy of ``func``, so it can safely keep a cache.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                result = pa.record_batch(dict(func(chunk)))
                yield pa.StructArray.from_arrays(
                    [result[f.name].cast(f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a downstream filter and evaluate it twice.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(values)
