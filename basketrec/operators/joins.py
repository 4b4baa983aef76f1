"""Broadcast and salted joins from a large, possibly skewed fact table to a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from basketrec import limits
from basketrec.frames import column, unused_column_name
from basketrec.functions.arrays import explode_range
from basketrec.functions.hashing import hash_bucket
from basketrec.workspace import materialize_with_count, materialize_observed

# Salt at most this many of the most frequent keys; any other key accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per join key, and an upper bound on its size in bytes."""

    frame: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size from the data."""
        materialized_df, metrics = materialize_observed(
            df, size=F.sum(_estimate_row_bytes(df.schema))
        )
        return cls(materialized_df, metrics["size"] or 0)

    @classmethod
    def counted(cls, df: DataFrame, n_rows: int, array_length: int = 0) -> "Lookup":
        """Estimate size from a known row count and array length. Use ``measured`` for variable-length data such as strings."""
        if _has_variable_length_content(df.schema):
            return cls.measured(df)
        return cls(df, n_rows * _WORD_BYTES * (2 + len(df.columns) + array_length))

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= limits.BROADCAST_BYTES.of(self.frame)

    def join(
        self, fact_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` to this table, broadcasting the table if it is small enough and salting hot keys otherwise.

        ``how`` must be inner, left, left_semi or left_anti. The salted join scans ``fact_df`` twice.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        if self.is_small:
            return fact_df.join(F.broadcast(self.frame), keys, how)
        return salted_join(fact_df, self.frame, keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count and its lookup rows replicated per salt.

    Non-key columns of ``fact_df`` may have any name and type.
    """
    hot_key_threshold = limits.HOT_KEY_ROWS.of(fact_df)
    hash_col, n_salts_col, salt_col = (
        unused_column_name(fact_df, base_name)
        for base_name in ("key", "slices", "salt")
    )
    key_hash = F.xxhash64(
        *[F.col(key).cast(fact_df.schema[key].dataType) for key in keys]
    )
    hot_keys, n_hot_keys = materialize_with_count(
        fact_df.groupBy(key_hash.alias(hash_col))
        .agg(F.ceil(F.count("*") / hot_key_threshold).alias(n_salts_col))
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col), hash_col)
        .limit(_MAX_HOT_KEYS)
    )
    if not n_hot_keys:
        return fact_df.join(lookup_df, keys, how)
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(hash_col, key_hash).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined.select(*map(column, df.columns), salt.alias(salt_col))

    # Hash the partition id too, so that duplicate rows in different partitions can get different salts.
    salted_df = with_salt(
        fact_df,
        hash_bucket(
            n_salts, F.spark_partition_id(), *map(_to_hashable, fact_df.schema)
        ),
    )
    return salted_df.join(
        with_salt(lookup_df, explode_range(n_salts)), [*keys, salt_col], how
    ).drop(salt_col)


def _to_hashable(field: StructField) -> Column:
    """Cast non-numeric columns to string, since Spark cannot hash maps or variants at any nesting depth."""
    return (
        column(field.name)
        if isinstance(field.dataType, NumericType)
        else column(field.name).cast("string")
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    fixed_bytes = F.lit(_WORD_BYTES * (2 + len(schema))).cast("long")
    return sum(
        (
            _estimate_value_bytes(column(field.name), field.dataType)
            for field in schema
            if _is_variable_length(field.dataType)
        ),
        fixed_bytes,
    )


def _is_variable_length(data_type: DataType) -> bool:
    return isinstance(
        data_type, (StringType, BinaryType, ArrayType, StructType, MapType, VariantType)
    )


def _has_variable_length_content(data_type: DataType) -> bool:
    """Check whether a value's size depends on more than the lengths of its arrays."""
    if isinstance(data_type, StructType):
        return any(_has_variable_length_content(field.dataType) for field in data_type)
    return (
        _has_variable_length_content(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else _is_variable_length(data_type)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed-width slot in the parent row or array."""
    if isinstance(data_type, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(_WORD_BYTES * len(data_type)),
        )
    elif isinstance(data_type, ArrayType):
        size = _WORD_BYTES * F.array_size(value).cast("long")
        if _is_variable_length(data_type.elementType):
            size = F.aggregate(
                value,
                size,
                lambda acc, element: acc
                + _estimate_value_bytes(element, data_type.elementType),
            )
    else:
        size = (
            F.octet_length(value.cast("string"))
            if _is_variable_length(data_type)
            else F.lit(0)
        )
    return F.coalesce(size, F.lit(0))
