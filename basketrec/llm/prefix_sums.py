"""Distributed prefix sums in hash order, for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    hash_col: str,
    weight: Column,
    output_col: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight``, partitioned by ``keys`` and ordered by ``hash_col``.

    ``hash_col`` must hold 64-bit hashes, whose leading bits split each group into balanced ranges without sampling.
    Using about sqrt(``n_rows``) ranges keeps both the rows per range and the ranges per group small. Keys must not
    be null.
    """
    bucketed_df = df.withColumn(
        "_range", F.shiftright(hash_col, 63 - n_rows.bit_length() // 2)
    )
    totals_df = bucketed_df.groupBy(*keys, "_range").agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *keys,
        "_range",
        _exclusive_running_sum(F.col("_total"), keys, ["_range"]).alias("_offset")
    )
    local_sum = _exclusive_running_sum(
        weight, [*keys, "_range"], [hash_col, *tiebreak_cols]
    )
    return bucketed_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, (F.col("_offset") + local_sum).alias(output_col)
    )


def _exclusive_running_sum(
    weight: Column, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
