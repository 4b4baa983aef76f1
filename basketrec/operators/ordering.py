"""Ranks and running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.functions.numeric import quantize_score
from basketrec.workspace import materialize, materialize_with_count

SortOrder = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so each mapper emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def get_top_n_products(scores: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return each customer's top ``n`` products by ``score``, breaking ties by ascending product id."""
    return get_top_n_per_group(
        scores,
        [*keys, "customer_id"],
        [quantize_score("score").desc(), "product_id"],
        n,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return with_running_total(df, keys, order_by, F.lit(1), output_col)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row. ``keys`` must not be null.

    Large inputs are range-partitioned. Each partition computes a local running total and offsets it by the totals
    of the preceding partitions, so no single task has to process an entire large group.
    """
    if not keys:
        return with_running_total(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, value, output_col
        ).drop("_all")
    df, n_rows = materialize_with_count(df)
    n_partitions = limits.count_chunks(n_rows, limits.BLOCK_ROWS.of(df))
    if n_partitions == 1:
        return df.withColumn(output_col, _cumulative_sum(value, keys, order_by))

    partitioned_df = materialize(
        df.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(value).alias("_total")
    )
    offset = _cumulative_sum(F.col("_total"), keys, ["_range"]) - F.col("_total")
    return partitioned_df.join(
        partition_totals.select(*partition_keys, offset.alias("_before")),
        partition_keys,
    ).select(
        *df.columns,
        (F.col("_before") + _cumulative_sum(value, partition_keys, order_by)).alias(
            output_col
        )
    )


def _cumulative_sum(value: Column, keys: Sequence[str], order_by: SortOrder) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)
