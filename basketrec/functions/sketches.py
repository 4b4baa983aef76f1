"""Approximate distinct counts using HyperLogLog sketches, which avoid shuffling the raw values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers give a relative standard error of about 0.6%. Low-cardinality counts are nearly exact.
_LG_CONFIG_K = 15


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values into a sketch that can be merged with ``hll_union_agg``."""
    return F.hll_sketch_agg(column, _LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in the sketch."""
    # An unmerged sketch's estimate depends on input order. Union it with itself to remove that dependency.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
