"""Helpers for building and transforming array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_range(count: int | Column) -> Column:
    """Explode each row into ``count`` rows, indexed from 0."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def collect_sorted(sort_col: str, *columns: str) -> Column:
    """Aggregate a group's rows into an array of ``(sort_col, *columns)`` structs, sorted ascending."""
    return F.sort_array(F.collect_list(F.struct(sort_col, *columns)))


def coalesce_to_empty_array(column: str | Column) -> Column:
    return F.coalesce(column, F.array())


def intersect_sorted(left: str | Column, right: str | Column) -> Column:
    """Return the distinct elements common to both arrays, sorted ascending."""
    return F.sort_array(F.array_intersect(left, right))
