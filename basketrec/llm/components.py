"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.operators.joins import Lookup
from basketrec.workspace import materialize_with_count, materialize_observed


def connected_components(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return each non-root ``node`` with its ``root`` (the smallest node in its component), and the row count.

    ``pairs`` is an edge list with two numeric columns. The edge count never grows, the number of iterations is
    logarithmic in the size of the largest component, and no step collects a node's neighbours in a single task.
    """
    endpoints = F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias(
        "low"
    )
    edges, n_edges = materialize_with_count(
        pairs.select(*endpoints).filter("high != low").distinct()
    )
    changed = n_edges > 0
    while changed:
        next_edges = _small_star(_large_star(edges, n_edges), n_edges)
        edges, metrics = materialize_observed(
            next_edges, count=F.count("*"), moving=F.bool_or("moved")
        )
        n_edges = metrics["count"]
        changed = metrics["moving"]
    return edges.selectExpr("high AS node", "low AS root"), n_edges


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = Lookup.counted(min_neighbours, n_edges).join(
        edges.selectExpr("high", "low AS node"), "node", "left"
    )
    return joined.selectExpr(
        "high", "coalesce(smallest, node) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = Lookup.counted(min_neighbours, n_edges).join(edges, "high")
    rewired = joined.selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
