"""Compare the distribution of a model's estimates for unpurchased products with that of its training ratings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_with_label
from basketrec.functions.arrays import explode_range
from basketrec.models.embeddings import EmbeddingModel
from basketrec.operators.distributions import (
    compute_bandwidths,
    estimate_kernel_density,
    value_counts,
)
from basketrec.workspace import materialize

# At this resolution, approximating estimates by their bin mean keeps the error below 0.1% of the kernel's peak.
_BINS_PER_BANDWIDTH = 16


def estimate_density(
    model: EmbeddingModel, n_points: int = 201, points_per_unit: int = 10
) -> DataFrame:
    """Compute kernel density curves starting at 0 for two series: ``train`` (ratings) and ``estimate`` (unseen pairs).

    Unseen pairs are never materialized as rows. A first pass over the score tiles computes their exact moments,
    which determine the bandwidth. A second pass aggregates them into bins much narrower than that bandwidth.
    """
    (summary,) = model.data.parts

    def bin_estimates(bin_width: float) -> DataFrame:
        return model.scorer.binned_scores(
            model.data.ratings, summary.low, summary.high, bin_width
        )

    keys = ["series"]
    rating_counts = value_counts(model.data.ratings, [], "rating")
    rating_bins = rating_counts.withColumns(
        {"squares": F.lit(0.0), "low": F.col("value"), "high": F.col("value")}
    )
    moments = materialize(
        union_with_label(
            "series", {"train": rating_bins, "estimate": bin_estimates(math.inf)}
        )
    )
    curves = compute_bandwidths(moments, keys, binned=True)
    bandwidth = (
        curves.frame.filter(F.col("series") == "estimate")
        .agg(F.max("bandwidth"))
        .first()[0]
        or math.inf
    )

    counts = union_with_label(
        "series",
        {
            "train": rating_counts,
            "estimate": bin_estimates(bandwidth / _BINS_PER_BANDWIDTH),
        },
    )
    points = (
        curves.frame.dropna()
        .withColumn("point", explode_range(n_points))
        .withColumn("x", F.col("point") / points_per_unit)
    )
    return estimate_kernel_density(
        counts.select(*keys, "value", "weight"), curves, points, keys
    ).select(
        "series", "point", "x", F.col("n").alias("n_values"), "bandwidth", "density"
    )
