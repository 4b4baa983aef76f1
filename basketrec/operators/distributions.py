"""Quantiles, histograms and density curves, computed from value counts to avoid reprocessing duplicate values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import create_local_df
from basketrec.functions.arrays import explode_range
from basketrec.functions.numeric import round_half_even
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import with_running_total
from basketrec.workspace import materialize

QUARTILES = (25, 50, 75)

# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_RADIUS = 12


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct ``value`` per group with its row count as ``weight``."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )


def summarize_value_counts(
    counts: DataFrame, keys: Sequence[str], binned: bool = False
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``low`` and ``high`` per group from value counts.

    If ``binned``, each value is a bin mean with its own ``low``, ``high`` and sum of squared deviations (``squares``).
    """
    value = F.col("value").cast("double")
    weight = F.col("weight")
    means = counts.groupBy(*keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(
        weight * (value - F.col("mean")) ** 2 + (F.col("squares") if binned else 0)
    )
    return (
        Lookup.measured(means)
        .join(counts, keys)
        .groupBy(*keys, "mean")
        .agg(
            F.sum(weight).alias("n"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev"),
            F.min("low" if binned else "value").alias("low"),
            F.max("high" if binned else "value").alias("high"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact, linearly interpolated quartiles per column.

    Quartiles come from cumulative counts of the distinct values, so no task has to collect a whole column.
    """
    keys = ["column_name"]
    values = df.select(*columns).unpivot([], None, "column_name", "value").dropna()
    counts = with_running_total(
        value_counts(values, keys, "value"), keys, ["value"], F.col("weight"), "up_to"
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("up_to") > position, F.col("value")))

    def interpolate_percentile(pct: int) -> Column:
        position = pct / 100 * (F.col("n") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return (lower + (upper - lower) * (position - F.floor(position))).alias(
            f"p{pct}"
        )

    # Safe to broadcast: one row per input column.
    column_stats = F.broadcast(summarize_value_counts(counts, keys))
    summary = (
        counts.join(column_stats, keys)
        .groupBy(*keys, "n", "mean", "stddev", F.col("low").alias("min_value"))
        .agg(*map(interpolate_percentile, QUARTILES), F.max("value").alias("max_value"))
    )
    column_names_df = create_local_df(
        df.sparkSession,
        [{"column_name": column} for column in columns],
        "column_name string",
    )
    return column_names_df.join(summary, keys, "left").fillna({"n": 0})


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = QUARTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per column in one pass with mergeable sketches, within ``relative_error`` of the true rank."""
    probabilities = [pct / 100 for pct in percentiles]
    percentile_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(pct).alias("pct"),
            F.count(column).alias("n"),
            F.percentile_approx(column, probabilities, round(1 / relative_error))[
                index
            ].alias("value"),
        )
        for column in columns
        for index, pct in enumerate(percentiles)
    ]
    return df.agg(F.array(*percentile_structs).alias("rows")).select(F.inline("rows"))


def bin_index(bins: int) -> Column:
    """Return the equal-width bin index of ``value`` between ``low`` and ``high``, or the middle bin if they are equal."""
    position = F.try_divide(
        bins * (F.col("value") - F.col("low")), F.col("high") - F.col("low")
    )
    return F.least(
        F.coalesce(F.floor(round_half_even(position, 9)), F.lit(bins // 2)),
        F.lit(bins - 1),
    ).cast("int")


def compute_histogram(
    df: DataFrame, keys: Sequence[str], column: str, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram per group with bin edges, count ``n`` and ``density``, including empty bins."""
    keys = list(keys)
    counts = materialize(value_counts(df, keys, column))
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = (F.min("value") - padding).alias("low"), (F.max("value") + padding).alias(
        "high"
    )
    ranges = Lookup.measured(
        counts.groupBy(*keys).agg(*bounds, F.sum("weight").alias("total"))
    )
    bin_counts = (
        ranges.join(counts, keys)
        .groupBy(*keys, bin_index(bins).alias("bin"))
        .agg(F.sum("weight").alias("n"))
    )
    all_bins = (
        ranges.frame.withColumn("bin", explode_range(bins))
        .join(bin_counts, [*keys, "bin"], "left")
        .fillna({"n": 0})
    )
    width = (F.col("high") - F.col("low")) / bins
    return all_bins.select(
        *keys,
        "bin",
        (F.col("low") + F.col("bin") * width).alias("lower_edge"),
        (F.col("low") + (F.col("bin") + 1) * width).alias("upper_edge"),
        "n",
        (F.col("n") / width / F.col("total")).alias("density"),
    )


def compute_bandwidths(
    counts: DataFrame, keys: Sequence[str], binned: bool = False
) -> Lookup:
    """Compute each group's summary statistics and kernel ``bandwidth`` (Scott's rule; null if all values are equal)."""
    bandwidth = F.when(
        F.col("low") < F.col("high"), F.col("stddev") * F.pow("n", F.lit(-0.2))
    )
    return Lookup.measured(
        summarize_value_counts(counts, keys, binned).withColumn("bandwidth", bandwidth)
    )


def estimate_kernel_density(
    counts: DataFrame, bandwidths: Lookup, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the Gaussian kernel ``density`` estimate at each ``x`` in ``points``.

    Both ``bandwidths`` and ``points`` must include each group's ``n`` and ``bandwidth``. The axis is split into
    buckets one kernel radius wide, so each value joins only to points in the same or an adjacent bucket.
    """
    keys = list(keys)

    def bucket_index(column: str) -> Column:
        return F.floor(F.col(column) / (_KERNEL_RADIUS * F.col("bandwidth")))

    bucketed_values = bandwidths.join(counts, keys).select(
        *keys, "value", "weight", bucket_index("value").alias("cell")
    )
    bucketed_points = Lookup.measured(
        points.withColumn(
            "cell",
            F.explode(
                F.array(bucket_index("x") - 1, bucket_index("x"), bucket_index("x") + 1)
            ),
        )
    )
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    weighted_kernel = (F.col("weight") * F.exp(-z * z / 2)).alias("mass")
    contributions = bucketed_points.join(bucketed_values, [*keys, "cell"]).select(
        *points.columns, weighted_kernel
    )
    normalizer = F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return (
        contributions.unionByName(points.withColumn("mass", F.lit(0.0)))
        .groupBy(*points.columns)
        .agg((F.sum("mass") / normalizer).alias("density"))
    )


def compute_density_curves(
    df: DataFrame, keys: Sequence[str], column: str, n_points: int = 1000
) -> DataFrame:
    """Compute a density curve per group with at least two distinct values, padded by half its range on each side."""
    counts = materialize(value_counts(df, keys, column))
    bandwidths = compute_bandwidths(counts, keys)
    x = F.col("low") + (F.col("high") - F.col("low")) * (
        2 * F.col("point") / (n_points - 1) - 0.5
    )
    points = (
        bandwidths.frame.dropna()
        .withColumn("point", explode_range(n_points))
        .withColumn("x", x)
    )
    density = F.when(F.col("density") >= 1e-12, F.col("density")).otherwise(0.0)
    kde_df = estimate_kernel_density(counts, bandwidths, points, keys)
    return kde_df.select(*keys, "point", "x", "bandwidth", density.alias("density"))


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], column: str, bins: int = 10
) -> DataFrame:
    """Return each distinct value per group with its ``count``, histogram ``bin`` and kernel ``density``."""
    counts = materialize(value_counts(df, keys, column))
    bandwidths = compute_bandwidths(counts, keys)
    points = bandwidths.join(counts, keys).select(
        *keys,
        F.col("value").alias("x"),
        F.col("weight").alias("count"),
        bin_index(bins).alias("bin"),
        "n",
        "bandwidth",
    )
    kde_df = estimate_kernel_density(counts, bandwidths, points, keys)
    return kde_df.select(*keys, F.col("x").alias("value"), "count", "bin", "density")
