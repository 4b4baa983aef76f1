"""Accuracy metrics for model scores on held-out ratings."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.numeric import round_half_even
from basketrec.operators.lists import LIST_SIZE
from basketrec.workspace import materialize_observed

log = logging.getLogger(__name__)


def rating_error(
    predictions: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute any ``extra_aggs``, then ``rmse`` and ``mae`` of ``estimate`` against ``rating``, per group."""
    error = F.col("estimate") - F.col("rating")
    return predictions.groupBy(*keys).agg(
        *extra_aggs,
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae")
    )


def filter_positives(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating") > 0)


def ranking_quality(
    positive_ranks: DataFrame, keys: Sequence[str] = (), k: int = LIST_SIZE
) -> DataFrame:
    """Compute precision@k, recall@k and AUC per customer from the ranks of their positives among all products.

    Comparisons among ``p`` positives always account for ``p(p-1)/2`` pairwise wins, which are subtracted to leave
    only wins over negatives (all other products). ``auc`` is null for a customer with no negatives.
    """
    n_positives = F.count("*")
    n_matches = F.count_if(F.col("ahead") < k)
    n_negatives = F.max("n_products") - n_positives
    concordant_pairs = F.sum("beaten") - n_positives * (n_positives - 1) / 2
    return positive_ranks.groupBy(*keys, "customer_id").agg(
        n_positives.alias("n_positives"),
        n_negatives.alias("n_others"),
        n_matches.alias("n_matches"),
        (n_matches / k).alias("precision_at_k"),
        (n_matches / n_positives).alias("recall_at_k"),
        F.try_divide(concordant_pairs, n_positives * n_negatives).alias("auc"),
    )


def mean_ranking_quality(
    metrics_df: DataFrame, keys: Sequence[str] = (), recall_decimals: int | None = None
) -> DataFrame:
    """Average ``auc``, ``precision`` and ``recall`` over customers, optionally rounding each recall first."""
    recall = (
        F.col("recall_at_k")
        if recall_decimals is None
        else round_half_even(F.col("recall_at_k"), recall_decimals)
    )
    return metrics_df.groupBy(*keys).agg(
        F.count("*").alias("n_customers"),
        F.avg("auc").alias("auc"),
        F.avg("precision_at_k").alias("precision"),
        F.avg(recall).alias("recall"),
    )


def log_metric_means(metrics_df: DataFrame, *metrics: str) -> DataFrame:
    """Materialize ``metrics_df`` and log the mean of each metric across customers."""
    metrics_df, means = materialize_observed(
        metrics_df, **{metric: F.avg(metric) for metric in metrics}
    )
    log.info("means over the customers: %s", means)
    return metrics_df


def metric_distribution(metrics_df: DataFrame) -> DataFrame:
    """Count customers by precision and by recall, each rounded to a whole percentage."""
    precision_recall = metrics_df.select(
        F.col("precision_at_k").alias("precision"), F.col("recall_at_k").alias("recall")
    )
    pct = F.rint(F.col("share") * 100).cast("int").alias("pct")
    return (
        precision_recall.unpivot([], None, "metric", "share")
        .groupBy("metric", pct)
        .agg(F.count("*").alias("n_customers"))
    )
