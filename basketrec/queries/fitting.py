"""Queries that fit models and return their parameters, predictions and error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec import models
from basketrec.models import diagnostics
from basketrec.models.base import union_as_parts
from basketrec.models.embeddings import EmbeddingModel, split_by_entity
from basketrec.operators.accuracy import rating_error
from basketrec.operators.ratings import (
    FREQUENCY1,
    QUANTITY,
    filter_by_kind,
    get_train_test_ratings,
    get_rating_triples,
)
from basketrec.operators.splitting import (
    PAIR_KEYS,
    TEST,
    TRAIN,
    get_keys_in_both_splits,
)
from basketrec.sources.tables import Tables

_FACTORISED_KINDS = (QUANTITY, FREQUENCY1)


def normal_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating at random, as a control that other models should outperform."""
    train, test = get_train_test_ratings(Tables(spark, data_dir).ratings)
    predictions = models.NormalPredictor().fit(train).transform(test)
    return predictions.select(
        *PAIR_KEYS, _actual_rating(), "train_mean", "train_stddev", "score", "estimate"
    )


def baseline_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product biases to the quantity ratings with ten ALS iterations."""
    parameters = _fit_model_parameters(spark, data_dir, models.Baseline(), [QUANTITY])
    return parameters.select("entity", "id", "n_ratings", "bias", "global_mean")


def baseline_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product biases to the invoice frequency ratings with gradient descent."""
    parameters = _fit_model_parameters(
        spark, data_dir, models.GradientBaseline(), [FREQUENCY1]
    )
    return parameters.select("entity", "id", "n_ratings", "bias", "global_mean")


def biased_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit biases and 100 latent factors per customer and product, for quantity and invoice frequency ratings."""
    parameters = _fit_model_parameters(
        spark, data_dir, models.BiasedFactorization(), _FACTORISED_KINDS
    )
    return parameters.select(
        "rating_kind", "entity", "id", "global_mean", "bias", "factors"
    )


def svd_plus_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit biases, 20 latent factors and implicit product factors, for quantity and invoice frequency ratings."""
    parameters = _fit_model_parameters(
        spark, data_dir, models.ImplicitFactorization(), _FACTORISED_KINDS
    )
    return parameters.select(
        "rating_kind",
        "entity",
        "id",
        "global_mean",
        "bias",
        "factors",
        "implicit_factors",
    )


def nmf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 15 non-negative factors per customer and product, for quantity and invoice frequency ratings."""
    parameters = _fit_model_parameters(
        spark, data_dir, models.NonNegativeFactorization(), _FACTORISED_KINDS
    )
    return parameters.select("rating_kind", "entity", "id", "global_mean", "factors")


def rank_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ranking embeddings with WARP loss."""
    return _fit_ranking_embeddings(spark, data_dir, "warp")


def rank_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ranking embeddings with BPR loss."""
    return _fit_ranking_embeddings(spark, data_dir, "bpr")


def rank_warp_kos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ranking embeddings with k-OS WARP loss, using each customer's fifth-ranked sampled purchase."""
    return _fit_ranking_embeddings(spark, data_dir, "warp_kos")


def co_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice frequency rating with its customer cluster, product cluster and prediction."""
    ratings = Tables(spark, data_dir).ratings
    model = models.CoClustering().fit(get_rating_triples(ratings, FREQUENCY1))
    customers, products = split_by_entity(model.parameters)
    product_clusters = model.data.product_lookup(
        products.selectExpr("product_id", "cluster AS product_cluster")
    )
    return (
        model.transform(
            product_clusters.join(
                filter_by_kind(ratings, FREQUENCY1), "product_id", "left"
            )
        )
        .join(
            customers.selectExpr("customer_id", "cluster AS customer_cluster"),
            "customer_id",
            "left",
        )
        .select(
            "split",
            *PAIR_KEYS,
            _actual_rating(),
            "customer_cluster",
            "product_cluster",
            "estimate"
        )
    )


def predict_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions for all unseen pairs, using the mean rating as a placeholder for ``actual``."""
    model = models.Baseline().fit(get_rating_triples(Tables(spark, data_dir).ratings))
    return model.predict_unseen().select(
        *PAIR_KEYS, model.data.constant("mean").alias("actual"), "estimate"
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test quantities with the baseline, flagging pairs whose customer and product both occur in train."""
    train, test = get_train_test_ratings(Tables(spark, data_dir).ratings)
    return (
        models.Baseline()
        .fit(train)
        .transform(test)
        .select(*PAIR_KEYS, _actual_rating(), "estimate", "is_known")
    )


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's test error for each rating kind, fitting all kinds in the same iterations."""
    ratings = Tables(spark, data_dir).ratings
    kinds = sorted(
        row.rating_kind
        for row in get_keys_in_both_splits(ratings, "rating_kind").collect()
    )
    kind_position = F.array_position(
        F.lit(kinds).cast("array<string>"), F.col("rating_kind")
    )
    indexed_ratings = ratings.filter(kind_position > 0).withColumn(
        "part", (kind_position - 1).cast("int")
    )
    train, test = (
        indexed_ratings.filter(F.col("split") == split) for split in (TRAIN, TEST)
    )
    counts = F.count("*").alias("n_test"), F.count_if(~F.col("is_known")).alias(
        "n_unknown"
    )
    return rating_error(
        models.Baseline().fit(train).transform(test), ["rating_kind"], *counts
    )


def estimate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of the train quantities and of the baseline's predictions for all unseen pairs."""
    return diagnostics.estimate_density(
        models.Baseline().fit(get_rating_triples(Tables(spark, data_dir).ratings))
    )


def _actual_rating() -> Column:
    return F.col("rating").alias("actual")


def _fit_model_parameters(
    spark: SparkSession,
    data_dir: str,
    recommender: models.Recommender,
    kinds: Sequence[str],
) -> DataFrame:
    ratings = Tables(spark, data_dir).ratings
    model: EmbeddingModel = recommender.fit(
        union_as_parts([get_rating_triples(ratings, kind) for kind in kinds])
    )
    extra_columns = {
        "rating_kind": F.lit(list(kinds))[F.col("part")],
        "global_mean": model.data.constant("mean"),
    }
    return model.parameters.withColumns(extra_columns)


def _fit_ranking_embeddings(spark: SparkSession, data_dir: str, loss: str) -> DataFrame:
    parameters = _fit_model_parameters(
        spark, data_dir, models.PairwiseRanker(loss), [QUANTITY]
    )
    return parameters.select("entity", "id", "bias", "factors")
