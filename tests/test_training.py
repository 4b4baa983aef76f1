"""Tests that models with no unique solution fit the data and predict consistently with their parameters."""

import numpy as np
import pandas as pd
import pytest

from basketrec import limits, models
from basketrec.models import training
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.queries import fitting
from basketrec.session import session_settings
from tests import brute_force
from tests.brute_force import read_splits, rmse


def relative_rmse(
    parameters: pd.DataFrame, train: pd.DataFrame, pairs: pd.DataFrame
) -> float:
    return rmse(brute_force.predict_ratings(parameters, train, pairs), pairs) / rmse(
        train.rating.mean(), pairs
    )


def co_cluster_estimates(ratings: pd.DataFrame) -> pd.Series:
    train = ratings[ratings.split == "train"]

    def get_group_mean(*keys: str) -> np.ndarray:
        means = train.groupby(list(keys)).actual.mean().rename("mean")
        return ratings.join(means, on=list(keys))["mean"].fillna(train.actual.mean())

    customer_bias = get_group_mean("customer_id") - get_group_mean("customer_cluster")
    product_bias = get_group_mean("product_id") - get_group_mean("product_cluster")
    has_clusters = ratings.customer_cluster.notna() & ratings.product_cluster.notna()
    estimates = (
        get_group_mean("customer_cluster", "product_cluster")
        + customer_bias
        + product_bias
    ).where(has_clusters, train.actual.mean())
    return estimates.clip(train.actual.min(), train.actual.max())


@pytest.fixture(scope="module")
def planted():
    """Return synthetic train and holdout ratings where four customer groups each prefer their own product group."""
    rng = np.random.default_rng(0)
    customers, products = np.divmod(np.arange(400 * 80), 80)
    in_group = customers % 4 == products % 4
    all_ratings = pd.DataFrame(
        dict(
            customer_id=customers,
            product_id=products,
            rating=1.0 + 3 * in_group + rng.integers(2, size=in_group.size),
        )
    )
    observed = all_ratings[rng.random(in_group.size) < np.where(in_group, 0.6, 0.05)]
    is_holdout = rng.random(len(observed)) < 0.2
    return observed[~is_holdout], observed[is_holdout]


@pytest.mark.parametrize(
    "query, width, test_ratio",
    [
        (fitting.biased_mf, 100, 0.95),
        (fitting.svd_plus_plus, 20, 0.95),
        (fitting.nmf, 15, 0.99),
    ],
)
def test_factorizations_fit_quantities_and_predict_frequencies(
    query, width, test_ratio, spark, sample_dir
):
    parameters = query(spark, sample_dir).toPandas()
    assert set(parameters.factors.map(len)) == {width}
    assert (np.stack(parameters.factors).min() >= 0) == (query is fitting.nmf)
    train, _ = read_splits(sample_dir)
    assert (
        relative_rmse(parameters[parameters.rating_kind == "quantity"], train, train)
        <= 0.7
    )
    assert (
        relative_rmse(
            parameters[parameters.rating_kind == "frequency1"],
            *read_splits(sample_dir, "frequency1")
        )
        <= test_ratio
    )


def test_sgd_baseline_approximates_serial_sgd(spark, sample_dir):
    train, test = read_splits(sample_dir, "frequency1")
    parameters = fitting.baseline_sgd(spark, sample_dir).toPandas()
    assert (
        relative_rmse(parameters.assign(factors=[[]] * len(parameters)), train, test)
        <= 0.95
    )
    assert parameters.groupby("entity").n_ratings.sum().to_dict() == {
        "customer": len(train),
        "product": len(train),
    }

    serial_biases = dict.fromkeys(zip(parameters.entity, parameters.id), 0.0)
    global_mean = train.rating.mean()
    for epoch in range(20):
        for row in train.sample(frac=1, random_state=epoch).itertuples():
            keys = ("customer", row.customer_id), ("product", row.product_id)
            error = row.rating - global_mean - sum(serial_biases[key] for key in keys)
            for key in keys:
                serial_biases[key] += 0.005 * (error - 0.02 * serial_biases[key])
    assert np.abs(parameters.bias - list(serial_biases.values())).max() < 0.02


@pytest.mark.parametrize(
    "query", [fitting.rank_warp, fitting.rank_bpr, fitting.rank_warp_kos]
)
def test_ranking_models_outperform_popularity_baseline(query, spark, sample_dir):
    train, test = read_splits(sample_dir)
    parameters = query(spark, sample_dir).toPandas()
    assert set(parameters.factors.map(len)) == {10}
    model_metrics = brute_force.mean_ranking_metrics(
        brute_force.score_matrix(parameters, train), test
    )
    assert (
        model_metrics["auc"]
        > brute_force.mean_ranking_metrics(brute_force.popularity_scores(train), test)[
            "auc"
        ]
        + 0.02
    )


def test_co_clustering_reduces_training_error(spark, sample_dir):
    train = (
        fitting.co_clustering(spark, sample_dir)
        .toPandas()
        .query("split == 'train'")
        .assign(rating=lambda pdf: pdf.actual)
    )
    single_cluster_estimates = co_cluster_estimates(
        train.assign(customer_cluster=0, product_cluster=0)
    )
    assert rmse(train.estimate, train) <= 0.95 * rmse(single_cluster_estimates, train)


def test_factorization_recovers_preferences_when_customer_spans_blocks(spark, planted):
    train, holdout = planted
    hot_customer_ratings = pd.DataFrame(
        dict(customer_id=-1, product_id=np.arange(2000), rating=3.0)
    )
    train = pd.concat([train, hot_customer_ratings])
    with session_settings(spark, {limits.BLOCK_ROWS.key: 400}):
        algorithm = models.BiasedFactorization(
            factors=8, epochs=60, learning_rate=0.02, merges=10
        )
        parameters = algorithm.fit(spark.createDataFrame(train)).parameters.toPandas()
    assert relative_rmse(parameters, train, holdout) < 0.75


def test_implicit_factors_use_full_history_when_it_exceeds_block_size(spark):
    history_df = spark.range(60).selectExpr(
        "7L AS customer_id", "id AS product_id", "if(id = 0, 50D, 1D) AS rating"
    )
    with session_settings(spark, {limits.BLOCK_ROWS.key: 10}):
        trials = [
            models.ImplicitFactorization(factors=2, epochs=epochs, reg=0)
            for epochs in (0, 1)
        ]
        parameters_df = models.ImplicitFactorization.fit_trials(
            models.TrainingData.of(history_df), trials
        ).parameters
    product_params = parameters_df.where("entity = 'product'").orderBy("id").toPandas()
    before, after = (
        np.stack(trial_params.implicit_factors)
        for _, trial_params in product_params.groupby("trial")
    )
    assert np.abs(after - before).min() > 1e-5 and np.allclose(
        after - before, (after - before)[0], atol=1e-6
    )
