"""Tests that rows fan out, per trial or per neighbour rating, only after the shuffle."""

import pytest

from basketrec import models
from basketrec.session import session_settings

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def data(spark):
    """Yield training data for 200 customers, each with about 20 ratings spread across partitions."""
    ids_df = spark.range(12_000, numPartitions=8).filter("pmod(hash(id), 3) = 0")
    columns = (
        "id % 200 AS customer_id",
        "id div 200 AS product_id",
        "1D + id % 7 AS rating",
    )
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        yield models.TrainingData.of(ids_df.selectExpr(*columns))


def get_shuffle_stats(df) -> list[tuple[int, int]]:
    """Execute ``df`` and return (records written, partition count) for each shuffle in its plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    stats = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
    return stats


def test_factorization_shuffles_each_pair_once_across_trials(data):
    trials = [models.BiasedFactorization(2, epochs=1, seed=seed) for seed in range(4)]
    scored_df = models.BiasedFactorization.fit_trials(data, trials).transform(
        data.ratings
    )
    assert (
        max(get_shuffle_stats(scored_df))[0] == data.n_ratings
        and scored_df.count() == 4 * data.n_ratings
    )


def test_neighbour_model_shuffles_each_pair_once_across_trials(data):
    scored_df = models.Neighbours.fit_trials(
        data, [models.Neighbours(k=k) for k in range(1, 10)]
    ).transform(data.ratings)
    assert max(get_shuffle_stats(scored_df))[0] < 3 * data.n_ratings


def test_implicit_factor_sums_are_not_shuffled(data):
    trials = [models.ImplicitFactorization(2, epochs=1, seed=seed) for seed in range(6)]
    customer_embeddings_df = models.ImplicitFactorization.fit_trials(
        data, trials
    ).embeddings.customers
    assert max(get_shuffle_stats(customer_embeddings_df))[0] <= data.n_ratings
