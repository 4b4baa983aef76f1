"""Tests for in-place training, where customer state stays in its block, and scoring that shuffles each pair once."""

from dataclasses import asdict
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from basketrec import limits, models
from basketrec.kernels import factorization
from basketrec.kernels.training import CUSTOMER, RatingBlock
from basketrec.models import training
from basketrec.session import session_settings
from tests.support import collect_sorted_rows


@pytest.fixture
def data(spark):
    ids_df = spark.range(6000).filter(
        "pmod(hash(id), 3) = 0 AND (id % 20 > 0 OR id < 200)"
    )
    columns = (
        "int(id div 3000) AS part",
        "id div 20 AS customer_id",
        "id % 20 AS product_id",
        "1D + id % 7 AS rating",
    )
    return models.TrainingData.of(ids_df.selectExpr(*columns))


def test_bias_learner_matches_factor_learner_without_factors():
    rng = np.random.default_rng(0)
    settings = SimpleNamespace(**asdict(models.GradientBaseline()))
    block = RatingBlock(
        rng.integers(300, size=5000),
        rng.integers(20, size=5000),
        rng.random(5000, np.float32),
    )
    factor_result, bias_result = (
        learner_cls(settings, 0.5).learn(
            block, [np.zeros((300, 1)), np.zeros((20, 1))], 3, np.random.default_rng(1)
        )
        for learner_cls in (factorization.FactorLearner, factorization.BiasLearner)
    )
    assert all(
        np.array_equal(factor_result[entity], bias_result[entity])
        for entity in factor_result
    )


def test_in_place_training_materializes_blocks_periodically_without_changing_model(
    spark, data
):
    algorithm = models.BiasedFactorization(3, epochs=5)
    materialized_columns = []
    original_materialize = training.materialize_observed

    def spy_materialize(df, **aggregates):
        materialized_columns.append(df.columns)
        return original_materialize(df, **aggregates)

    with session_settings(spark, {limits.BLOCK_ROWS.key: 500}):
        with patch.object(training, "materialize_observed", spy_materialize):
            in_place_params = collect_sorted_rows(algorithm.fit(data).parameters)
        assert sum("state" in columns for columns in materialized_columns) == 2
        with patch.object(training, "_stays_in_place", return_value=False):
            assert in_place_params == collect_sorted_rows(
                algorithm.fit(data).parameters
            )
