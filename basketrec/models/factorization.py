"""Rating models that minimize squared error on the observed ratings.

``reg`` is the L2 penalty per rating. ``merges`` is the minimum number of times the blocks in ``models.training``
synchronize their parameters. More merges approximate serial gradient descent better, but each costs two shuffles.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.kernels.factorization import (
    BiasLearner,
    FactorLearner,
    ImplicitFactorLearner,
)
from basketrec.kernels.non_negative import NonNegativeLearner
from basketrec.models.base import (
    FIT_KEYS,
    PartSummary,
    Recommender,
    Restorable,
    TrainingData,
    UnsuitableRatings,
    explode_trials,
    trial_setting,
)
from basketrec.models.baseline import BaselineModel
from basketrec.models.embeddings import EmbeddingModel, Embeddings, split_by_entity
from basketrec.models.training import train
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.operators.tiles import choose_customer_block_count


def _descend(
    data: TrainingData, trials: Sequence, learner_cls: type[FactorLearner]
) -> DataFrame:
    """Train by gradient descent and split each ID's vector into ``bias``, ``factors`` and the remainder, ``rest``."""
    vectors = train(data, trials, learner_cls)
    n_factors = trial_setting(trials, "factors")
    return vectors.select(
        *FIT_KEYS,
        "entity",
        "id",
        F.col("vector")[0].alias("bias"),
        F.slice("vector", 2, n_factors).alias("factors"),
        F.slice("vector", n_factors + 2, n_factors).alias("rest"),
    )


def _build_embeddings(
    customers: DataFrame, products: DataFrame, data: TrainingData, trials: Sequence
) -> Embeddings:
    return Embeddings.fitted(
        customers, products, data, len(trials), max(trial.factors for trial in trials)
    )


@dataclass(frozen=True)
class GradientBaseline(Recommender):
    """The bias baseline, fitted by gradient descent instead of ALS."""

    epochs: int = 20
    learning_rate: float = 0.005
    reg: float = 0.02
    merges: int = 4
    seed: int = 0
    factors: int = field(default=0, init=False)

    name = "baseline_sgd"

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> BaselineModel:
        biases = _descend(data, trials, BiasLearner).drop("factors", "rest")
        entity_ids = data.ratings.select(
            "part", *[F.col(key).alias(key.removesuffix("_id")) for key in PAIR_KEYS]
        )
        counts = (
            entity_ids.unpivot("part", None, "entity", "id")
            .groupBy("part", "entity", "id")
            .count()
        )
        biases_with_counts = biases.join(
            counts.withColumnRenamed("count", "n_ratings"), ["part", "entity", "id"]
        )
        return BaselineModel.of(data, biases_with_counts, len(trials))


@dataclass(frozen=True)
class BiasedFactorization(Restorable):
    """Biased matrix factorization (Koren, Bell and Volinsky 2009): mean rating + both biases + factor dot product."""

    factors: int = 100
    epochs: int = 20
    learning_rate: float = 0.005
    reg: float = 0.02
    merges: int = 6
    seed: int = 0

    name = "biased_mf"

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> EmbeddingModel:
        return cls.restore(
            data, trials, _descend(data, trials, FactorLearner).drop("rest")
        )

    @classmethod
    def restore(
        cls, data: TrainingData, trials: Sequence[Self], parameters: DataFrame
    ) -> EmbeddingModel:
        return EmbeddingModel(
            data,
            _build_embeddings(*split_by_entity(parameters), data, trials),
            parameters,
            around_mean=True,
        )


@dataclass(frozen=True)
class ImplicitFactorization(Recommender):
    """SVD++ (Koren 2008): customer factors also include implicit feedback from purchases, regardless of rating."""

    factors: int = 20
    epochs: int = 20
    learning_rate: float = 0.007
    reg: float = 0.02
    merges: int = 6
    seed: int = 0

    name = "svd_plus_plus"

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> EmbeddingModel:
        implicit_col = F.when(F.col("entity") == "product", F.col("rest"))
        parameters = (
            _descend(data, trials, ImplicitFactorLearner)
            .withColumn("implicit_factors", implicit_col)
            .drop("rest")
        )
        customers, products = split_by_entity(parameters)

        n_factors = max(trial.factors for trial in trials)
        customer_keys = [*FIT_KEYS, "customer_id"]
        lookup = data.product_lookup(
            products.select(*FIT_KEYS, "product_id", "implicit_factors"),
            len(trials),
            n_factors,
        )
        sums_sql = ", ".join(
            f"sum(get(implicit_factors, {i})) / sqrt(count(*))"
            for i in range(n_factors)
        )
        n_blocks = choose_customer_block_count(data.ratings, data.n_ratings)
        partitioned_ratings = data.ratings.repartition(n_blocks, "part", "customer_id")
        histories = lookup.join(
            explode_trials(partitioned_ratings, len(trials)), [*FIT_KEYS, "product_id"]
        )
        implicit_feedback = histories.groupBy(*customer_keys).agg(
            F.expr(f"array({sums_sql})").alias("added")
        )
        combined_factors = F.transform(
            "factors", lambda factor, i: factor + F.col("added")[i]
        )
        customer_embeddings = customers.join(
            implicit_feedback, customer_keys
        ).withColumn("factors", combined_factors)
        return EmbeddingModel(
            data,
            _build_embeddings(customer_embeddings, products, data, trials),
            parameters,
            around_mean=True,
        )


@dataclass(frozen=True)
class NonNegativeFactorization(Recommender):
    """Non-negative matrix factorization (NMF). Each epoch solves for all customer factors, then all product factors.

    Training converges when an epoch's relative decrease in regularized loss falls below ``tolerance``.
    """

    factors: int = 15
    epochs: int = 50
    reg: float = 0.06
    tolerance: float = 1e-4
    seed: int = 0

    name = "nmf"

    @classmethod
    def suits(cls, summary: PartSummary) -> bool:
        return not summary.n_ratings or summary.low >= 0

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> EmbeddingModel:
        if not all(map(cls.suits, data.parts)):
            raise UnsuitableRatings("non-negative factors cannot fit negative ratings")
        max_epochs = max(1, *[trial.epochs for trial in trials])
        converged = F.col("vector")[0] == 0
        vectors = train(data, trials, NonNegativeLearner, max_epochs, until=converged)
        parameters = vectors.withColumnRenamed("vector", "factors")
        embeddings = _build_embeddings(
            *split_by_entity(parameters.withColumn("bias", F.lit(0.0))), data, trials
        )
        return EmbeddingModel(data, embeddings, parameters, needs_both=True)
