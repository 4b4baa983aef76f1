"""User-based k-nearest-neighbour collaborative filtering (Herlocker et al. 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.kernels.neighbours import AverageSpec
from basketrec.models.base import (
    Customers,
    Model,
    Recommender,
    TrainingData,
    group_by_algorithm,
    of_customers,
    select_pair_keys,
    explode_trials,
    trial_setting,
)
from basketrec.models.baseline import Baseline
from basketrec.models.factorization import GradientBaseline
from basketrec.models.neighbour_search import (
    CUSTOMER_KEYS,
    NeighbourSearch,
    build_search_spec,
)
from basketrec.operators.splitting import PAIR_KEYS

CENTRINGS = ("basic", "means", "zscore", "baseline")

_PRODUCT_KEYS = ["part", "product_id"]


@dataclass(frozen=True)
class Neighbours(Recommender):
    """Predicts the similarity-weighted mean over a customer's ``k`` nearest neighbours *among the product's raters*.

    ``centring`` selects what is averaged: the raw ratings (``basic``), their deviations from each rater's mean
    (``means``), their per-rater z-scores (``zscore``), or their residuals from the ``baseline`` estimate.
    A neighbour must share at least ``min_support`` products and reach ``min_similarity``.
    """

    centring: str = "basic"
    k: int = 40
    similarity: str = "msd"
    min_support: int = 1
    min_similarity: float = 0.0
    baseline: Baseline | GradientBaseline = Baseline()

    def __post_init__(self):
        build_search_spec(self.similarity, self.min_support)
        if self.centring not in CENTRINGS:
            raise ValueError(
                f"unknown centring {self.centring!r}; use one of {', '.join(CENTRINGS)}"
            )

    @property
    def name(self) -> str:
        return f"knn_{self.centring}"

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> "NeighbourModel":
        """Fit all trials with one shared customer comparison. Trials with the same search spec also share neighbours."""
        trial_searches = [
            build_search_spec(trial.similarity, trial.min_support, trial.min_similarity)
            for trial in trials
        ]
        trial_centrings = [
            trial.baseline if trial.centring == "baseline" else trial.centring
            for trial in trials
        ]
        searches = list(dict.fromkeys(trial_searches))
        centrings = list(dict.fromkeys(trial_centrings))
        averages = [
            AverageSpec(searches.index(search), trial.k, centrings.index(centring))
            for trial, search, centring in zip(trials, trial_searches, trial_centrings)
        ]
        centring_params = _CentringParams(data, centrings)
        depth = max(trial.k for trial in trials)
        shard_ratings = limits.SHARD_RATINGS.of(data.ratings)
        search = NeighbourSearch(
            data, centring_params.standardised_ratings(), searches, depth, shard_ratings
        )
        return NeighbourModel(data, centring_params, search, averages, trials)


class _CentringParams:
    """Offsets and scales such that ``rating = customer offset + product offset + customer scale * value``.

    ``customers`` and ``products`` store them as arrays with one element per centring.
    """

    def __init__(self, data: TrainingData, centrings: Sequence[str | Recommender]):
        self.data, self.count = data, len(centrings)
        mean = data.constant("mean")
        stddev = data.constant("stddev")
        customer_stddev = F.when(
            F.min("rating") < F.max("rating"), F.stddev_pop("rating")
        ).otherwise(stddev)
        customers = data.ratings.groupBy(*CUSTOMER_KEYS).agg(
            F.avg("rating").alias("mean"), customer_stddev.alias("spread")
        )
        products = data.ids("product")

        baselines = {
            i: centring
            for i, centring in enumerate(centrings)
            if isinstance(centring, Recommender)
        }
        for algorithm, batch in group_by_algorithm(baselines).items():
            embeddings = algorithm.fit_trials(data, list(batch.values())).embeddings
            biases = [
                F.expr(f"max(bias) FILTER (WHERE trial = {trial}) AS bias_{i}")
                for trial, i in enumerate(batch)
            ]
            customers = customers.join(
                embeddings.customers.groupBy(*CUSTOMER_KEYS).agg(*biases), CUSTOMER_KEYS
            )
            products = products.join(
                embeddings.products.groupBy(*_PRODUCT_KEYS).agg(*biases), _PRODUCT_KEYS
            )

        def build_centring_terms(
            i: int, centring: str | Recommender
        ) -> tuple[Column, Column, Column]:
            if isinstance(centring, Recommender):
                return mean + F.col(f"bias_{i}"), F.lit(1.0), F.col(f"bias_{i}")
            offset = mean if centring == "basic" else F.col("mean")
            return (
                offset,
                F.col("spread") if centring == "zscore" else F.lit(1.0),
                F.lit(0.0),
            )

        offsets, scales, product_offsets = (
            F.array(*terms)
            for terms in zip(*map(build_centring_terms, range(self.count), centrings))
        )
        self.customers = customers.select(
            *CUSTOMER_KEYS, offsets.alias("customer_offsets"), scales.alias("scales")
        )
        products = products.select(
            *_PRODUCT_KEYS, product_offsets.alias("product_offsets")
        )
        self.products = data.product_lookup(products, array_length=self.count)

    def attach(self, pairs: DataFrame) -> DataFrame:
        return self.products.join(pairs, _PRODUCT_KEYS, "left").join(
            self.customers, CUSTOMER_KEYS, "left"
        )

    def standardised_ratings(self) -> DataFrame:
        values_sql = ", ".join(
            f"coalesce(try_divide(rating - customer_offsets[{i}] - product_offsets[{i}], scales[{i}]), 0D)"
            for i in range(self.count)
        )
        return self.attach(self.data.ratings).selectExpr(
            *self.data.ratings.columns, f"array({values_sql}) AS values"
        )


@dataclass(frozen=True)
class NeighbourModel(Model):
    """Fitted k-NN model. Neighbours depend on the customer-product pair, so they are found at scoring time, not stored."""

    data: TrainingData
    centres: _CentringParams
    search: NeighbourSearch
    averages: Sequence[AverageSpec]
    trials: Sequence[Neighbours]

    def _score(self, pairs: DataFrame) -> DataFrame:
        shifts = self.search.weighted_means(
            select_pair_keys(pairs).distinct(), self.averages
        )
        shifts = shifts.withColumnsRenamed({"shifts": "_shifts", "counts": "_counts"})
        trial_pairs = explode_trials(
            self.centres.attach(pairs).join(shifts, ["part", *PAIR_KEYS], "left"),
            len(self.trials),
        )

        mean = self.data.constant("mean")
        centring = trial_setting(self.trials, "centring")
        centring_index = trial_setting(self.averages, "value")
        is_cold_start = (
            F.col("customer_offsets").isNull() | F.col("product_offsets").isNull()
        )
        n_neighbours = F.coalesce(F.col("_counts")[F.col("trial")], F.lit(0))
        needs_fallback = F.when(centring == "basic", n_neighbours == 0).otherwise(
            is_cold_start & (centring != "baseline")
        )
        score = (
            F.coalesce(F.col("customer_offsets")[centring_index], mean)
            + F.coalesce(F.col("product_offsets")[centring_index], F.lit(0.0))
            + F.coalesce(
                F.col("scales")[centring_index] * F.col("_shifts")[F.col("trial")],
                F.lit(0.0),
            )
        )
        return trial_pairs.select(
            *pairs.columns,
            "trial",
            F.when(needs_fallback, mean).otherwise(score).alias("score"),
            n_neighbours.alias("n_neighbours"),
            needs_fallback.alias("was_impossible"),
        )

    def _recommend(self, n: int, customers: Customers) -> DataFrame:
        inputs = dict(
            customers=of_customers(self.centres.customers, customers),
            products=self.centres.products.frame,
        )
        if self.search.lists_by_product:
            return self.search.top_products_by_chunk(
                self.averages, n, self._score, **inputs
            )
        return self.search.top_products(
            self.averages,
            n,
            history=of_customers(self.data.ratings, customers),
            **inputs,
        )
