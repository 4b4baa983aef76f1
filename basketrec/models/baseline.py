"""Baseline predictor: the global mean rating plus a customer bias and a product bias."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.frames import union_with_label
from basketrec.kernels import baseline
from basketrec.models.base import FIT_KEYS, Customers, Recommender, TrainingData
from basketrec.models.embeddings import EmbeddingModel, Embeddings, split_by_entity
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import with_row_number
from basketrec.operators.tiles import TileGrid, choose_customer_block_count
from basketrec.workspace import cached, materialize

_TERMS_SCHEMA = "part int, block int, product_ids array<bigint>, terms array<double>"

# Number of blocks that each task sums in the tree aggregation.
_FAN_IN = 8


@dataclass(frozen=True)
class Baseline(Recommender):
    """Biases fitted by ALS (Koren 2010), regularized as if each ID had ``reg_u`` or ``reg_i`` extra zero residuals."""

    sweeps: int = 10
    reg_u: float = 15
    reg_i: float = 10

    name = "baseline_als"

    def __post_init__(self):
        if self.sweeps < 1:
            raise ValueError("sweeps must be at least 1")

    @classmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> "BaselineModel":
        """Fit the biases with one column per trial, so that all trials share each pass over the ratings."""
        solver = _BiasSolver(data, trials)
        is_dense = data.largest("n_products") <= limits.DENSE_PRODUCTS.of(data.ratings)
        products = (
            solver.products_in_one_pass()
            if is_dense
            else solver.products_sweep_by_sweep()
        )

        def unpivot_trials(biases: DataFrame, entity: str) -> DataFrame:
            trial_biases = F.posexplode(F.array(*solver.columns)).alias("trial", "bias")
            return biases.select(
                "part", F.col(f"{entity}_id").alias("id"), "n_ratings", trial_biases
            )

        customers = solver.customers(solver.residuals, products)
        entity_biases = {
            "customer": unpivot_trials(customers, "customer"),
            "product": unpivot_trials(products, "product"),
        }
        return BaselineModel.of(
            data, union_with_label("entity", entity_biases), len(trials)
        )


class _BiasSolver:
    """ALS solver with two strategies for computing the final product biases, from which customer biases are derived."""

    def __init__(self, data: TrainingData, trials: Sequence[Baseline]):
        self.data, self.trials = data, trials
        self.residuals = data.ratings.withColumn(
            "rating", F.col("rating") - data.constant("mean")
        )
        self.columns = [f"bias_{trial_id}" for trial_id in range(len(trials))]

    def products_in_one_pass(self) -> DataFrame:
        """Compute product biases for a small catalogue.

        Tree-aggregates the ``kernels.baseline`` terms, then iterates on them without rereading the ratings.
        """
        penalties = sorted({trial.reg_u for trial in self.trials})
        n_parts = len(self.data.parts)
        n_blocks = choose_customer_block_count(
            self.residuals, self.data.largest("n_ratings"), n_parts
        )
        grid = TileGrid(self.data.n_ratings, part=n_parts, block=n_blocks)
        ratings = grid.placed(self.residuals, block="customer_id")
        terms = grid.run(
            partial(baseline.block_terms, penalties), _TERMS_SCHEMA, ratings=ratings
        )
        while n_blocks > _FAN_IN:
            n_blocks = limits.count_chunks(n_blocks, _FAN_IN)
            grid = TileGrid(grid.rows // _FAN_IN, part=n_parts, block=n_blocks)
            terms = grid.run(
                baseline.added_terms,
                _TERMS_SCHEMA,
                blocks=terms.withColumn("block", F.col("block") % n_blocks),
            )

        trial_params = [
            (trial.sweeps, penalties.index(trial.reg_u), trial.reg_i)
            for trial in self.trials
        ]
        bias_fields = ", ".join(f"{column} double" for column in self.columns)
        schema = f"part int, product_id bigint, n_ratings bigint, {bias_fields}"
        return materialize(
            TileGrid(0, part=n_parts).run(
                partial(baseline.product_biases, trial_params), schema, blocks=terms
            )
        )

    def products_sweep_by_sweep(self) -> DataFrame:
        """Compute product biases for a catalogue of any size, using two joins and two aggregations per iteration."""
        ratings = materialize(self.residuals)
        if self.data.largest("n_products") <= limits.BLOCK_ROWS.of(ratings):
            # Any customer's history fits in one task, so partition by customer once for all iterations.
            ratings = ratings.repartition(
                choose_customer_block_count(ratings, self.data.n_ratings),
                "part",
                "customer_id",
            )
        with cached(ratings):
            df = ratings.withColumns(dict.fromkeys(self.columns, F.lit(0.0)))
            for remaining_iterations in reversed(
                range(max(trial.sweeps for trial in self.trials))
            ):
                products = materialize(
                    self._shrunk_means(
                        df, "product_id", [trial.reg_i for trial in self.trials]
                    )
                )
                customers = self.customers(ratings, products, remaining_iterations)
                df = ratings.join(
                    customers.hint("shuffle_hash"), ["part", "customer_id"]
                )
        return products

    def customers(
        self, ratings: DataFrame, products: DataFrame, remaining_iterations: int = 0
    ) -> DataFrame:
        """Compute customer biases from the product biases.

        Trials with fewer iterations start later so that all finish together. Their customer biases are zero until then.
        """
        df = self.data.product_lookup(products).join(ratings, ["part", "product_id"])
        penalties = [
            trial.reg_u if trial.sweeps > remaining_iterations else None
            for trial in self.trials
        ]
        return self._shrunk_means(df, "customer_id", penalties)

    def _shrunk_means(
        self, df: DataFrame, key: str, penalties: Sequence[float | None]
    ) -> DataFrame:
        def build_bias_expr(column: str, penalty: float | None) -> Column:
            bias_sql = (
                "0D"
                if penalty is None
                else f"sum(rating - {column}) / ({float(penalty)}D + count(*))"
            )
            return F.expr(f"{bias_sql} AS {column}")

        return df.groupBy("part", key).agg(
            F.count("*").alias("n_ratings"),
            *map(build_bias_expr, self.columns, penalties),
        )


@dataclass(frozen=True)
class BaselineModel(EmbeddingModel):
    """A bias-only embedding model with no latent factors."""

    @classmethod
    def of(
        cls, data: TrainingData, biases: DataFrame, n_trials: int
    ) -> "BaselineModel":
        entity_dfs = split_by_entity(
            biases.withColumn("factors", F.array().cast("array<double>"))
        )
        return cls(
            data,
            Embeddings.fitted(*entity_dfs, data, n_trials, 0),
            biases,
            around_mean=True,
        )

    def predict_unseen(self) -> DataFrame:
        """Score unrated pairs by adding their two biases, which needs no tiling.

        Customer biases are joined before the pairs are generated.
        """
        scorer = self.scorer
        pairs = self.data.unseen_pairs(
            details=scorer.customers.selectExpr(
                *FIT_KEYS, "customer_id", "bias AS own_bias"
            )
        )
        products = self.data.product_lookup(
            scorer.products.drop("factors"), scorer.n_trials
        )
        scored = products.join(pairs, [*FIT_KEYS, "product_id"])
        return self.data.with_estimate(
            scored.selectExpr(
                *FIT_KEYS, "customer_id", "product_id", "own_bias + bias AS score"
            )
        )

    def _recommend(self, n: int, customers: Customers) -> DataFrame:
        scorer = self.scorer
        if scorer.n_products > limits.CHUNK_PRODUCTS.of(scorer.products):
            scorer = self._contenders(scorer, n)
        return scorer.top_products(n, self.data.ratings, customers)

    def _contenders(self, scorer: Embeddings, n: int) -> Embeddings:
        """Prune the catalogue to the candidates that could appear in a top-``n`` list.

        All customers share one product ranking, so only ranks up to ``n`` plus the longest history are needed.
        Products whose bias could tie with the cutoff after rounding are also kept.
        """
        max_history = (
            self.data.ratings.groupBy("part", "customer_id")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        ranked = with_row_number(
            scorer.products, FIT_KEYS, [F.desc("bias"), "product_id"], "place"
        )
        cutoffs = (
            ranked.filter(F.col("place") <= n + max_history)
            .groupBy(*FIT_KEYS)
            .agg((F.min("bias") - 2e-9).alias("bar"))
        )
        candidates = (
            Lookup.measured(cutoffs)
            .join(scorer.products, FIT_KEYS)
            .filter("bias >= bar")
            .drop("bar")
        )
        return replace(
            scorer,
            products=candidates,
            n_products=candidates.groupBy(*FIT_KEYS)
            .count()
            .agg(F.max("count"))
            .first()[0],
        )
