"""Customer and product embeddings for scoring pairs, scoring full catalogues and ranking known purchases."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.frames import union_all
from basketrec.functions.numeric import dot
from basketrec.kernels import scoring
from basketrec.models.base import (
    FIT_KEYS,
    Customers,
    Model,
    TrainingData,
    ensure_part_column,
    of_customers,
    select_pair_keys,
    explode_trials,
)
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import get_top_n_products
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.operators.tiles import TileGrid, choose_customer_block_count

_PAIR_SCHEMA = "customer_id bigint, product_id bigint"


@dataclass(frozen=True)
class Embeddings:
    """The ``bias`` and latent ``factors`` of every customer and product in each fit.

    A pair's score is the sum of both biases and the dot product of the factor vectors. Sizes are upper bounds per
    fit: ``n_rows`` for the customers and their pairs, ``n_products`` for the catalogue, ``width`` for the factors.
    """

    customers: DataFrame
    products: DataFrame
    n_parts: int
    n_trials: int
    n_rows: int
    n_products: int
    width: int

    @classmethod
    def fitted(
        cls,
        customers: DataFrame,
        products: DataFrame,
        data: TrainingData,
        n_trials: int,
        n_factors: int,
    ):
        sizes = (
            len(data.parts),
            n_trials,
            data.largest("n_ratings"),
            data.largest("n_products"),
            n_factors,
        )
        return cls(
            _select_entity_embeddings(customers, "customer"),
            _select_entity_embeddings(products, "product"),
            *sizes,
        )

    @classmethod
    def stored(
        cls, customer_factors: DataFrame, product_factors: DataFrame, pairs: DataFrame
    ) -> "Embeddings":
        """Build a single fit from its saved factor tables, sized for about as many ratings as ``pairs`` has rows."""
        factor_counts = product_factors.select(F.size("factors").alias("width"))
        sizing_df = union_all(
            [factor_counts, customer_factors.select(), pairs.select()]
        )
        sizes = sizing_df.agg(F.count("*"), F.count("width"), F.max("width")).first()
        fit_cols = dict.fromkeys(FIT_KEYS, F.lit(0))
        entity_dfs = _select_entity_embeddings(
            customer_factors.withColumns(fit_cols), "customer"
        ), _select_entity_embeddings(product_factors.withColumns(fit_cols), "product")
        return cls(*entity_dfs, 1, 1, *[size or 0 for size in sizes])

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score ``pairs`` once per trial, adding ``score`` and ``is_known``. Unknown IDs contribute 0 to the score."""

        def prefix_columns(df: DataFrame, entity: str) -> DataFrame:
            return df.withColumnsRenamed(
                {"bias": f"_{entity}_bias", "factors": f"_{entity}_factors"}
            )

        trial_pairs = explode_trials(ensure_part_column(pairs), self.n_trials)
        products = Lookup.counted(
            prefix_columns(self.products, "product"),
            self._fits * self.n_products,
            self.width,
        )
        # Shuffle each pair only once: the join with the customer embeddings expands it to one row per trial.
        customers = prefix_columns(self.customers, "customer")
        joined = (
            ensure_part_column(pairs)
            .drop("trial")
            .join(customers, ["part", "customer_id"], "left")
        )
        trial_ids = F.when(
            F.col("trial").isNull(), F.lit(list(range(self.n_trials)))
        ).otherwise(F.array("trial"))
        with_customer = joined.withColumn(
            "trial", F.explode(trial_ids) if self.n_trials > 1 else F.lit(0)
        )
        terms = [F.col("_customer_bias"), F.col("_product_bias")]
        if self.width:
            terms.append(dot("_customer_factors", "_product_factors"))
        return products.join(with_customer, [*FIT_KEYS, "product_id"], "left").select(
            *trial_pairs.columns,
            sum(F.coalesce(term, F.lit(0.0)) for term in terms).alias("score"),
            (terms[0].isNotNull() & terms[1].isNotNull()).alias("is_known"),
        )

    def top_products(
        self, n: int, excluded: DataFrame, customers: Customers = None
    ) -> DataFrame:
        """Return each customer's ``n`` highest-scoring products with their ``rank``, omitting ``excluded`` pairs."""
        filtered = replace(self, customers=of_customers(self.customers, customers))
        pairs = of_customers(excluded, customers)
        top_n = filtered._against_catalogue(
            partial(scoring.top_products, n),
            f"{_PAIR_SCHEMA}, score double, rank int",
            pairs,
        )
        return (
            top_n
            if self._grid.axes["chunk"] == 1
            else get_top_n_products(top_n, FIT_KEYS, n)
        )

    def other_products(self, excluded: DataFrame) -> DataFrame:
        """Score every customer-product pair that is not in ``excluded``."""
        return self._against_catalogue(
            scoring.other_products, f"{_PAIR_SCHEMA}, score double", excluded
        )

    def binned_scores(
        self, excluded: DataFrame, low: float, high: float, bin_width: float
    ) -> DataFrame:
        """Clip the ``other_products`` scores to ``[low, high]`` and aggregate them into bins within each task."""
        output_fields = (
            "weight bigint, value double, squares double, low double, high double"
        )
        return self._against_catalogue(
            partial(scoring.binned_scores, low, high, bin_width),
            output_fields,
            excluded,
        )

    def standings(self, pairs: DataFrame) -> DataFrame:
        """Rank each known pair's product against the full catalogue for that customer.

        Out of ``n_products``, ``ahead`` counts those ranked above it and ``beaten`` those it outscores, with ties as 0.5.
        """
        grid = self._grid
        output_fields = (
            f"{_PAIR_SCHEMA}, ahead bigint, beaten double, n_products bigint"
        )
        pairs = select_pair_keys(pairs)
        if grid.axes["chunk"] == 1:
            # Each tile holds the full catalogue, so the kernel can score the pairs itself.
            unscored = pairs.withColumn("score", F.lit(float("nan")))
            packed = grid.packed(
                grid.placed(unscored, block="customer_id"),
                self.n_rows // grid.axes["block"],
            )
            return self._run(scoring.standings, output_fields, packed)
        scored = self.score(pairs).filter("is_known").drop("is_known")
        per_chunk = self._run(
            scoring.standings, output_fields, grid.placed(scored, block="customer_id")
        )
        totals = [F.sum(name).alias(name) for name in ("ahead", "beaten", "n_products")]
        return per_chunk.groupBy(*FIT_KEYS, *PAIR_KEYS).agg(*totals)

    @property
    def _fits(self) -> int:
        return self.n_parts * self.n_trials

    @property
    def _grid(self) -> TileGrid:
        n_chunks = limits.count_chunks(
            self.n_products, limits.CHUNK_PRODUCTS.of(self.products)
        )
        n_blocks = choose_customer_block_count(
            self.customers, self.n_rows, self._fits * n_chunks
        )
        total_rows = self.n_rows * self._fits * n_chunks
        return TileGrid(
            total_rows,
            part=self.n_parts,
            trial=self.n_trials,
            chunk=n_chunks,
            block=n_blocks,
        )

    def _against_catalogue(
        self, kernel: Callable, output_fields: str, excluded: DataFrame
    ) -> DataFrame:
        pairs = self._grid.placed(
            select_pair_keys(excluded), block="customer_id", chunk="product_id"
        )
        return self._run(kernel, output_fields, pairs)

    def _run(self, kernel: Callable, output_fields: str, pairs: DataFrame) -> DataFrame:
        grid = self._grid
        return grid.run(
            kernel,
            f"part int, trial int, {output_fields}",
            customers=grid.placed(self.customers, block="customer_id"),
            products=grid.placed(self.products, chunk="product_id"),
            pairs=pairs,
        )


def split_by_entity(parameters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table keyed by ``entity`` and ``id`` into customer and product DataFrames."""

    def filter_entity(entity: str) -> DataFrame:
        return parameters.filter(F.col("entity") == entity).withColumnRenamed(
            "id", f"{entity}_id"
        )

    return filter_entity("customer"), filter_entity("product")


def _select_entity_embeddings(df: DataFrame, entity: str) -> DataFrame:
    return df.select(*FIT_KEYS, f"{entity}_id", "bias", "factors")


@dataclass(frozen=True)
class EmbeddingModel(Model):
    """A model that scores pairs using embeddings.

    ``parameters`` holds the learned values, keyed by ``entity`` and ``id``. With ``around_mean``, the mean rating is
    added to every score. With ``needs_both``, pairs with an unknown customer or product fall back to the mean rating.
    """

    data: TrainingData
    embeddings: Embeddings
    parameters: DataFrame
    around_mean: bool = False
    needs_both: bool = False

    def predict_unseen(self) -> DataFrame:
        return self.data.with_estimate(self.scorer.other_products(self.data.ratings))

    @property
    def scorer(self) -> Embeddings:
        """Embeddings that produce the full score, including any mean offset, for known customers and products."""
        if not self.around_mean:
            return self.embeddings
        customers = self.embeddings.customers.withColumn(
            "bias", self.data.constant("mean") + F.col("bias")
        )
        return replace(self.embeddings, customers=customers)

    def _recommend(self, n: int, customers: Customers) -> DataFrame:
        return self.scorer.top_products(n, self.data.ratings, customers)

    def _score(self, pairs: DataFrame) -> DataFrame:
        mean = self.data.constant("mean")
        needs_fallback = F.lit(self.needs_both) & ~F.col("is_known")
        score = mean + F.col("score") if self.around_mean else F.col("score")
        return self.embeddings.score(pairs).withColumns(
            {
                "score": F.when(needs_fallback, mean).otherwise(score),
                "was_impossible": needs_fallback,
            }
        )
