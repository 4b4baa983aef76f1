"""Base classes and shared helpers for recommenders.

Cross-validation and hyperparameter search need hundreds of fits, and the overhead of one Spark job per fit and
epoch would dominate the runtime. Every model is therefore a batch of fits trained in the same jobs. A fit is keyed
by ``part``, an independent set of ratings such as a fold or a rating type, and ``trial``, a hyperparameter
configuration. Calling ``fit`` on a single set of ratings produces a batch with only part 0 and trial 0.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.frames import union_all
from basketrec.functions.arrays import explode_range, coalesce_to_empty_array
from basketrec.functions.hashing import hash_bucket
from basketrec.functions.numeric import is_finite
from basketrec.operators.cleaning import all_not_null
from basketrec.operators.joins import Lookup
from basketrec.operators.lists import LIST_SIZE
from basketrec.operators.ordering import get_top_n_products
from basketrec.schemas import DOUBLE, INT, LONG, enforce_schema, build_schema

FIT_KEYS = ["part", "trial"]

# Customer filter: a single ID, a sequence of IDs, a DataFrame with ``customer_id``, or None for all customers.
Customers = int | Sequence[int] | DataFrame | None

_TRAINING_RATINGS_SCHEMA = build_schema(
    part=INT, customer_id=LONG, product_id=LONG, rating=DOUBLE
)


class UnsuitableRatings(ValueError):
    """Raised when an algorithm cannot be fitted to the given ratings."""


def ensure_part_column(df: DataFrame) -> DataFrame:
    """Add a ``part`` column set to 0 if ``df`` does not already have one."""
    return df if "part" in df.columns else df.withColumn("part", F.lit(0))


def select_pair_keys(pairs: DataFrame) -> DataFrame:
    """Select the part, customer and product keys, dropping rows where any of them is null."""
    return (
        ensure_part_column(pairs).select("part", "customer_id", "product_id").dropna()
    )


def union_as_parts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames, setting ``part`` to each one's index in ``dfs``."""
    return union_all(df.withColumn("part", F.lit(part)) for part, df in enumerate(dfs))


def explode_trials(df: DataFrame, n_trials: int) -> DataFrame:
    """Replicate each row once per trial, adding a ``trial`` column."""
    return df.withColumn("trial", explode_range(n_trials) if n_trials > 1 else F.lit(0))


def trial_setting(trials: Sequence, name: str) -> Column:
    """Return a column with the value of hyperparameter ``name`` for each row's trial."""
    return F.lit([getattr(trial, name) for trial in trials])[F.col("trial")]


def of_customers(df: DataFrame, customers: Customers) -> DataFrame:
    if customers is None:
        return df
    if isinstance(customers, DataFrame):
        return df.join(customers.select("customer_id"), "customer_id", "left_semi")
    return df.filter(
        F.col("customer_id").isin(
            [customers] if isinstance(customers, int) else list(customers)
        )
    )


@dataclass(frozen=True)
class PartSummary:
    n_ratings: int = 0
    n_products: int = 0
    mean: float | None = None
    stddev: float | None = None
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class TrainingData:
    """Ratings with one row per part, customer and product, plus summary statistics for each part."""

    ratings: DataFrame
    parts: tuple[PartSummary, ...]

    @classmethod
    def of(cls, ratings: "DataFrame | TrainingData") -> "TrainingData":
        """Validate and summarize ``ratings``. Materialize expensive inputs first, as models read them several times."""
        if isinstance(ratings, TrainingData):
            return ratings
        ratings = enforce_schema(
            ensure_part_column(ratings), _TRAINING_RATINGS_SCHEMA, "ratings"
        )
        summary_rows = (
            ratings.groupBy("part")
            .agg(
                F.count("*"),
                F.count_distinct("product_id"),
                F.avg("rating"),
                F.stddev_pop("rating"),
                F.min("rating"),
                F.max("rating"),
                F.count_if(
                    all_not_null("customer_id", "product_id") & is_finite("rating")
                )
                == F.count("*"),
            )
            .collect()
        )
        if not all(is_valid for *_, is_valid in summary_rows):
            raise UnsuitableRatings(
                "every rating needs a customer, a product and a finite value"
            )
        summaries = {part: PartSummary(*stats) for part, *stats, _ in summary_rows}
        return cls(
            ratings,
            tuple(
                summaries.get(part, PartSummary())
                for part in range(max(summaries, default=0) + 1)
            ),
        )

    @property
    def n_ratings(self) -> int:
        return sum(part.n_ratings for part in self.parts)

    @property
    def n_products(self) -> int:
        """Sum of the distinct product counts of all parts."""
        return sum(part.n_products for part in self.parts)

    def largest(self, stat_name: str) -> int:
        return max(getattr(part, stat_name) for part in self.parts)

    def constant(self, stat_name: str) -> Column:
        """Return a column with the given summary statistic for each row's part."""
        return F.get(
            F.lit([getattr(part, stat_name) for part in self.parts]).cast(
                "array<double>"
            ),
            "part",
        )

    def with_estimate(self, scored: DataFrame) -> DataFrame:
        """Add ``estimate``: the ``score`` clipped to the range of the part's ratings."""
        return scored.withColumn(
            "estimate",
            F.least(F.greatest("score", self.constant("low")), self.constant("high")),
        )

    def product_lookup(
        self, products: DataFrame, n_trials: int = 1, array_length: int = 0
    ) -> Lookup:
        """Build a lookup from a numeric table keyed by part, trial and product, bounding its size from the summaries."""
        return Lookup.counted(products, self.n_products * n_trials, array_length)

    def ids(self, entity: str) -> DataFrame:
        return self.ratings.select("part", f"{entity}_id").distinct()

    def unseen_pairs(
        self, customers: Customers = None, details: DataFrame | None = None
    ) -> DataFrame:
        """Return the unrated customer-product pairs within each part.

        Pairs are generated by subtracting rating histories from catalogue chunks, so only the histories are shuffled.
        If given, ``details`` is joined on part and customer and its columns are included in the result.
        """
        n_chunks = limits.count_chunks(
            self.largest("n_products"), limits.CHUNK_PRODUCTS.of(self.ratings)
        )
        chunk = hash_bucket(n_chunks, "product_id").cast("int").alias("chunk")
        catalogue = (
            self.ids("product")
            .groupBy("part", chunk)
            .agg(F.collect_list("product_id").alias("offered"))
        )
        ratings = of_customers(self.ratings, customers)
        seen = ratings.groupBy("part", "customer_id", chunk).agg(
            F.collect_list("product_id").alias("seen")
        )
        if n_chunks > 1:
            customer_chunks = (
                ratings.select("part", "customer_id")
                .distinct()
                .withColumn("chunk", explode_range(n_chunks))
            )
            seen = customer_chunks.join(seen, customer_chunks.columns, "left")
        unseen = F.explode(
            F.array_except("offered", coalesce_to_empty_array("seen"))
        ).alias("product_id")
        if details is not None:
            seen = seen.join(details, ["part", "customer_id"])
        passthrough_cols = [
            name for name in seen.columns if name not in ("chunk", "seen")
        ]
        return (
            Lookup.measured(catalogue)
            .join(seen, ["part", "chunk"])
            .select(*passthrough_cols, unseen)
        )


class Model(ABC):
    """A batch of fits of one algorithm. All results include ``part`` and ``trial`` columns identifying the fit."""

    data: TrainingData

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Score each row of ``pairs`` once per trial, adding ``score``, ``estimate`` and ``was_impossible``.

        ``estimate`` is the score clipped to the range of the training ratings. ``was_impossible`` flags pairs for
        which the model fell back to the mean rating.
        """
        return self.data.with_estimate(self._score(ensure_part_column(pairs)))

    def recommend(self, n: int = LIST_SIZE, customers: Customers = None) -> DataFrame:
        """Return the top ``n`` unrated products per training customer, with ``rank``, ``score`` and ``estimate``.

        Products are ranked by the unclipped score, since clipping creates ties at the ends of the rating scale.
        """
        return self.data.with_estimate(self._recommend(n, customers))

    def predict_unseen(self) -> DataFrame:
        """Predict a rating for every unrated pair of a training customer and a training product."""
        return self.transform(self.data.unseen_pairs())

    def _recommend(self, n: int, customers: Customers) -> DataFrame:
        return get_top_n_products(
            self._score(self.data.unseen_pairs(customers)), FIT_KEYS, n
        )

    @abstractmethod
    def _score(self, pairs: DataFrame) -> DataFrame:
        """Return ``pairs`` with ``trial``, ``score`` and ``was_impossible`` columns added."""


class Recommender(ABC):
    """An algorithm and its hyperparameters. Subclasses are frozen dataclasses."""

    name: str

    def fit(self, ratings: DataFrame | TrainingData) -> Model:
        return self.fit_trials(TrainingData.of(ratings), [self])

    @classmethod
    def suits(cls, summary: PartSummary) -> bool:
        """Return whether the algorithm can be fitted to a part with these summary statistics."""
        return True

    @classmethod
    @abstractmethod
    def fit_trials(cls, data: TrainingData, trials: Sequence[Self]) -> Model:
        """Fit every hyperparameter configuration in ``trials`` to every part."""

    def params(self) -> str:
        """Serialize the hyperparameters to JSON for logging."""
        return json.dumps(asdict(self))


class Restorable(Recommender):
    """A recommender whose model can be restored from its saved ``parameters``."""

    @classmethod
    @abstractmethod
    def restore(
        cls, data: TrainingData, trials: Sequence[Self], parameters: DataFrame
    ) -> Model:
        """Rebuild a model from saved ``parameters`` that were fitted to ``data``."""


def group_by_algorithm(
    trials: Mapping[int, Recommender],
) -> dict[type[Recommender], dict[int, Recommender]]:
    """Group trials by recommender class into batches that can be fitted together, preserving their IDs."""
    batches: dict[type[Recommender], dict[int, Recommender]] = {}
    for trial_id, trial in trials.items():
        batches.setdefault(type(trial), {})[trial_id] = trial
    return batches
