"""Pairwise similarities between two sets of customers, computed over co-rated products."""

from functools import cached_property

import numpy as np

from basketrec.kernels.columns import Rows, locate_ids, concat_ranges


class Raters:
    """Candidate neighbours. ``ratings`` is sorted by product, and ``column`` maps each rating to its rater's index."""

    def __init__(self, by_customer: Rows):
        self._by_customer = by_customer
        order = np.argsort(by_customer.product_rank, kind="stable")
        self.ratings = by_customer[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = by_customer.customer_id[1:] != by_customer.customer_id[:-1]
        self.customer_ids = by_customer.customer_id[is_first]
        self.column = (np.cumsum(is_first) - 1)[order]
        self.values = self.ratings.values

    @classmethod
    def of(cls, ratings: Rows) -> "Raters":
        """Build from ``ratings``. Product ranks use the narrowest integer type so that they sort in linear time."""
        product_ids, rank = np.unique(ratings.product_id, return_inverse=True)
        extra_cols = dict(
            values=ratings.values.matrix,
            product_rank=rank.astype(np.min_scalar_type(len(product_ids))),
        )
        return cls(Rows(**vars(ratings) | extra_cols).sorted_by("customer_id"))

    def who_rated(self, product_id: int) -> "Raters":
        start, length = self.of_products(product_id)
        return Raters(
            self._by_customer.of_customers(
                self.ratings.customer_id[start : start + length]
            )
        )

    @cached_property
    def any_rating(self) -> np.ndarray:
        """The index of one arbitrary rating per rater."""
        rating_idx = np.empty(len(self.customer_ids), np.intp)
        rating_idx[self.column] = np.arange(len(self.column))
        return rating_idx

    def ratings_by(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and product ranks of all ratings by the given raters, grouped by rater."""
        positions, starts, lengths = self._authors
        idx = concat_ranges(starts[columns], lengths[columns])
        return positions[idx], self._by_customer.product_rank[idx]

    @cached_property
    def _authors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.bincount(self.column)
        positions = np.argsort(
            np.argsort(self._by_customer.product_rank, kind="stable")
        )
        return positions, np.cumsum(lengths) - lengths, lengths

    def of_products(self, product_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each product's ratings."""
        return locate_ids(self.ratings.product_id, product_ids)


class CoRatings:
    """A customer's ratings ``x`` and a rater's ratings ``y`` of the same products, keyed by their ``pair`` index."""

    def __init__(
        self, pair: np.ndarray, x: np.ndarray, y: np.ndarray, n_shared: np.ndarray
    ):
        self.pair = pair
        self.x = x
        self.y = y
        self.n_shared = n_shared

    @classmethod
    def between(
        cls, customer_ids: np.ndarray, history: Rows, raters: Raters
    ) -> "CoRatings":
        """Join ``history`` to ``raters`` on product. Pair indices are row-major in the customer-by-rater matrix."""
        n_raters = len(raters.customer_ids)
        starts, lengths = raters.of_products(history.product_id)
        idx = concat_ranges(starts, lengths)
        pair = (
            np.repeat(
                np.searchsorted(customer_ids, history.customer_id) * n_raters, lengths
            )
            + raters.column[idx]
        )
        n_shared = np.bincount(pair, minlength=len(customer_ids) * n_raters)
        return cls(
            pair,
            np.repeat(history.rating, lengths),
            raters.ratings.rating[idx],
            n_shared,
        )

    def similarities(self, measure: str, min_support: int) -> np.ndarray:
        """Compute ``measure`` for every pair. Pairs with too few co-rated products are skipped and score 0."""
        min_support = max(min_support, 2) if measure == "pearson" else min_support
        if min_support <= 1:
            return SIMILARITY_MEASURES[measure](self)
        supported = self.n_shared >= min_support
        pairs = np.flatnonzero(supported)
        valid = np.flatnonzero(supported[self.pair])
        reindexed = np.empty(len(supported), np.int32)
        reindexed[pairs] = np.arange(len(pairs))
        result = np.zeros(len(supported))
        result[pairs] = SIMILARITY_MEASURES[measure](
            CoRatings(
                reindexed[self.pair[valid]].astype(np.intp),
                self.x[valid],
                self.y[valid],
                self.n_shared[pairs],
            )
        )
        return result

    def msd(self) -> np.ndarray:
        """Return the MSD similarity, ``1 / (1 + mean squared difference)``."""
        return _safe_divide(
            self.n_shared, self.n_shared + self._sum((self.x - self.y) ** 2)
        )

    def cosine(self) -> np.ndarray:
        return _safe_divide(
            self._sum(self.x * self.y),
            np.sqrt(self._sum(self.x**2) * self._sum(self.y**2)),
        )

    def pearson(self) -> np.ndarray:
        x = self._shifted(self.x)
        y = self._shifted(self.y)
        n = self.n_shared
        sum_x, sum_y = self._sum(x), self._sum(y)
        variances = (n * self._sum(x * x) - sum_x**2) * (
            n * self._sum(y * y) - sum_y**2
        )
        return _safe_divide(
            n * self._sum(x * y) - sum_x * sum_y, np.sqrt(np.maximum(variances, 0))
        )

    def _sum(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.pair, terms, len(self.n_shared))

    def _shifted(self, ratings: np.ndarray) -> np.ndarray:
        """Shift each pair's ratings by one of its own values, so that constant ratings have exactly zero variance."""
        offsets = np.empty(len(self.n_shared))
        offsets[self.pair] = ratings
        return ratings - offsets[self.pair]


SIMILARITY_MEASURES = {
    "msd": CoRatings.msd,
    "cosine": CoRatings.cosine,
    "pearson": CoRatings.pearson,
}


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating 0 / 0 as 0. The dividend must be zero wherever the divisor is."""
    return dividend / np.maximum(divisor, np.finfo(float).tiny)
