"""Complete customer rating histories, dictionary-encoded for use as array indices."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from basketrec.kernels.columns import Rows, concat_ranges


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and each value's code, in the smallest dtype that fits."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    return distinct, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(distinct))
    )


@dataclass(frozen=True)
class Histories:
    """Customer rating histories, with products encoded from 0 to ``n_products - 1``. Indexing selects customers.

    ``legend`` is the dictionary of distinct (product, rating) pairs, and ``marks`` holds the codes that index it.
    """

    products: np.ndarray
    ratings: np.ndarray
    marks: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    n_products: int
    legend: Rows

    @classmethod
    def of_both(cls, targets: Rows, raters: Rows) -> tuple["Histories", "Histories"]:
        """Build target and rater histories from their ``rated_ids`` and ``ratings``, using a shared encoding."""
        product_ids, products = factorize(
            np.append(targets.rated_ids.values, raters.rated_ids.values)
        )
        ratings = np.concatenate(
            [targets.ratings.values, raters.ratings.values], dtype=float
        )
        rating_values, rating_codes = factorize(ratings)
        pair_keys, pair_codes = factorize(
            products.astype(np.int64) * len(rating_values) + rating_codes
        )
        pairs = Rows(
            product=pair_keys // len(rating_values),
            rating=rating_values[pair_keys % len(rating_values)],
        )
        lengths = np.append(targets.ratings.lengths, raters.ratings.lengths).astype(
            np.intp
        )
        combined = cls(
            products,
            ratings,
            pair_codes,
            np.cumsum(lengths) - lengths,
            lengths,
            len(product_ids),
            pairs,
        )
        return combined[: len(targets)], combined[len(targets) :]

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows) -> "Histories":
        return replace(self, starts=self.starts[rows], lengths=self.lengths[rows])

    def of(self, rows: np.ndarray | slice) -> Rows:
        """Flatten the selected histories to one row per rating. ``owner`` is the customer's index within ``rows``."""
        lengths = self.lengths[rows]
        indices = concat_ranges(self.starts[rows], lengths)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        return Rows(
            owner=owner,
            product=self.products[indices],
            rating=self.ratings[indices],
            mark=self.marks[indices],
        )

    def longest_first(self, rows: np.ndarray) -> np.ndarray:
        return rows[np.argsort(-self.lengths[rows], kind="stable")]

    def by_place(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of each row's first rating, then second, and so on. ``rows`` must be longest first."""
        starts = self.starts[rows]
        lengths = self.lengths[rows]
        for offset, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            yield starts[:n_active] + offset
