"""Dense customer-by-product scoring, with kernels for top-N selection, score histograms and ranking statistics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketrec.kernels.columns import Rows, locate_ids, slices, quantize_scores


class ScoreMatrix(NamedTuple):
    """Dense ``scores[row, column]`` matrix, with customer and product ids sorted in ascending order."""

    customer_ids: np.ndarray
    product_ids: np.ndarray
    scores: np.ndarray

    def cells_of(self, pairs: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of the pairs in this matrix. ``pairs`` must be sorted by customer."""
        pairs = pairs.of_customers(self.customer_ids)
        rows, has_row = locate_ids(self.customer_ids, pairs.customer_id)
        columns, has_column = locate_ids(self.product_ids, pairs.product_id)
        in_matrix = (has_row > 0) & (has_column > 0)
        return rows[in_matrix], columns[in_matrix]

    def cells_except(self, pairs: Rows) -> tuple[np.ndarray, np.ndarray]:
        mask = np.ones(self.scores.shape, bool)
        mask[self.cells_of(pairs)] = False
        return np.nonzero(mask)

    def best_cells(
        self, n: int, excluded: Rows
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return each customer's top ``n`` cells not in ``excluded``, and their ranks. Ties go to the smaller id."""
        quantized = quantize_scores(self.scores)
        quantized[self.cells_of(excluded)] = -np.inf
        nth = -min(n, quantized.shape[1])
        threshold = np.partition(quantized, nth, axis=1)[:, [nth]]
        rows, columns = np.nonzero((quantized >= threshold) & (quantized > -np.inf))
        order = np.lexsort((-quantized[rows, columns], rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        top_idx = order[ranks <= n]
        return (rows[top_idx], columns[top_idx]), ranks[ranks <= n]

    def emit(self, cells: tuple[np.ndarray, np.ndarray]) -> dict:
        rows, columns = cells
        return dict(
            customer_id=self.customer_ids[rows],
            product_id=self.product_ids[columns],
            score=self.scores[cells],
        )


def score_embeddings(customers: Rows, products: Rows) -> Iterator[ScoreMatrix]:
    """Score customers in batches as customer bias + product bias + the dot product of their latent factors."""
    if not len(products):
        return
    customers = customers.sorted_by("customer_id")
    products = products.sorted_by("product_id")
    customer_factors = customers.factors.matrix
    product_factors = products.factors.matrix
    for batch in slices(np.full(len(customers), len(products))):
        scores = customers.bias[batch, None] + products.bias
        if product_factors.size:
            scores += customer_factors[batch] @ product_factors.T
        yield ScoreMatrix(customers.customer_id[batch], products.product_id, scores)


def top_products(
    n: int, at, customers: Rows, products: Rows, pairs: Rows
) -> Iterator[dict]:
    pairs = pairs.sorted_by("customer_id")
    for matrix in score_embeddings(customers, products):
        cells, ranks = matrix.best_cells(n, pairs)
        yield dict(matrix.emit(cells), rank=ranks)


def other_products(at, customers: Rows, products: Rows, pairs: Rows) -> Iterator[dict]:
    pairs = pairs.sorted_by("customer_id")
    for matrix in score_embeddings(customers, products):
        yield matrix.emit(matrix.cells_except(pairs))


def binned_scores(
    low: float,
    high: float,
    step: float,
    at,
    customers: Rows,
    products: Rows,
    pairs: Rows,
) -> Iterator[dict]:
    """Bin clipped scores outside ``pairs`` by ``step``; yield count, mean, sum of squared deviations, min and max."""
    pairs = pairs.sorted_by("customer_id")
    for matrix in score_embeddings(customers, products):
        values = np.sort(np.clip(matrix.scores[matrix.cells_except(pairs)], low, high))
        starts = np.flatnonzero(np.diff(np.floor((values - low) / step), prepend=-1))
        counts = np.diff(starts, append=len(values))
        means = np.add.reduceat(values, starts) / counts
        sum_sq = np.add.reduceat((values - np.repeat(means, counts)) ** 2, starts)
        yield dict(
            weight=counts,
            value=means,
            squares=sum_sq,
            low=values[starts],
            high=values[starts + counts - 1],
        )


def standings(at, customers: Rows, products: Rows, pairs: Rows) -> Iterator[dict]:
    """For each pair, count the tile's other products ranked above it (``ahead``) and below it (``beaten``).

    A tied product adds 0.5 to ``beaten``, and also counts as ``ahead`` if its id is smaller. A pair whose product is
    in another tile uses its precomputed ``score``, and is skipped if that is missing.
    """
    pairs = pairs.sorted_by("customer_id")
    for matrix in score_embeddings(customers, products):
        quantized = quantize_scores(matrix.scores)
        local_pairs = pairs.of_customers(matrix.customer_ids)
        rows, has_row = locate_ids(matrix.customer_ids, local_pairs.customer_id)
        columns, has_column = locate_ids(matrix.product_ids, local_pairs.product_id)
        valid_idx = np.flatnonzero(
            (has_row > 0) & ((has_column > 0) | ~np.isnan(local_pairs.score))
        )
        for batch in slices(np.full(len(valid_idx), quantized.shape[1])):
            idx = valid_idx[batch]
            row_scores = quantized[rows[idx]]
            column = columns[idx, None]
            local_scores = np.take_along_axis(
                row_scores, np.minimum(column, quantized.shape[1] - 1), axis=1
            )
            pair_scores = np.where(
                has_column[idx, None],
                local_scores,
                quantize_scores(local_pairs.score[idx, None]),
            )
            tied = row_scores == pair_scores
            n_higher = (row_scores > pair_scores).sum(axis=1)
            n_tied = tied.sum(axis=1)
            yield dict(
                customer_id=local_pairs.customer_id[idx],
                product_id=local_pairs.product_id[idx],
                ahead=n_higher
                + (tied & (np.arange(quantized.shape[1]) < column)).sum(axis=1),
                beaten=quantized.shape[1]
                - n_higher
                - n_tied
                + (n_tied - has_column[idx]) / 2,
                n_products=quantized.shape[1],
            )
