"""Nearest-neighbour search for when the minimum support is several shared products, which few customer pairs reach.

Shared products are counted using a byte matrix. Pairs with enough support are prefiltered with a single-precision
cosine, which drops those that are certainly too dissimilar. Exact similarity is computed only for the rest.
"""

from collections.abc import Iterator

import numpy as np

from basketrec.kernels import neighbours
from basketrec.kernels.columns import (
    Ragged,
    Rows,
    group_indices,
    slices,
    quantize_scores,
)
from basketrec.kernels.histories import Histories
from basketrec.kernels.neighbours import PERFECT, SearchSpec
from basketrec.kernels.similarity import SIMILARITY_MEASURES, CoRatings

# Few pairs share this many products.
RARE_SUPPORT = 3

# Number of raters per product-by-rater matrix, and the maximum matrix size in cells.
_RUN, _LARGEST_TABLE = 2048, 8_000_000

# Divide the slice size by this when counting shared products, so each batch fits in the CPU cache.
_SLICE_DIVISOR = 4

# Range of rating magnitudes that are safe to square and sum in float32, and the maximum relative error per operation.
_SMALLEST = 1e-12
_LARGEST = 1e12
_ROUNDING = 2.0**-22


def nearest(
    search: SearchSpec, depth: int, at, history: Rows, shard: Rows, targets: Rows
) -> Iterator[dict]:
    """Emit the same rows as ``neighbours.nearest``, for targets that search among all raters."""
    targets = targets[np.isin(targets.customer_id, history.customer_id)].sorted_by(
        "customer_id"
    )
    if not len(targets) or not len(shard):
        return
    history = history.sorted_by("customer_id", "product_id").of_customers(
        targets.customer_id
    )
    shard = shard.sorted_by("customer_id", "product_id")
    raters = _group_by_customer(shard)
    target_histories, rater_histories = Histories.of_both(
        _group_by_customer(history), raters
    )
    if target_histories.n_products * _RUN > _LARGEST_TABLE or _has_duplicate_pairs(
        shard
    ):
        yield from neighbours.nearest([search], depth, at, history, shard, targets)
        return

    magnitudes = np.abs(
        target_histories.legend.rating[target_histories.legend.rating != 0]
    )
    use_prefilter = search.similarity == "cosine" and np.all(
        (magnitudes >= _SMALLEST) & (magnitudes <= _LARGEST)
    )
    floors = np.maximum(targets.floor, round(search.min_similarity * PERFECT) - 1)
    matches, n_new_matches = [], 0
    for start in range(0, len(rater_histories), _RUN):
        matrix = _RatingMatrix(rater_histories[start : start + _RUN], use_prefilter)
        for target, column in matrix.candidates(
            target_histories, search.min_support, floors
        ):
            pairs = matrix.co_ratings(target_histories.of(target), column)
            similarity = SIMILARITY_MEASURES[search.similarity](pairs)
            candidates = Rows(
                target=target,
                rater=start + column,
                n_shared=pairs.n_shared,
                similarity=similarity,
            )
            is_other = (
                raters.customer_id[candidates.rater] != targets.customer_id[target]
            )
            matches.append(
                candidates[
                    np.flatnonzero(
                        is_other & (quantize_scores(similarity) > floors[target])
                    )
                ]
            )
            n_new_matches += len(matches[-1])
        if 2 * n_new_matches > depth * len(targets):
            matches = [_select_top_neighbours(matches, depth, floors)[0]]
            n_new_matches = 0
    if matches:
        top_matches, rank = _select_top_neighbours(matches, depth, floors)
        yield dict(
            vars(targets[top_matches.target]),
            search=0,
            rank=rank,
            neighbour_id=raters.customer_id[top_matches.rater],
            n_shared=top_matches.n_shared,
            similarity=top_matches.similarity,
            values=shard.values.matrix[raters.first[top_matches.rater]],
        )


def _group_by_customer(ratings: Rows) -> Rows:
    ids, group_starts, lengths = np.unique(
        ratings.customer_id, return_index=True, return_counts=True
    )
    arrays = dict(
        rated_ids=Ragged(ratings.product_id, lengths),
        ratings=Ragged(ratings.rating, lengths),
    )
    return Rows(customer_id=ids, first=group_starts, **arrays)


def _has_duplicate_pairs(ratings: Rows) -> bool:
    customers = ratings.customer_id
    products = ratings.product_id
    return bool(
        np.any((customers[1:] == customers[:-1]) & (products[1:] == products[:-1]))
    )


def _select_top_neighbours(
    matches: list[Rows], depth: int, floors: np.ndarray
) -> tuple[Rows, np.ndarray]:
    """Return each target's top ``depth`` matches and their ranks. A target's matches must be in rater id order.

    Updates ``floors`` in place: a target with a full list has its floor raised to the level of its last neighbour.
    """
    rows = Rows(
        **{
            name: np.concatenate([vars(batch)[name] for batch in matches])
            for name in vars(matches[0])
        }
    )
    level = quantize_scores(rows.similarity).astype(np.int64)
    order = np.argsort((rows.target << 32) - level, kind="stable")
    counts = np.bincount(rows.target)
    rank = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
    cutoff_idx = order[rank == depth]
    floors[rows.target[cutoff_idx]] = level[cutoff_idx]
    return rows[order[rank <= depth]], rank[rank <= depth]


class _RatingMatrix:
    """Dense ratings for a batch of raters, with a row per product and a column per rater."""

    def __init__(self, raters: Histories, use_prefilter: bool):
        entries = raters.of(slice(None))
        shape = (raters.n_products, len(raters))
        self._rated = np.zeros(shape, np.uint8)
        self._ratings = np.zeros(shape)
        self._width = len(raters)
        (
            self._rated[entries.product, entries.owner],
            self._ratings[entries.product, entries.owner],
        ) = (1, entries.rating)
        self._rough = self._ratings.astype(np.float32) if use_prefilter else None

    def candidates(
        self, target_histories: Histories, min_support: int, floors: np.ndarray
    ) -> Iterator[tuple]:
        """Yield target indices and rater columns of pairs that meet ``min_support`` and may exceed their floor."""
        pending = np.flatnonzero(floors < PERFECT)
        for bucket in (
            pending[group] for group in group_indices(target_histories.lengths[pending])
        ):
            positions = np.arange(target_histories.lengths[bucket[0]])
            cost = self._width * max(_SLICE_DIVISOR, len(positions) // _SLICE_DIVISOR)
            for rows in (bucket[batch] for batch in slices(np.full(len(bucket), cost))):
                history_idx = target_histories.starts[rows, None] + positions
                products = target_histories.products[history_idx].astype(np.intp)
                n_shared = np.zeros(
                    (len(rows), self._width), np.min_scalar_type(len(positions))
                )
                for product in products.T:
                    n_shared += self._rated.take(product, axis=0)
                cells = np.flatnonzero(n_shared >= min_support)
                row = cells // self._width
                column = cells - row * self._width
                if self._rough is not None:
                    selected = self._may_exceed(
                        floors[rows],
                        products,
                        target_histories.ratings[history_idx],
                        row,
                        column,
                    )
                    row, column = row[selected], column[selected]
                if len(row):
                    yield rows[row], column

    def _may_exceed(self, floors, products, ratings, row, column) -> np.ndarray:
        """Return the indices of pairs whose cosine may exceed their floor, allowing for float32 rounding error.

        Products that a rater rated 0 are ignored, which is safe because it can only increase a positive cosine.
        """
        cells = (products * self._width).take(row, axis=0)
        cells += column[:, None]
        x = ratings.astype(np.float32).take(row, axis=0)
        y = self._rough.take(cells)
        x *= y != 0
        ones = np.ones(products.shape[1], np.float32)
        thresholds = np.maximum(
            floors / PERFECT - (len(ones) + 4) * _ROUNDING, 0
        ).astype(np.float32)
        return np.flatnonzero(
            (x * y) @ ones
            >= thresholds[row] * np.sqrt((x * x) @ ones) * np.sqrt((y * y) @ ones)
        )

    def co_ratings(self, history: Rows, columns: np.ndarray) -> CoRatings:
        """Return the co-ratings of each owner in ``history`` with the corresponding rater in ``columns``."""
        cells = history.product.astype(np.intp) * self._width + columns[history.owner]
        shared_idx = np.flatnonzero(self._rated.view(bool).take(cells))
        pair = history.owner[shared_idx]
        return CoRatings(
            pair,
            history.rating[shared_idx],
            self._ratings.take(cells[shared_idx]),
            np.bincount(pair),
        )
