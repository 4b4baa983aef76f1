"""Exact MSD nearest-neighbour search with candidate pruning, for targets with too few perfect neighbours.

For popular products, the sum of squared differences ``x^2 - 2xy + y^2`` is a matrix product; the remaining products
add only a few terms. The sum is computed in single precision and reduced by more than its rounding error, giving a
lower bound that never prunes a true top-k neighbour. The few remaining candidates are scored exactly.

Raters are partitioned into blocks by their rating of the query product. A target who also rated that product starts
with the block covering their own rating, and skips blocks whose ratings are too far from it.
"""

from collections.abc import Iterator

import numpy as np

from basketrec.kernels.agreement import similarity_upper_bound
from basketrec.kernels.columns import Rows, slices, quantize_scores, concat_ranges
from basketrec.kernels.histories import Histories
from basketrec.kernels.neighbours import PERFECT, Nearest, SearchSpec
from basketrec.kernels.similarity import SIMILARITY_MEASURES, CoRatings

_BLOCK_RATERS = 2048

# A product is popular if at least 1 in _POPULAR_SHARE of a block's raters rated it; _MOST_POPULAR caps the matrix size.
_POPULAR_SHARE, _MOST_POPULAR = 25, 96

# Clipping ratings prevents float32 overflow when squaring. It only shrinks differences, so the lower bound holds.
_MAX_ABS_RATING = 1e12
_MAX_SQUARED_DIFFERENCE = (4 * _MAX_ABS_RATING) ** 2

# Divide the usual slice size by this so that each batch fits in the CPU cache.
_SLICE_DIVISOR = 3


class _RaterBlock:
    """A block of raters: a dense matrix of rating powers for popular products, and an inverted index for the rest."""

    def __init__(self, rater_histories: Histories, raters: np.ndarray):
        self.raters = raters
        self.histories = rater_histories[raters]
        ratings = rater_histories.of(raters)
        self._counts = np.bincount(
            ratings.product, minlength=rater_histories.n_products
        )
        popular = np.flatnonzero(self._counts * _POPULAR_SHARE >= len(raters))
        popular = popular[
            np.argsort(-self._counts[popular], kind="stable")[:_MOST_POPULAR]
        ]
        self._place = np.full(rater_histories.n_products, -1, np.int16)
        self._place[popular], self._counts[popular] = np.arange(len(popular)), 0
        self._starts = np.cumsum(self._counts) - self._counts
        # Rounding error bound: a pair's sum has up to three terms per rating, each itself rounded a few times.
        self.slack = (
            2
            * (3 * int(self.histories.lengths.max()) + 8)
            * float(np.finfo(np.float32).eps)
        )

        popular_idx = self._place[ratings.product]
        y = _clip_ratings(ratings.rating)
        dense = np.flatnonzero(popular_idx >= 0)
        sparse = np.flatnonzero(popular_idx < 0)
        self._powers = np.zeros((3, len(popular), len(raters)), np.float32)
        for matrix, values in zip(
            self._powers, (1, y[dense], (1 - self.slack) * y[dense] ** 2)
        ):
            matrix[popular_idx[dense], ratings.owner[dense]] = values
        sparse = sparse[np.argsort(ratings.product[sparse], kind="stable")]
        self._owners = ratings.owner[sparse]
        self._ratings = y[sparse]

    def sift(
        self,
        top_k: Nearest,
        min_levels: np.ndarray,
        target_histories: Histories,
        targets: np.ndarray,
    ) -> None:
        """Update ``top_k``, scoring only raters who could reach both a target's minimum and its current k-th level."""
        for rows, history in self._slices(target_histories, targets):
            excess, _ = self._sums(history, self._reach(top_k, min_levels, rows))
            self._offer(top_k, min_levels, rows, history, np.flatnonzero(excess < 0))

    def sift_first(
        self,
        top_k: Nearest,
        min_levels: np.ndarray,
        target_histories: Histories,
        targets: np.ndarray,
    ) -> None:
        """Like ``sift``, but first seed the empty neighbour lists with the approximately nearest raters."""
        kth = min(top_k.level.shape[1], len(self.raters)) - 1
        for rows, history in self._slices(target_histories, targets):
            sums, n_shared = self._sums(history, np.zeros(len(rows)), counted=True)
            with np.errstate(invalid="ignore"):
                approx_msd = np.fmin(
                    np.divide(sums, n_shared, out=sums), np.inf, out=sums
                )
            max_msd = self._reach(top_k, min_levels, rows).astype(np.float32)
            is_seed = (
                approx_msd
                <= np.minimum(np.partition(approx_msd, kth, axis=1)[:, kth], max_msd)[
                    :, None
                ]
            )
            self._offer(top_k, min_levels, rows, history, np.flatnonzero(is_seed))
            is_candidate = (
                approx_msd
                <= self._reach(top_k, min_levels, rows).astype(np.float32)[:, None]
            )
            self._offer(
                top_k,
                min_levels,
                rows,
                history,
                np.flatnonzero(is_candidate & ~is_seed),
            )

    def _reach(
        self, top_k: Nearest, min_levels: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a strict upper bound on the mean squared difference of any rater who could enter each list."""
        levels = np.maximum(top_k.level[rows, -1], min_levels[rows])
        return np.where(
            levels > 1, PERFECT / np.maximum(levels - 1, 1) - 1, _MAX_SQUARED_DIFFERENCE
        ) * (1 + self.slack)

    def _slices(
        self, target_histories: Histories, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Rows]]:
        history = target_histories.of(rows)
        costs = np.bincount(history.owner, self._counts[history.product] + 1, len(rows))
        for batch in slices(np.maximum(costs, _BLOCK_RATERS) * _SLICE_DIVISOR):
            batch_history = history[
                slice(*np.searchsorted(history.owner, [batch.start, batch.stop]))
            ]
            batch_history.owner = batch_history.owner - batch.start
            yield rows[batch], batch_history

    def _sums(
        self, history: Rows, max_msd: np.ndarray, counted: bool = False
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return a lower bound on ``sum((x - y)^2 - max_msd)`` per target and rater, and term counts if ``counted``."""
        popular_idx = self._place[history.product]
        x = _clip_ratings(history.rating)
        dense = np.flatnonzero(popular_idx >= 0)
        sparse = np.flatnonzero(popular_idx < 0)
        n_raters = len(self.raters)
        target_idx = history.owner[dense]
        weights = np.zeros((len(max_msd), *self._powers.shape[:2]), np.float32)
        for power, values in enumerate(
            ((1 - self.slack) * x[dense] ** 2 - max_msd[target_idx], -2 * x[dense], 1)
        ):
            weights[target_idx, power, popular_idx[dense]] = values
        sums = weights.reshape(len(max_msd), -1) @ self._powers.reshape(-1, n_raters)

        target_idx = history.owner[sparse]
        lengths = self._counts[history.product[sparse]]
        rating_idx = concat_ranges(self._starts[history.product[sparse]], lengths)
        cells = np.repeat(target_idx * n_raters, lengths) + self._owners.take(
            rating_idx
        )
        terms = (np.repeat(x[sparse], lengths) - self._ratings.take(rating_idx)).astype(
            np.float32
        ) ** 2
        terms = (1 - self.slack) * terms - np.repeat(
            max_msd[target_idx].astype(np.float32), lengths
        )
        np.add.at(sums.ravel(), cells, terms)
        if not counted:
            return sums, None
        n_shared = weights[:, 2] @ self._powers[0]
        np.add.at(n_shared.ravel(), cells, np.float32(1))
        return sums, n_shared

    def _offer(
        self,
        top_k: Nearest,
        min_levels: np.ndarray,
        rows: np.ndarray,
        history: Rows,
        cells: np.ndarray,
    ) -> None:
        """Compute exact similarities for ``cells`` of the target-by-rater matrix and merge them into ``top_k``."""
        rater_histories = self.histories
        products = np.unique(history.product)
        product_cols = np.zeros(rater_histories.n_products, np.int32)
        width = len(products) + 1
        product_cols[products] = np.arange(1, width)
        lookup = np.full((len(rows), width), np.nan)
        lookup[history.owner, product_cols[history.product]] = history.rating
        (row, column), similarity = np.divmod(cells, len(rater_histories)), np.empty(
            len(cells)
        )
        starts = rater_histories.starts[column]
        lengths = rater_histories.lengths[column]
        for batch in slices(lengths * _SLICE_DIVISOR):
            idx = concat_ranges(starts[batch], lengths[batch])
            pair = np.repeat(np.arange(len(row[batch])), lengths[batch])
            x = lookup.take(
                (row[batch] * width).take(pair)
                + product_cols.take(rater_histories.products.take(idx))
            )
            shared = np.flatnonzero(~np.isnan(x))
            pair = pair.take(shared)
            y = rater_histories.ratings.take(idx.take(shared))
            similarity[batch] = SIMILARITY_MEASURES["msd"](
                CoRatings(pair, x.take(shared), y, np.bincount(pair))
            )

        targets = rows[row]
        raters = self.raters[column]
        level = quantize_scores(similarity).astype(np.int64)
        wins_tie = raters < top_k.rating[targets, -1]
        accepted = np.flatnonzero(
            (level + wins_tie > top_k.level[targets, -1])
            & (level >= min_levels[targets])
        )
        top_k.admit(
            targets[accepted],
            Nearest(level[accepted], similarity[accepted], raters[accepted]),
        )


def _clip_ratings(ratings: np.ndarray) -> np.ndarray:
    return np.clip(ratings, -_MAX_ABS_RATING, _MAX_ABS_RATING)


def fill_neighbour_lists(
    top_k: Nearest,
    search: SearchSpec,
    target_histories: Histories,
    rater_histories: Histories,
    targets: np.ndarray,
    ratings: tuple[np.ndarray, np.ndarray] | None = None,
    min_levels: np.ndarray | int = 0,
    approximate: np.ndarray | bool = False,
) -> None:
    """Fill the empty neighbour lists of ``targets`` in place.

    ``ratings`` holds the target and rater ratings of the query product, with NaN for a target who has not rated it.
    ``min_levels`` is the minimum quantized similarity for each of ``target_histories``. Targets flagged in
    ``approximate`` search only one block, so their neighbours are close but not necessarily the nearest.
    """
    if not len(targets):
        return
    target_ratings, rater_ratings = ratings or (
        np.full(len(target_histories), np.nan),
        np.zeros(len(rater_histories)),
    )
    target_ratings = target_ratings[targets]
    order = np.argsort(rater_ratings, kind="stable")
    is_exact = ~np.full(len(target_histories), approximate)[targets]
    min_levels = np.maximum(
        min_levels,
        np.full(len(target_histories), round(search.min_similarity * PERFECT)),
    )
    blocks = np.array_split(order, -(-len(order) // _BLOCK_RATERS))
    boundaries = [rater_ratings[raters[-1]] for raters in blocks[:-1]]
    start_block = np.where(
        np.isnan(target_ratings), 0, np.searchsorted(boundaries, target_ratings)
    )
    for block_id in np.unique(start_block):
        _RaterBlock(rater_histories, blocks[block_id]).sift_first(
            top_k, min_levels, target_histories, targets[start_block == block_id]
        )
    for block_id, raters in enumerate(blocks):
        distance = np.where(
            np.isnan(target_ratings),
            0,
            target_ratings
            - np.clip(
                target_ratings, rater_ratings[raters[0]], rater_ratings[raters[-1]]
            ),
        )
        thresholds = np.maximum(top_k.level[targets, -1], min_levels[targets])
        should_search = (
            is_exact
            & (start_block != block_id)
            & (
                thresholds
                <= similarity_upper_bound(target_histories.lengths[targets], distance)
            )
        )
        if should_search.any():
            _RaterBlock(rater_histories, raters).sift(
                top_k, min_levels, target_histories, targets[should_search]
            )
