"""Exact nearest-neighbour search over a product's raters, with early termination that usually avoids a full scan.

Targets and raters include their histories as ``rated_ids`` and ``ratings``, sorted by product. Raters are scanned in
growing batches, most promising first, and a target is resolved once no remaining rater can displace a neighbour:

* Similarity never exceeds 1 and ties go to the smaller id, so perfect neighbours found in id order are final.
* If a customer with ``n`` ratings has also rated the product, a rater whose rating of it differs by ``d`` has an MSD
  similarity of at most ``n / (n + d**2)``.

For MSD, targets with enough perfect neighbours skip the scan and are resolved by ``kernels.agreement``. The rest are
handled by ``kernels.sieve``, unless there are very few of them.

If the first shard of a popular product leaves a target unresolved, the neighbours found there still give a lower bound
(``floor``) on the level of the true neighbours. For MSD, this also bounds how far their ratings of the product can
differ from the target's.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from basketrec.kernels import agreement, sieve
from basketrec.kernels.agreement import similarity_upper_bound
from basketrec.kernels.columns import (
    Ragged,
    Rows,
    group_indices,
    slices,
    quantize_scores,
    concat_ranges,
)
from basketrec.kernels.histories import Histories
from basketrec.kernels.neighbours import (
    PERFECT,
    UNQUALIFIED,
    AverageSpec,
    Nearest,
    SearchSpec,
    compute_neighbour_averages,
)
from basketrec.kernels.similarity import SIMILARITY_MEASURES, CoRatings

# Raters per requested neighbour in the first batch, and the size limit up to which later batches double.
_FIRST_RUN, _LONGEST_RUN = 3, 4096

# Minimum number of targets that justifies a separate sort order of the raters.
_SMALLEST_BAND = 32

# Divide the slice size by this when comparing customers, so each batch fits in the CPU cache.
_SLICE_DIVISOR = 8

# A support level that few pairs reach, and the maximum cells in the product-by-rater matrix used to find those pairs.
_RARE_SUPPORT, _LARGEST_TABLE = 3, 8_000_000

# Approximate costs of scanning one rater in a batch and of setting up the sieve, relative to sieving one rater.
_RUN_COST, _SIEVE_COST = 3, 20_000


class _RaterBatch:
    """The ratings of a batch of raters, indexed by product."""

    def __init__(self, histories: Histories, raters: np.ndarray):
        ratings = histories.of(raters)
        self.raters = raters
        self.ratings = ratings[np.argsort(ratings.product, kind="stable")]
        self.counts = np.bincount(ratings.product, minlength=histories.n_products)
        self.starts = np.cumsum(self.counts) - self.counts

    def met_by(
        self, histories: Histories, targets: np.ndarray, min_support: int
    ) -> Iterator[tuple]:
        """Yield target batches with the flat indices and co-ratings of target-rater pairs that meet ``min_support``."""
        width = len(self.raters)
        if (
            min_support >= _RARE_SUPPORT
            and histories.n_products * width <= _LARGEST_TABLE
        ):
            yield from self._counted_first(histories, targets, min_support)
            return
        history = histories.of(targets)
        costs = np.bincount(history.owner, self.counts[history.product], len(targets))
        for batch in slices(np.maximum(costs, width) * _SLICE_DIVISOR):
            batch_history = history[
                slice(*np.searchsorted(history.owner, [batch.start, batch.stop]))
            ]
            lengths = self.counts[batch_history.product]
            rating_idx = concat_ranges(self.starts[batch_history.product], lengths)
            x = np.repeat(batch_history.rating, lengths)
            pair = (
                np.repeat((batch_history.owner - batch.start) * width, lengths)
                + self.ratings.owner[rating_idx]
            )
            n_shared = np.bincount(pair)
            supported = n_shared >= min_support
            cells = np.flatnonzero(supported)
            if min_support > 1:
                selected = np.flatnonzero(supported[pair])
                pair = pair[selected]
                x = x[selected]
                rating_idx = rating_idx[selected]
            if len(cells) < len(n_shared):
                renumbered = np.empty(len(n_shared), np.intp)
                renumbered[cells] = np.arange(len(cells))
                pair, n_shared = renumbered[pair], n_shared[cells]
            yield targets[batch], cells, CoRatings(
                pair, x, self.ratings.rating[rating_idx], n_shared
            )

    def _counted_first(
        self, histories: Histories, targets: np.ndarray, min_support: int
    ) -> Iterator[tuple]:
        """Count shared products with a byte matrix, then build co-ratings only for the few pairs with enough support."""
        width = len(self.raters)
        rated = np.zeros((histories.n_products, width), bool)
        ratings = np.empty((histories.n_products, width))
        rated[self.ratings.product, self.ratings.owner] = True
        ratings[self.ratings.product, self.ratings.owner] = self.ratings.rating
        targets = histories.longest_first(targets)
        for rows in (
            targets[batch]
            for batch in slices(histories.lengths[targets] * width // _SLICE_DIVISOR)
        ):
            starts = histories.starts[rows]
            lengths = histories.lengths[rows]
            n_shared = np.zeros((len(rows), width), np.min_scalar_type(lengths[0]))
            for history_idx in histories.by_place(rows):
                n_shared[: len(history_idx)] += rated.view(np.uint8)[
                    histories.products[history_idx]
                ]
            cells = np.flatnonzero(n_shared >= min_support)
            row, column = np.divmod(cells, width)
            history_idx = concat_ranges(starts[row], lengths[row])
            rating_idx = histories.products[history_idx].astype(
                np.intp
            ) * width + np.repeat(column, lengths[row])
            shared_idx = np.flatnonzero(rated.take(rating_idx))
            n_shared = n_shared.take(cells).astype(np.intp)
            pair = np.repeat(np.arange(len(cells)), n_shared)
            yield rows, cells, CoRatings(
                pair,
                histories.ratings[history_idx[shared_idx]],
                ratings.take(rating_idx[shared_idx]),
                n_shared,
            )


def _scan(
    results: dict[SearchSpec, Nearest],
    target_histories: Histories,
    rater_histories: Histories,
    pending: dict,
    distance,
) -> None:
    """Fill the neighbour lists of each search's ``pending`` targets, scanning raters by ``distance``, then id."""
    order = np.argsort(distance, kind="stable")
    support = min(map(_effective_min_support, pending))
    order = order[rater_histories.lengths[order] >= support]
    start = 0
    batch_size = _FIRST_RUN * next(iter(results.values())).level.shape[1]
    while start < len(order):
        if not (
            pending := {search: rows for search, rows in pending.items() if len(rows)}
        ):
            break
        rater_batch = _RaterBatch(rater_histories, order[start : start + batch_size])
        targets = np.unique(np.concatenate(list(pending.values())))
        for target_batch, cells, pairs in rater_batch.met_by(
            target_histories, targets, support
        ):
            pairs_per_target = np.diff(
                np.searchsorted(
                    cells, np.arange(len(target_batch) + 1) * len(rater_batch.raters)
                )
            )
            for search in pending:
                neighbours = results[search]
                similarity = SIMILARITY_MEASURES[search.similarity](pairs)
                level = quantize_scores(similarity)
                floor = round(search.min_similarity * PERFECT)
                selected = np.flatnonzero(
                    level
                    >= np.repeat(
                        np.maximum(neighbours.level[target_batch, -1], floor),
                        pairs_per_target,
                    )
                )
                if len(selected):
                    row, column = np.divmod(cells[selected], len(rater_batch.raters))
                    neighbours.admit(
                        target_batch[row],
                        Nearest(
                            level[selected].astype(np.int64),
                            similarity[selected],
                            rater_batch.raters[column],
                        ),
                    )
        start = start + batch_size
        batch_size = max(batch_size, min(2 * batch_size, _LONGEST_RUN))
        next_distance = distance[order[min(start, len(order) - 1)]]
        for search, rows in pending.items():
            cutoff = results[search].level[rows, -1]
            pending[search] = rows[
                (cutoff < PERFECT)
                & (
                    cutoff
                    <= similarity_upper_bound(
                        target_histories.lengths[rows], next_distance
                    )
                )
            ]


def _effective_min_support(search: SearchSpec) -> int:
    return max(search.min_support, 2 if search.similarity == "pearson" else 1)


def _can_qualify(search: SearchSpec, histories: Histories) -> np.ndarray:
    eligible = histories.lengths >= search.min_support
    if search.similarity == "pearson":
        ratings = histories.of(slice(None)).rating
        starts = np.cumsum(histories.lengths) - histories.lengths
        eligible &= np.minimum.reduceat(ratings, starts) < np.maximum.reduceat(
            ratings, starts
        )
    return eligible


def _get_target_ratings(targets: Rows) -> np.ndarray:
    """Return each target's rating of the queried product, or NaN if they have not rated it."""
    target_ratings = np.full(len(targets), np.nan)
    cells = np.flatnonzero(targets.rated_ids.values == targets.product_id[0])
    target_ratings[
        np.searchsorted(np.cumsum(targets.ratings.lengths), cells, "right")
    ] = targets.ratings.values[cells]
    return target_ratings


def _iter_rating_bands(
    targets: Rows, raters: Rows, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield targets in bands by their rating of the product, with each rater's minimum rating distance to the band.

    Targets that have not rated the product form a separate band.
    """
    lengths = targets.ratings.lengths
    target_ratings = _get_target_ratings(targets)
    rows = np.flatnonzero(mask & ~np.isnan(target_ratings))
    target_ratings = target_ratings[rows]
    yield np.setdiff1d(np.flatnonzero(mask), rows), np.zeros(len(raters))
    _, inverse, counts = np.unique(
        target_ratings, return_inverse=True, return_counts=True
    )
    for band in group_indices(
        ((np.cumsum(counts) - counts) // _SMALLEST_BAND)[inverse]
    ):
        distance = np.abs(
            raters.rating
            - np.clip(
                raters.rating, target_ratings[band].min(), target_ratings[band].max()
            )
        )
        # Raters whose similarity could round to perfect must be scanned in id order.
        yield rows[band], np.where(
            similarity_upper_bound(lengths.max(), distance) >= PERFECT, 0, distance
        )


def _fill_perfect_matches_by_rating(
    neighbours: Nearest,
    target_histories: Histories,
    rater_histories: Histories,
    matchable,
    own,
    rater_ratings: np.ndarray,
) -> None:
    """Fill in perfect matches. A target who rated the product can only match raters whose rating equals its ``own``."""
    depth = neighbours.level.shape[1]
    agreement.fill_perfect_matches(
        neighbours,
        target_histories,
        rater_histories,
        np.flatnonzero(matchable & np.isnan(own)),
    )
    raters_by_rating = {
        rater_ratings[group[0]]: group
        for group in group_indices(rater_ratings)
        if len(group) >= depth
    }
    rated_targets = np.flatnonzero(matchable & np.isin(own, list(raters_by_rating)))
    for rows in (rated_targets[group] for group in group_indices(own[rated_targets])):
        raters = raters_by_rating[own[rows[0]]]
        resolved = np.flatnonzero(
            agreement.fill_perfect_matches(
                neighbours, target_histories, rater_histories[raters], rows
            )
        )
        neighbours.rating[resolved] = raters[neighbours.rating[resolved]]


def _get_similarity_floors(targets: Rows) -> np.ndarray:
    """Return each target's minimum accepted level, defaulting to 0 if there is no ``floor`` column."""
    return getattr(targets, "floor", np.zeros(len(targets), np.int64))


def _nearest(
    searches: Sequence[SearchSpec],
    depth: int,
    targets: Rows,
    raters: Rows,
    draft: bool = False,
) -> list[Nearest]:
    """Return the neighbours of one product's targets per search, as indices into ``raters`` (must be sorted by id).

    With ``draft``, results may be approximate for targets that are known to lack perfect neighbours.
    """
    target_histories, rater_histories = Histories.of_both(targets, raters)
    results = {search: Nearest.empty(len(targets), depth) for search in searches}
    unresolved = {search: _can_qualify(search, target_histories) for search in searches}
    for search in filter(agreement.applies_to, searches):
        ratings = (_get_target_ratings(targets), raters.rating)
        matchable = agreement.can_match_exactly(target_histories)
        _fill_perfect_matches_by_rating(
            results[search], target_histories, rater_histories, matchable, *ratings
        )
        unresolved[search] &= results[search].level[:, -1] < PERFECT
        if (_RUN_COST - 1) * np.count_nonzero(unresolved[search]) * len(
            raters
        ) > _SIEVE_COST:
            rows = np.flatnonzero(unresolved.pop(search))
            sieve.fill_neighbour_lists(
                results[search],
                search,
                target_histories,
                rater_histories,
                rows,
                ratings,
                _get_similarity_floors(targets),
                draft & matchable,
            )
    for support in set(map(_effective_min_support, unresolved)):
        eligible = {
            search: mask
            for search, mask in unresolved.items()
            if _effective_min_support(search) == support
        }
        bands = [(np.arange(len(targets)), np.zeros(len(raters)))]
        if (
            all(search.similarity == "msd" for search in eligible)
            and len(raters) > _FIRST_RUN * depth
        ):
            bands = _iter_rating_bands(
                targets, raters, np.any(list(eligible.values()), axis=0)
            )
        for rows, distance in bands:
            _scan(
                results,
                target_histories,
                rater_histories,
                {search: rows[mask[rows]] for search, mask in eligible.items()},
                distance,
            )
    return [results[search] for search in searches]


def _compute_search_bounds(
    searches: Sequence[SearchSpec], targets: Rows, cutoff_levels: np.ndarray
) -> dict:
    """Bound each target's true neighbours, given the last level in its current list. Return their minimum level
    (``floor``, with one unit of rounding tolerance) and their ``lowest`` and ``highest`` possible product rating.
    """
    floor = np.maximum(cutoff_levels - 1, 0)
    target_ratings = _get_target_ratings(targets)
    distance = np.sqrt(targets.ratings.lengths * (PERFECT / np.maximum(floor, 1) - 1))
    bounded = (
        all(search.similarity == "msd" for search in searches)
        & (floor > 0)
        & ~np.isnan(target_ratings)
    )
    lowest = np.where(bounded, target_ratings - distance, -np.inf)
    highest = np.where(bounded, target_ratings + distance, np.inf)
    return dict(floor=floor, lowest=lowest, highest=highest)


def _group_by_piece(targets: Rows, raters: Rows) -> Iterator[tuple[Rows, Rows]]:
    """Cogroup targets and raters by product and ``piece``, keeping keys present in both. Raters are sorted by id."""

    def index_by_piece(rows: Rows) -> dict:
        piece_groups = [
            group[idx]
            for group in group_indices(rows.product_id)
            for idx in group_indices(rows.piece[group])
        ]
        return {
            (rows.product_id[idx[0]], rows.piece[idx[0]]): idx for idx in piece_groups
        }

    target_groups = index_by_piece(targets)
    rater_groups = index_by_piece(raters)
    for key in target_groups.keys() & rater_groups.keys():
        yield targets[target_groups[key]], raters[
            rater_groups[key][np.argsort(raters.customer_id[rater_groups[key]])]
        ]


def weighted_means(
    searches: Sequence[SearchSpec], averages: Sequence[AverageSpec], at, targets, raters
) -> Iterator[dict]:
    """Yield each target's ``shifts`` and neighbour ``counts`` per average, a ``final`` flag, and its search bounds."""
    for piece_targets, piece_raters in _group_by_piece(targets, raters):
        is_single_shard = piece_targets.n_shards[0] == 1
        results = _nearest(
            searches,
            max(average.k for average in averages),
            piece_targets,
            piece_raters,
            draft=not is_single_shard,
        )
        cutoff_levels = np.min(
            [neighbours.level[:, -1] for neighbours in results], axis=0
        )
        yield dict(
            compute_neighbour_averages(results, averages, piece_raters.values.matrix)
            | _compute_search_bounds(searches, piece_targets, cutoff_levels),
            customer_id=piece_targets.customer_id,
            product_id=piece_targets.product_id,
            final=is_single_shard | (cutoff_levels == PERFECT),
        )


def nearest(
    searches: Sequence[SearchSpec], depth: int, at, targets: Rows, raters: Rows
) -> Iterator[dict]:
    """Emit one row for each of a target's ``depth`` nearest raters per piece, excluding those below its ``floor``."""
    for piece_targets, piece_raters in _group_by_piece(targets, raters):
        for search_idx, neighbours in enumerate(
            _nearest(searches, depth, piece_targets, piece_raters)
        ):
            selected = target, _ = np.nonzero(
                neighbours.level >= _get_similarity_floors(piece_targets)[:, None]
            )
            yield dict(
                customer_id=piece_targets.customer_id[target],
                product_id=piece_targets.product_id[target],
                search=search_idx,
                neighbour_id=piece_raters.customer_id[neighbours.rating[selected]],
                similarity=neighbours.similarity[selected],
                values=piece_raters.values.matrix[neighbours.rating[selected]],
            )


def shortlists(
    searches: Sequence[SearchSpec], depth: int, at, targets: Rows, raters: Rows
) -> Iterator[dict]:
    """Collect the output of ``nearest`` into one row of arrays per target, search and piece."""
    for matches in (
        Rows(**columns) for columns in nearest(searches, depth, at, targets, raters)
    ):
        if len(matches):
            group_starts = np.flatnonzero(
                np.append(True, matches.customer_id[1:] != matches.customer_id[:-1])
            )
            lengths = np.diff(group_starts, append=len(matches))
            yield dict(
                {
                    name: getattr(matches, name)[group_starts]
                    for name in ("customer_id", "product_id")
                },
                search=matches.search,
                neighbour_ids=Ragged(matches.neighbour_id, lengths),
                similarities=Ragged(matches.similarity, lengths),
                values=Ragged(
                    matches.values.ravel(), lengths * matches.values.shape[1]
                ),
            )


def merged_means(
    n_searches: int, averages: Sequence[AverageSpec], at, lists: Rows
) -> Iterator[dict]:
    """Merge each target's ``shortlists`` and compute ``shifts`` and ``counts`` over the nearest neighbours overall."""
    lists, depth = lists.sorted_by("product_id", "customer_id"), max(
        average.k for average in averages
    )
    key_changed = (lists.customer_id[1:] != lists.customer_id[:-1]) | (
        lists.product_id[1:] != lists.product_id[:-1]
    )
    is_first = np.append(True, key_changed)
    target, search = (
        np.repeat(column, lists.similarities.lengths)
        for column in (np.cumsum(is_first) - 1, lists.search)
    )
    # Ties are broken by position, so sort each target's neighbours by id.
    order = np.lexsort((lists.neighbour_ids.values, target))
    search = search[order]
    similarity = lists.similarities.values[order]
    results = [
        Nearest.empty(np.count_nonzero(is_first), depth) for _ in range(n_searches)
    ]
    for search_idx, neighbours in enumerate(results):
        rows = np.flatnonzero(search == search_idx)
        # Batch targets with similar neighbour counts to reduce padding.
        for batch in (
            rows[group]
            for group in group_indices(np.bincount(target[rows])[target[rows]] // depth)
        ):
            neighbours.admit(
                target[batch],
                Nearest(
                    quantize_scores(similarity[batch]).astype(np.int64),
                    similarity[batch],
                    batch,
                ),
            )
    means = compute_neighbour_averages(
        results, averages, lists.values.values.reshape(len(similarity), -1)[order]
    )
    yield dict(
        means,
        customer_id=lists.customer_id[is_first],
        product_id=lists.product_id[is_first],
    )
