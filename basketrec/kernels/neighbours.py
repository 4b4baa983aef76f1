"""Find the nearest raters within one tile for a block of customers.

A *target* is a query for one customer's neighbours, either among the raters of one product or among all raters. A
*search* defines the similarity measure and the qualifying thresholds; several searches share one pass. A rater's
*level* is their quantized similarity, used as the sort key, or ``UNQUALIFIED``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from basketrec.kernels.columns import (
    Ragged,
    Rows,
    group_indices,
    locate_ids,
    slices,
    quantize_scores,
    concat_ranges,
)
from basketrec.kernels.scoring import ScoreMatrix
from basketrec.kernels.similarity import CoRatings, Raters

UNQUALIFIED, PERFECT = -1, 10**9

# Approximate cost of comparing two customers known to share a product, relative to comparing an arbitrary pair.
_NARROW_COST = 4

# Size of a customer's pool of closest raters: candidates per requested neighbour, capped at 1/N of all raters.
_CLOSEST_PER_NEIGHBOUR, _CLOSEST_SHARE = 256, 8

# Below this pool size, a full scan of the ratings is faster.
_FEWEST_CLOSEST = 2048

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class SearchSpec(NamedTuple):
    similarity: str
    min_support: int
    min_similarity: float


class AverageSpec(NamedTuple):
    """A weighted mean of one column of the raters' ``values`` over the top ``k`` neighbours of a search."""

    search: int
    k: int
    value: int


class Nearest(NamedTuple):
    """Neighbour lists with one row per target, nearest first. Each neighbour is an index into the raters' ``ratings``.

    Short lists are padded with level ``UNQUALIFIED`` and similarity 0.
    """

    level: np.ndarray
    similarity: np.ndarray
    rating: np.ndarray

    @classmethod
    def empty(cls, n_targets: int, depth: int) -> "Nearest":
        shape = n_targets, depth
        return cls(
            np.full(shape, UNQUALIFIED), np.zeros(shape), np.zeros(shape, np.intp)
        )

    def mean(self, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return _weighted_mean(self.similarity[:, :k], values[self.rating[:, :k]])

    def admit(self, targets: np.ndarray, new: "Nearest") -> None:
        """Merge one candidate per entry of ``targets`` into the lists. Repeated targets must be contiguous."""
        if not len(targets):
            return
        group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
        rows = targets[group_starts]
        counts = np.diff(group_starts, append=len(targets))
        depth = self.level.shape[1]
        level, similarity, rater = (
            np.append(values, current[rows]) for values, current in zip(new, self)
        )
        keys = ((PERFECT - level) << 32) + rater
        width = depth + counts.max()
        key_matrix = np.full((len(rows), width), np.iinfo(np.int64).max)
        key_matrix[:, :depth] = keys[len(targets) :].reshape(-1, depth)
        key_matrix.ravel()[
            concat_ranges(np.arange(len(rows)) * width + depth, counts)
        ] = keys[: len(targets)]
        positions = np.argsort(key_matrix, axis=1, kind="stable")[:, :depth]
        current_starts = len(targets) + depth * np.arange(len(rows))
        selected = positions + np.where(
            positions < depth, current_starts[:, None], group_starts[:, None] - depth
        )
        for current, values in zip(self, (level, similarity, rater)):
            current[rows] = values[selected]


def _weighted_mean(
    weights: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's similarity-weighted mean (0 if it has no neighbours) and its neighbour count."""
    count = np.count_nonzero(weights, axis=1)
    return (
        np.einsum("tk,tk->t", weights, values)
        / np.where(count > 0, weights.sum(axis=1), 1),
        count,
    )


class SimilarityMatrix(NamedTuple):
    """Similarities for one search, with a row per customer and a column per rater."""

    raters: Raters
    similarity: np.ndarray
    level: np.ndarray

    def among_raters(
        self, rows: np.ndarray, product_ids: np.ndarray, depth: int
    ) -> Nearest:
        starts, lengths = self.raters.of_products(product_ids)
        starts = np.where(lengths > 0, starts, 0)
        keys = np.full(
            (len(rows), depth), UNQUALIFIED << _POSITION_BITS | _POSITION_MASK
        )
        remaining = np.flatnonzero(~self._from_the_closest(rows, starts, lengths, keys))
        for targets in (
            remaining[group] for group in group_indices(product_ids[remaining])
        ):
            product_slice = slice(
                starts[targets[0]], starts[targets[0]] + lengths[targets[0]]
            )
            top_keys = _top_k_keys(
                self.level.take(self.cells(rows[targets], product_slice)), depth
            )
            keys[targets, : top_keys.shape[1]] = top_keys
        level, position = _sort_and_unpack(keys)
        return self._nearest(rows, level, starts[:, None] + position)

    def _from_the_closest(self, rows, starts, lengths, keys: np.ndarray) -> np.ndarray:
        """Fill ``keys`` from each customer's closest raters overall where possible; return a mask of filled targets.

        For a customer whose targets cover much of the catalogue, reading these few histories avoids a full scan.
        """
        raters = self.raters
        depth = keys.shape[1]
        filled = np.zeros(len(rows), bool)
        n_closest = min(
            depth * _CLOSEST_PER_NEIGHBOUR, self.level.shape[1] // _CLOSEST_SHARE
        )
        if n_closest < _FEWEST_CLOSEST:
            return filled
        for row in np.flatnonzero(np.bincount(rows, lengths) > len(raters.ratings) / 4):
            targets = np.flatnonzero((rows == row) & (lengths > 0))
            [level], [column] = _sort_and_unpack(
                _top_k_keys(self.level[row, None], n_closest)
            )
            ratings, ranks = raters.ratings_by(column[level > UNQUALIFIED])
            counts = np.bincount(
                ranks, minlength=int(raters.ratings.product_rank[-1]) + 1
            )
            target_ranks = raters.ratings.product_rank[starts[targets]]
            targets = targets[counts[target_ranks] >= depth]
            target_ranks = target_ranks[counts[target_ranks] >= depth]
            group_starts = (np.cumsum(counts) - counts)[target_ranks, None]
            top_idx = ratings[
                np.argsort(ranks, kind="stable")[group_starts + np.arange(depth)]
            ]
            levels = self.level[row][raters.column[top_idx]].astype(np.int64)
            keys[targets], filled[targets] = (
                levels << _POSITION_BITS
                | _POSITION_MASK - (top_idx - starts[targets, None]),
                True,
            )
        return filled

    def among_others(
        self, rows: np.ndarray, customer_ids: np.ndarray, depth: int
    ) -> Nearest:
        levels = self.level[rows]
        self_column, is_rater = locate_ids(self.raters.customer_ids, customer_ids)
        levels[np.flatnonzero(is_rater), self_column[is_rater > 0]] = UNQUALIFIED
        level, column = _sort_and_unpack(_top_k_keys(levels, depth))
        return self._nearest(rows, level, self.raters.any_rating[column])

    def cells(self, rows: np.ndarray, ratings: np.ndarray | slice) -> np.ndarray:
        """Return the flat matrix indices that pair the given customers with the raters of the given ratings."""
        return rows[:, None] * self.level.shape[1] + self.raters.column[ratings]

    def _nearest(
        self, rows: np.ndarray, level: np.ndarray, rating: np.ndarray
    ) -> Nearest:
        return Nearest(
            level,
            self.similarity.take(self.cells(rows, rating)) * (level > UNQUALIFIED),
            rating,
        )


def _top_k_keys(levels: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's top ``depth`` levels, unsorted and packed with their positions so earlier ones win ties."""
    keys = np.left_shift(levels, _POSITION_BITS, dtype=np.int64)
    keys |= _POSITION_MASK - np.arange(levels.shape[1])
    if levels.shape[1] > depth:
        keys.partition(-depth, axis=1)
    return keys[:, -depth:]


def _sort_and_unpack(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort packed keys in descending order and unpack them into levels and positions."""
    keys = np.sort(keys, axis=1)[:, ::-1]
    return keys >> _POSITION_BITS, _POSITION_MASK - (keys & _POSITION_MASK)


def _compute_similarities(
    pairs: CoRatings, searches: Sequence[SearchSpec], raters: Raters
) -> list[SimilarityMatrix]:
    matrices = []
    cache = {}
    shape = (-1, len(raters.customer_ids))
    for measure, min_support, min_similarity in searches:
        if measure not in cache:
            lowest_support = min(
                search.min_support
                for search in searches
                if search.similarity == measure
            )
            similarity = pairs.similarities(measure, lowest_support)
            cache[measure] = similarity, quantize_scores(similarity).astype(np.int32)
        similarity, quantized = cache[measure]
        qualifies = (pairs.n_shared >= min_support) & (
            quantized >= round(min_similarity * PERFECT)
        )
        level = (quantized - UNQUALIFIED) * qualifies + UNQUALIFIED
        matrices.append(
            SimilarityMatrix(raters, similarity.reshape(shape), level.reshape(shape))
        )
    return matrices


def _iter_customer_slices(
    customer_ids, n_output_cells, history: Rows, raters: Raters
) -> Iterator[tuple[np.ndarray, CoRatings]]:
    """Yield customer slices small enough to compare with all raters at once. ``history`` must be sorted by customer."""
    if not len(raters.customer_ids):
        return
    history = history.of_customers(customer_ids)
    customer_idx = np.searchsorted(customer_ids, history.customer_id)
    n_co_ratings = np.bincount(
        customer_idx, raters.of_products(history.product_id)[1], len(customer_ids)
    )
    for batch in slices(
        np.maximum(np.maximum(n_co_ratings, n_output_cells), len(raters.customer_ids))
    ):
        ids = customer_ids[batch]
        yield ids, CoRatings.between(ids, history.of_customers(ids), raters)


def _prune_raters(targets: Rows, ratings: Rows) -> Iterator[tuple[Rows, Raters]]:
    """Yield all targets with all raters or, when cheaper, each product's targets with only that product's raters."""
    all_raters = Raters.of(ratings)
    if hasattr(targets, "product_id") and len(ratings):
        n_comparisons = all_raters.of_products(targets.product_id)[1].sum()
        n_copied_raters = all_raters.of_products(np.unique(targets.product_id))[1].sum()
        pruned_cost = _NARROW_COST * n_comparisons + n_copied_raters * len(
            ratings
        ) / len(all_raters.customer_ids)
        if pruned_cost < len(np.unique(targets.customer_id)) * len(
            all_raters.customer_ids
        ):
            for group in group_indices(targets.product_id):
                yield targets[group], all_raters.who_rated(targets.product_id[group[0]])
            return
    yield targets, all_raters


def _iter_target_slices(
    targets: Rows, depth: int, history: Rows, ratings: Rows
) -> Iterator[tuple]:
    """Yield batches of targets with their raters, their co-ratings, and each target's row index in the co-ratings."""
    history = history.sorted_by("customer_id", "product_id")
    for target_group, raters in _prune_raters(
        targets.sorted_by("customer_id"), ratings
    ):
        customer_ids, n_targets = np.unique(
            target_group.customer_id, return_counts=True
        )
        for ids, pairs in _iter_customer_slices(
            customer_ids, n_targets * depth, history, raters
        ):
            batch = target_group.of_customers(ids)
            yield batch, raters, pairs, np.searchsorted(ids, batch.customer_id)


def nearest(
    searches: Sequence[SearchSpec],
    depth: int,
    at,
    history: Rows,
    shard: Rows,
    targets: Rows,
) -> Iterator[dict]:
    """Emit one row for each of a target's ``depth`` nearest raters whose level exceeds the target's ``floor``."""
    for batch, raters, pairs, rows in _iter_target_slices(
        targets, depth, history, shard
    ):
        for search_idx, matrix in enumerate(
            _compute_similarities(pairs, searches, raters)
        ):
            if hasattr(batch, "product_id"):
                neighbours = matrix.among_raters(rows, batch.product_id, depth)
            else:
                neighbours = matrix.among_others(rows, batch.customer_id, depth)
            selected = target, position = np.nonzero(
                neighbours.level > batch.floor[:, None]
            )
            yield dict(
                vars(batch[target]),
                search=search_idx,
                rank=position + 1,
                neighbour_id=raters.ratings.customer_id[neighbours.rating[selected]],
                n_shared=pairs.n_shared[
                    matrix.cells(rows, neighbours.rating)[selected]
                ],
                similarity=neighbours.similarity[selected],
                values=raters.values[neighbours.rating[selected]],
            )


def find_nearest_in_group(
    search: SearchSpec, depth: int, at, members: Rows
) -> Iterator[dict]:
    """Find each member's nearest neighbours within the group, keeping those above the member's ``floor``."""
    customer_ids, first_idx = np.unique(members.customer_id, return_index=True)
    customers = Rows(customer_id=customer_ids, floor=members.floor[first_idx])
    return nearest(
        [search],
        depth,
        at,
        history=members,
        shard=members,
        targets=customers[customers.floor < PERFECT],
    )


def weighted_means(
    searches: Sequence[SearchSpec],
    averages: Sequence[AverageSpec],
    at,
    history,
    shard,
    targets,
) -> Iterator[dict]:
    """Compute each target's weighted means from a shard that contains all raters."""
    depth = max(average.k for average in averages)
    for batch, raters, pairs, rows in _iter_target_slices(
        targets, depth, history, shard
    ):
        neighbours = [
            matrix.among_raters(rows, batch.product_id, depth)
            for matrix in _compute_similarities(pairs, searches, raters)
        ]
        yield vars(batch) | compute_neighbour_averages(
            neighbours, averages, raters.values
        )


def compute_neighbour_averages(
    neighbours: Sequence[Nearest], averages: Sequence[AverageSpec], values: np.ndarray
) -> dict:
    """Return weighted means (``shifts``) and neighbour ``counts``, with a row per target and a column per average."""
    shifts, counts = zip(
        *[neighbours[search].mean(values[:, value], k) for search, k, value in averages]
    )
    return dict(shifts=np.column_stack(shifts), counts=np.column_stack(counts))


class Shortlists(NamedTuple):
    """Running top neighbours of customer-product pairs, indexed as ``similarity[pair, search, position]``.

    ``values`` has an extra last axis for the value columns. Short lists are padded with similarity 0.
    """

    similarity: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, neighbours: Sequence[Nearest], raters: Raters) -> "Shortlists":
        similarity, rating = (
            np.stack(arrays, axis=1)
            for arrays in zip(*[(n.similarity, n.rating) for n in neighbours])
        )
        return cls(similarity, raters.values.take(rating, axis=0))

    def after(self, carried: Rows) -> "Shortlists":
        """Merge with the packed neighbours from earlier shards, whose smaller ids win ties, and keep the nearest."""
        n_pairs, n_searches, depth = self.similarity.shape
        filled = np.arange(depth) < carried.lengths.values.reshape(
            n_pairs, n_searches, 1
        )
        previous = Shortlists(
            np.zeros_like(self.similarity), np.zeros_like(self.values)
        )
        previous.similarity[filled] = carried.similarities.values
        previous.values[filled] = carried.neighbour_values.values.reshape(
            -1, self.values.shape[3]
        )
        similarity, values = (
            np.concatenate(arrays, axis=2) for arrays in zip(previous, self)
        )
        levels = np.where(similarity > 0, quantize_scores(similarity), UNQUALIFIED)
        top_idx = np.argsort(-levels, axis=2, kind="stable")[:, :, :depth]
        return Shortlists(
            np.take_along_axis(similarity, top_idx, 2),
            np.take_along_axis(values, top_idx[..., None], 2),
        )

    def mean(self, average: AverageSpec) -> tuple[np.ndarray, np.ndarray]:
        search, k, value = average
        return _weighted_mean(
            self.similarity[:, search, :k], self.values[:, search, :k, value]
        )

    def packed(self, pairs: Rows, mask: np.ndarray) -> dict:
        """Pack the pairs selected by ``mask`` into one row of arrays per customer."""
        pairs = pairs[mask]
        similarity = self.similarity[mask]
        values = self.values[mask]
        customer_ids, group_starts, n_pairs = np.unique(
            pairs.customer_id, return_index=True, return_counts=True
        )
        lengths = np.count_nonzero(similarity, axis=2)
        n_neighbours = np.add.reduceat(lengths.sum(axis=1), group_starts)
        return dict(
            customer_id=customer_ids,
            open_ids=Ragged(pairs.product_id, n_pairs),
            lengths=Ragged(lengths.ravel(), n_pairs * lengths.shape[1]),
            similarities=Ragged(similarity[similarity > 0], n_neighbours),
            neighbour_values=Ragged(
                values[similarity > 0].ravel(), n_neighbours * values.shape[3]
            ),
        )


def top_products(
    searches: Sequence[SearchSpec],
    averages: Sequence[AverageSpec],
    n: int,
    last_for: Sequence[bool],
    at,
    history: Rows,
    shard: Rows,
    customers: Rows,
    products: Rows,
    carried: Rows | None = None,
) -> Iterator[dict]:
    """Yield each customer's top ``n`` unrated products resolved by this shard, plus a packed row of unresolved ones.

    The first shard generates the candidates; later shards continue with those in ``carried``. A pair is resolved
    once all its neighbours have perfect similarity, or when ``last_for`` marks this shard as the last for its part.
    """
    history = history.sorted_by("customer_id", "product_id")
    products = products.sorted_by("product_id")
    customers = customers.sorted_by("customer_id")
    depth = max(average.k for average in averages)
    if carried is not None:
        carried = carried.sorted_by("customer_id")
        customers = customers.of_customers(carried.customer_id)
    raters = Raters.of(shard)
    for ids, co_ratings in _iter_customer_slices(
        customers.customer_id, len(products) * depth * len(searches), history, raters
    ):
        batch = customers.of_customers(ids)
        score_matrix = ScoreMatrix(
            ids, products.product_id, np.full((len(ids), len(products)), -np.inf)
        )
        if carried is None:
            rows, columns = score_matrix.cells_except(history)
        else:
            previous = carried.of_customers(ids)
            rows = np.repeat(np.arange(len(ids)), previous.open_ids.lengths)
            columns = np.searchsorted(products.product_id, previous.open_ids.values)
        pairs = Rows(customer_id=ids[rows], product_id=products.product_id[columns])
        neighbours = [
            matrix.among_raters(rows, pairs.product_id, depth)
            for matrix in _compute_similarities(co_ratings, searches, raters)
        ]
        shortlists = (
            Shortlists.of(neighbours, raters)
            if carried is None
            else Shortlists.of(neighbours, raters).after(previous)
        )

        resolved = last_for[at.part] | (
            quantize_scores(shortlists.similarity[:, :, -1]) == PERFECT
        ).all(axis=1)
        if not resolved.all():
            yield shortlists.packed(pairs, ~resolved)
        counts = np.zeros(score_matrix.scores.shape, np.int64)
        for trial, average in enumerate(averages):
            shift, counts[rows, columns] = shortlists.mean(average)
            offsets, scales = (
                terms.matrix[rows, average.value]
                for terms in (batch.customer_offsets, batch.scales)
            )
            scores = (
                offsets
                + products.product_offsets.matrix[columns, average.value]
                + scales * shift
            )
            score_matrix.scores[rows, columns] = np.where(resolved, scores, -np.inf)
            cells, ranks = score_matrix.best_cells(n, history)
            yield dict(
                score_matrix.emit(cells),
                trial=trial,
                rank=ranks,
                n_neighbours=counts[cells],
            )
