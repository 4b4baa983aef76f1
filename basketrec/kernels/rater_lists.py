"""Find each customer's top unrated products in a catalogue chunk, given the full histories of the chunk's raters."""

from collections.abc import Iterator, Sequence

import numpy as np

from basketrec.kernels import agreement, sieve
from basketrec.kernels.columns import Rows, group_indices, slices, quantize_scores
from basketrec.kernels.histories import Histories
from basketrec.kernels.neighbours import (
    AverageSpec,
    Nearest,
    SearchSpec,
    compute_neighbour_averages,
)


def top_products(
    search: SearchSpec,
    averages: Sequence[AverageSpec],
    n: int,
    at,
    customers: Rows,
    raters: Rows,
    products: Rows,
) -> Iterator[dict]:
    """Yield each customer's top ``n`` products per ``trial``.

    Only the first shard of a multi-shard product is available. Pairs it cannot resolve are emitted without a trial.
    """
    if not len(customers) or not len(raters):
        return
    customer_histories, rater_histories = Histories.of_both(customers, raters)
    products = products.sorted_by("product_id")
    depth = max(average.k for average in averages)
    raters_by_product = [
        group[np.argsort(raters.customer_id[group])]
        for group in group_indices(raters.product_id)
    ]
    value_columns = [average.value for average in averages]
    for batch_slice in slices(np.full(len(customers), depth)):
        batch = customers[batch_slice]
        batch_histories = customer_histories[batch_slice]
        offsets = batch.customer_offsets.matrix[:, value_columns]
        scales = batch.scales.matrix[:, value_columns]
        owner = np.repeat(np.arange(len(batch)), batch_histories.lengths)
        matchable = agreement.can_match_exactly(batch_histories)
        top_n = _TopProducts(len(batch), len(averages), n)
        for rater_idx in raters_by_product:
            product_id = raters.product_id[rater_idx[0]]
            is_unrated = np.ones(len(batch), bool)
            is_unrated[owner[batch.rated_ids.values == product_id]] = False
            neighbours = Nearest.empty(len(batch), depth)
            resolved = agreement.fill_perfect_matches(
                neighbours,
                batch_histories,
                rater_histories[rater_idx],
                np.flatnonzero(is_unrated & matchable),
            )
            if raters.n_shards[rater_idx[0]] > 1:
                yield dict(
                    customer_id=batch.customer_id[is_unrated & ~resolved],
                    product_id=product_id,
                )
            else:
                sieve.fill_neighbour_lists(
                    neighbours,
                    search,
                    batch_histories,
                    rater_histories[rater_idx],
                    np.flatnonzero(is_unrated & ~resolved),
                )
                resolved = is_unrated
            means = compute_neighbour_averages(
                [neighbours], averages, raters.values.matrix[rater_idx]
            )
            product_offsets = products.product_offsets.matrix[
                np.searchsorted(products.product_id, product_id), value_columns
            ]
            top_n.offer(
                product_id,
                resolved,
                offsets + product_offsets + scales * means["shifts"],
                means["counts"],
            )
        yield top_n.emit(batch.customer_id)


class _TopProducts:
    """Running top products, indexed by customer, trial and rank. Products arrive in id order, so lower ids win ties."""

    def __init__(self, *shape: int):
        self._scores = np.full(shape, -np.inf)
        self._ids = np.zeros(shape, np.int64)
        self._counts = np.zeros(shape, np.int64)

    def offer(
        self, product_id: int, mask: np.ndarray, scores: np.ndarray, counts: np.ndarray
    ) -> None:
        improved = np.nonzero(
            mask[:, None]
            & (quantize_scores(scores) > quantize_scores(self._scores[:, :, -1]))
        )
        last_slot = *improved, -1
        self._scores[last_slot], self._ids[last_slot], self._counts[last_slot] = (
            scores[improved],
            product_id,
            counts[improved],
        )
        order = np.argsort(
            -quantize_scores(self._scores[improved]), axis=1, kind="stable"
        )
        for array in (self._scores, self._ids, self._counts):
            array[improved] = np.take_along_axis(array[improved], order, axis=1)

    def emit(self, customer_ids: np.ndarray) -> dict:
        filled = row, trial, _ = np.nonzero(self._scores > -np.inf)
        columns = dict(
            product_id=self._ids[filled],
            score=self._scores[filled],
            n_neighbours=self._counts[filled],
        )
        return dict(columns, customer_id=customer_ids[row], trial=trial)
