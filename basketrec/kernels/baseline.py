"""Alternating least squares for the baseline model, expressed as a recurrence on the product biases alone.

A customer's bias is their total residual minus their products' biases, times ``w = 1 / (reg_u + n)``. Substituting
into the product update gives ``b <- (total - pull + coupling @ b) / (reg_i + count)``, where ``pull`` is the
``w``-weighted sum of the raters' totals and ``coupling`` sums ``w`` over the raters that two products share. All terms
are additive across customer blocks and are stored as one matrix per ``reg_u``, with one row per product.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from basketrec.kernels.columns import Rows, locate_ids, slices, concat_ranges

_COUNT, _TOTAL, _PULL, _COUPLING = range(4)


def block_terms(penalties: Sequence[float], at, ratings: Rows) -> Iterator[dict]:
    ratings = ratings.sorted_by("customer_id")
    product_ids, codes = np.unique(ratings.product_id, return_inverse=True)
    starts, lengths = locate_ids(ratings.customer_id, ratings.customer_id)
    customer_totals = np.bincount(starts, ratings.rating)[starts]
    weights = 1 / np.add.outer(penalties, lengths)

    size = len(product_ids)
    terms = np.zeros((len(penalties), size, _COUPLING + size))
    terms[:, :, _COUNT], terms[:, :, _TOTAL] = np.bincount(codes), np.bincount(
        codes, ratings.rating
    )
    terms[:, :, _PULL] = [
        np.bincount(codes, weight * customer_totals) for weight in weights
    ]
    for chunk in slices(lengths):
        indices = (
            np.repeat(codes[chunk] * size, lengths[chunk])
            + codes[concat_ranges(starts[chunk], lengths[chunk])]
        )
        for matrix, weight in zip(terms, weights):
            coupling = np.bincount(
                indices, np.repeat(weight[chunk], lengths[chunk]), size * size
            )
            matrix[:, _COUPLING:] += coupling.reshape(size, size)
    yield _pack_terms(product_ids, terms)


def added_terms(at, blocks: Rows) -> Iterator[dict]:
    yield _pack_terms(*_sum_block_terms(blocks))


def product_biases(
    trials: Sequence[tuple[int, int, float]], at, blocks: Rows
) -> Iterator[dict]:
    """Compute a ``bias_<n>`` column for each trial, given as (iteration count, ``reg_u`` index, ``reg_i``)."""
    product_ids, terms = _sum_block_terms(blocks)
    biases = {}
    for trial_index, (n_iterations, reg_u_index, reg_i) in enumerate(trials):
        count, total, pull = terms[reg_u_index, :, :_COUPLING].T
        bias = total / (reg_i + count)
        for _ in range(n_iterations - 1):
            bias = (total - pull + terms[reg_u_index, :, _COUPLING:] @ bias) / (
                reg_i + count
            )
        biases[f"bias_{trial_index}"] = bias
    yield dict(biases, product_id=product_ids, n_ratings=terms[0, :, _COUNT])


def _pack_terms(product_ids: np.ndarray, terms: np.ndarray) -> dict:
    return dict(product_ids=product_ids[None], terms=terms.reshape(1, -1))


def _sum_block_terms(blocks: Rows) -> tuple[np.ndarray, np.ndarray]:
    product_ids = np.unique(blocks.product_ids.values)
    total = None
    for block_product_ids, flat_terms in zip(blocks.product_ids, blocks.terms):
        terms = flat_terms.reshape(
            -1, len(block_product_ids), _COUPLING + len(block_product_ids)
        )
        if total is None:
            total = np.zeros(
                (len(terms), len(product_ids), _COUPLING + len(product_ids))
            )
        rows = np.searchsorted(product_ids, block_product_ids)
        total[:, rows[:, None], np.r_[:_COUPLING, _COUPLING + rows]] += terms
    return product_ids, total
