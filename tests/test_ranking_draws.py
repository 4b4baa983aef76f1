"""Tests for product sampling in the ranking losses."""

import numpy as np
import pytest
from basketrec.kernels.training import (
    CUSTOMER,
    PRODUCT,
    RatingBlock,
    sum_by_unique_index,
)


def make_block(interactions: np.ndarray) -> RatingBlock:
    customers, products = np.nonzero(interactions)
    return RatingBlock(customers, products, np.ones(len(customers), np.float32))


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_batch_updates_are_summed_by_id(n_rows):
    rng = np.random.default_rng(0)
    indices = rng.integers(400, size=n_rows)
    updates = rng.random((n_rows, 3), np.float32)
    expected = np.zeros((400, 3))
    np.add.at(expected, indices, updates)
    unique_ids, sums = sum_by_unique_index(indices, updates)
    assert np.array_equal(unique_ids, np.unique(indices)) and np.array_equal(
        sums, expected[unique_ids].astype(np.float32)
    )
