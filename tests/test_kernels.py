"""Compare tile kernels with naive loop implementations, using small slice sizes to force many slices per tile."""

import math
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketrec.kernels import columns, neighbours, scoring
from basketrec.kernels.columns import Ragged, Rows

IDS = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 2**53, 2**53 + 1, 2**63 - 1])
RATINGS = st.dictionaries(
    st.tuples(IDS, IDS),
    st.sampled_from([0.0, 0.1, 1.0, 2.0, 7.5]),
    min_size=1,
    max_size=60,
)
VECTORS = st.dictionaries(
    IDS, st.tuples(*[st.sampled_from([-1.0, 0.0, 0.5])] * 3), min_size=1
)
SLICE_CELLS = st.sampled_from([1, 20, 10**6])

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


def make_pair_rows(pairs, **extra_columns) -> Rows:
    ids = np.array(list(pairs), np.int64).reshape(-1, 2)
    return Rows(customer_id=ids[:, 0], product_id=ids[:, 1], **extra_columns)


def make_vector_rows(key: str, vectors: dict) -> Rows:
    matrix = np.array(list(vectors.values()))
    factors = Ragged(matrix[:, 1:].ravel(), np.full(len(matrix), 2))
    return Rows(**{key: np.array(list(vectors))}, bias=matrix[:, 0], factors=factors)


def batches_to_sorted_rows(batches, *column_names: str) -> list[tuple]:
    return sorted(
        row
        for batch in batches
        for row in zip(*[batch[name].tolist() for name in column_names])
    )


def similarity(measure: str, rating_pairs: list[tuple[float, float]]) -> float:
    x, y = ([Fraction(value) for value in vector] for vector in zip(*rating_pairs))
    if measure == "msd":
        return float(1 / (1 + sum((a - b) ** 2 for a, b in zip(x, y)) / len(x)))
    if measure == "pearson":
        x, y = (
            [value - sum(vector) / len(vector) for value in vector] for vector in (x, y)
        )
    norm = math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
    return sum(a * b for a, b in zip(x, y)) / norm if norm else 0.0


@deterministic_settings
@given(
    RATINGS,
    st.sets(st.tuples(IDS, IDS)),
    st.sampled_from(["msd", "cosine", "pearson"]),
    st.integers(1, 3),
    SLICE_CELLS,
)
def test_nearest_raters_match_reference(
    ratings, targets, measure, min_support, slice_cells
):
    expected = []
    for customer, product in targets:
        candidates = []
        for rater in [user for user, item in ratings if item == product]:
            co_rated = [
                item
                for user, item in ratings
                if user == customer and (rater, item) in ratings
            ]
            if len(co_rated) >= min_support:
                score = similarity(
                    measure,
                    [
                        (ratings[customer, item], ratings[rater, item])
                        for item in co_rated
                    ],
                )
                candidates += (
                    [(-round(score, 9), rater, len(co_rated))]
                    if round(score, 9) > 0
                    else []
                )
        expected += [
            (customer, product, rank, *candidate[1:])
            for rank, candidate in enumerate(sorted(candidates)[:2], start=1)
        ]

    rating_rows = make_pair_rows(
        ratings,
        rating=np.array(list(ratings.values())),
        values=Ragged(np.empty(0), np.zeros(len(ratings), int)),
    )
    target_rows = make_pair_rows(
        targets, floor=np.full(len(targets), neighbours.UNQUALIFIED)
    )
    search = neighbours.SearchSpec(measure, min_support, 1e-9)
    for narrow_cost in (-1000, 1000):
        with patch.object(columns, "SLICE_CELLS", slice_cells), patch.object(
            neighbours, "_NARROW_COST", narrow_cost
        ):
            batches = neighbours.nearest(
                [search], 2, None, rating_rows, rating_rows, target_rows
            )
            assert batches_to_sorted_rows(
                batches, "customer_id", "product_id", "rank", "neighbour_id", "n_shared"
            ) == sorted(expected)


@deterministic_settings
@given(VECTORS, VECTORS, st.sets(st.tuples(IDS, IDS)), st.integers(1, 12), SLICE_CELLS)
def test_embedding_recommendations_and_ranks_match_reference(
    customers, products, pairs, n, slice_cells
):
    expected_top_n, expected_ranks = [], []
    for customer, (customer_bias, *customer_factors) in customers.items():
        scores = {
            product: customer_bias + bias + np.dot(customer_factors, factors)
            for product, (bias, *factors) in products.items()
        }
        ranked_products = sorted(
            scores, key=lambda product: (-scores[product], product)
        )
        unseen = [
            product for product in ranked_products if (customer, product) not in pairs
        ]
        expected_top_n += [
            (customer, rank, product)
            for rank, product in enumerate(unseen[:n], start=1)
        ]
        for product in set(ranked_products) - set(unseen):
            n_outranked = (
                sum(
                    (1 + np.sign(scores[product] - score)) / 2
                    for score in scores.values()
                )
                - 0.5
            )
            expected_ranks.append(
                (customer, product, ranked_products.index(product), n_outranked)
            )

    tile = make_vector_rows("customer_id", customers), make_vector_rows(
        "product_id", products
    )
    known_pairs = make_pair_rows(pairs, score=np.full(len(pairs), np.nan))
    with patch.object(columns, "SLICE_CELLS", slice_cells):
        assert batches_to_sorted_rows(
            scoring.top_products(n, None, *tile, known_pairs),
            "customer_id",
            "rank",
            "product_id",
        ) == sorted(expected_top_n)
        batches = scoring.standings(None, *tile, known_pairs)
        assert batches_to_sorted_rows(
            batches, "customer_id", "product_id", "ahead", "beaten"
        ) == sorted(expected_ranks)


@pytest.mark.parametrize("slice_cells", [1, 10**6])
def test_rows_are_summed_by_index(slice_cells):
    with patch.object(columns, "SLICE_CELLS", slice_cells):
        sums = columns.sum_by(np.array([2, 0, 2]), np.arange(9.0).reshape(3, 3), 4)
    assert sums.tolist() == [[3, 4, 5], [0, 0, 0], [6, 8, 10], [0, 0, 0]]


def test_searching_overall_nearest_raters_first_reduces_similarity_lookups():
    rng = np.random.default_rng(0)
    pairs = np.argwhere(rng.random((20_000, 40)) < np.geomspace(0.5, 0.0005, 40))
    values = Ragged(np.empty(0), np.zeros(len(pairs), int))
    rating_rows = make_pair_rows(
        pairs, rating=rng.geometric(0.3, len(pairs)).astype(float), values=values
    )
    target_rows = make_pair_rows(
        np.argwhere(np.ones((20, 41))), floor=np.full(20 * 41, neighbours.UNQUALIFIED)
    )
    original_cells = neighbours.SimilarityMatrix.cells
    lookup_counts = []

    def cells_spy(*args) -> np.ndarray:
        lookup_counts[-1] += original_cells(*args).size
        return original_cells(*args)

    def run_search() -> list[tuple]:
        lookup_counts.append(0)
        with patch.object(neighbours.SimilarityMatrix, "cells", cells_spy):
            batches = neighbours.nearest(
                [neighbours.SearchSpec("msd", 1, 0)],
                10,
                None,
                rating_rows,
                rating_rows,
                target_rows,
            )
            return batches_to_sorted_rows(
                batches,
                "customer_id",
                "product_id",
                "rank",
                "neighbour_id",
                "similarity",
            )

    pruned_result = run_search()
    with patch.object(neighbours, "_FEWEST_CLOSEST", math.inf):
        assert pruned_result == run_search()
    assert lookup_counts[0] < lookup_counts[1] / 10
