"""Tests for MSD neighbour search using bitsets or a single comparison against all raters."""

from unittest.mock import patch

import numpy as np
import pytest

from basketrec import limits
from basketrec.kernels import agreement, neighbours, rater_scan
from basketrec.kernels.neighbours import SearchSpec
from basketrec.models import Neighbours, TrainingData
from basketrec.session import session_settings
from tests.support import assert_same_rows
from tests.test_kernels import batches_to_sorted_rows, make_pair_rows
from tests.test_rater_scan import make_shard, generate_ratings, with_histories


def test_targets_with_enough_perfect_neighbours_skip_similarity_computation():
    ratings = {pair: min(rating, 2.0) for pair, rating in generate_ratings(500).items()}
    buyers = with_histories([(customer, 0) for customer in range(500)], ratings)
    with patch.dict(rater_scan.SIMILARITY_MEASURES, msd=None):
        actual = batches_to_sorted_rows(
            rater_scan.nearest([SearchSpec("msd", 1, 0)], 10, None, buyers, buyers),
            "similarity",
        )
    assert actual == [(1.0,)] * 5000


@pytest.mark.parametrize("run_cost", [1, 3, 1000])
@pytest.mark.parametrize("noise", [0, 1e-5, 0.37])
@pytest.mark.parametrize("min_similarity", [0, 0.5])
def test_neighbours_are_independent_of_scan_exit_point(run_cost, noise, min_similarity):
    ratings = {
        pair: r + noise * (r == 3 and pair[0] % 2)
        for pair, r in generate_ratings(300).items()
        if sum(pair) % 7
    }
    targets = [(customer, product) for customer in range(300) for product in (0, 1)]
    search = SearchSpec("msd", 1, min_similarity)
    shard = make_shard(ratings)
    target_rows = make_pair_rows(
        targets, floor=np.full(len(targets), neighbours.UNQUALIFIED)
    )
    column_names = "customer_id", "product_id", "neighbour_id", "similarity"
    expected = batches_to_sorted_rows(
        neighbours.nearest([search], 5, None, shard, shard, target_rows), *column_names
    )
    with patch.object(rater_scan, "_RUN_COST", run_cost), patch.object(
        agreement, "_FIRST_WORDS", 1
    ):
        scan_inputs = with_histories(targets, ratings), with_histories(ratings, ratings)
        assert (
            batches_to_sorted_rows(
                rater_scan.nearest([search], 5, None, *scan_inputs), *column_names
            )
            == expected
        )


@pytest.mark.parametrize("centring", ["means", "basic", "zscore", "baseline"])
def test_perfect_neighbour_predictions_match_exhaustive_search(spark, centring):
    pair_ids = spark.range(1200).filter("pmod(hash(id), 2) = 0")
    ratings = pair_ids.selectExpr(
        "id div 6 AS customer_id", "id % 6 AS product_id", "1D + id % 12 AS rating"
    )
    data = TrainingData.of(ratings)
    algorithm = Neighbours(centring, k=3)
    expected = algorithm.fit(data).transform(ratings).toArrow()
    with session_settings(spark, {limits.BLOCK_ROWS.key: 500}), patch.dict(
        rater_scan.SIMILARITY_MEASURES, msd=None
    ):
        assert_same_rows(algorithm.fit(data).transform(ratings).toArrow(), expected)
