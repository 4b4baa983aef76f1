"""Tests that MSD neighbour search stays exact and scores few pairs when targets have too few perfect matches."""

from unittest.mock import patch

import numpy as np
import pytest

from basketrec import limits
from basketrec.kernels import columns, neighbours, rater_scan
from basketrec.kernels.neighbours import AverageSpec, SearchSpec
from basketrec.models import Neighbours, TrainingData
from basketrec.session import session_settings
from tests.support import assert_same_rows
from tests.test_kernels import batches_to_sorted_rows, make_pair_rows
from tests.test_rater_scan import make_shard, generate_ratings, with_histories
from tests.test_shuffled_rows import NO_AQE_NO_BROADCAST_CONF, get_shuffle_stats


def jitter_ratings(ratings: dict, noise: float) -> dict:
    rng = np.random.default_rng(1)
    return {pair: rating + noise * rng.random() for pair, rating in ratings.items()}


@pytest.mark.parametrize(
    ("offset", "scale", "noise"),
    [
        (0, 1, 0),
        (0, 1, 1e-4),
        (-3, 1, 1),
        (1e6, 1, 1),
        (0, 1e-5, 0),
        (0, 1e-30, 0),
        (0, 2e4, 0),
        (0, 1e25, 0),
    ],
)
@pytest.mark.parametrize(
    ("block_raters", "most_popular"), [(3, 96), (64, 4), (2048, 96)]
)
@pytest.mark.parametrize("min_similarity", [0, 0.5])
def test_single_precision_does_not_drop_neighbours(
    offset, scale, noise, block_raters, most_popular, min_similarity
):
    ratings = {
        pair: offset + scale * r
        for pair, r in jitter_ratings(generate_ratings(200), noise).items()
        if sum(pair) % 7
    }
    targets = [(customer, product) for customer in range(200) for product in (0, 1)]
    search = SearchSpec("msd", 1, min_similarity)
    shard = make_shard(ratings)
    target_rows = make_pair_rows(
        targets, floor=np.full(len(targets), neighbours.UNQUALIFIED)
    )
    column_names = "customer_id", "product_id", "neighbour_id", "similarity"
    expected = batches_to_sorted_rows(
        neighbours.nearest([search], 5, None, shard, shard, target_rows), *column_names
    )
    with (
        patch.multiple(
            "basketrec.kernels.sieve",
            _BLOCK_RATERS=block_raters,
            _MOST_POPULAR=most_popular,
        ),
        patch.object(rater_scan, "_SIEVE_COST", 0),
        patch.object(columns, "SLICE_CELLS", 20_000),
    ):
        scan_inputs = with_histories(targets, ratings), with_histories(ratings, ratings)
        assert (
            batches_to_sorted_rows(
                rater_scan.nearest([search], 5, None, *scan_inputs), *column_names
            )
            == expected
        )


@pytest.mark.parametrize("count", [1000, 8000])
def test_scored_raters_per_target_are_bounded_without_rating_ties(count):
    ratings = {
        (customer, product): r
        for (customer, product), r in jitter_ratings(generate_ratings(count), 1).items()
        if product or customer % 4
    }
    targets = [(customer, 0) for customer in range(count)]
    scan_inputs = with_histories(targets, ratings), with_histories(
        [pair for pair in targets if pair in ratings], ratings
    )
    pair_counts = []
    similarity_fn = rater_scan.SIMILARITY_MEASURES["msd"]
    with patch.dict(
        rater_scan.SIMILARITY_MEASURES,
        msd=lambda pairs: pair_counts.append(len(pairs.n_shared))
        or similarity_fn(pairs),
    ):
        (means,) = rater_scan.weighted_means(
            [SearchSpec("msd", 1, 0)], [AverageSpec(0, 10, 0)], None, *scan_inputs
        )
    assert (means["counts"] == 10).all() and sum(pair_counts) < 40 * count


@pytest.mark.parametrize(
    ("centring", "first_product", "step"),
    [("zscore", 0, 0.25), ("baseline", 2**40, 0.1), ("basic", -2, 1)],
)
def test_neighbours_are_shuffled_as_one_row_per_target_and_shard(
    spark, centring, first_product, step
):
    column_exprs = (
        f"{first_product} + id % 4 AS product_id",
        f"{step}D * pmod(hash(id), 50) AS rating",
    )
    ratings_df = spark.range(600).selectExpr("id div 4 AS customer_id", *column_exprs)
    data = TrainingData.of(ratings_df)
    algorithm = Neighbours(centring)
    expected = algorithm.fit(data).transform(ratings_df).toArrow()
    with session_settings(
        spark, NO_AQE_NO_BROADCAST_CONF | {limits.SHARD_RATINGS.key: 200}
    ):
        scored_df = algorithm.fit(data).transform(ratings_df)
        # The largest shuffle is the search input: each target is replicated to three shards, each rater sent once.
        assert max(get_shuffle_stats(scored_df))[0] == (3 + 1) * data.n_ratings
        assert_same_rows(scored_df.toArrow(), expected)
