"""Tests for best-selling products whose raters span many shards.

Predictions must match an exhaustive search while probing only a few shards per customer-product pair.
"""

from unittest.mock import patch

import numpy as np
import pytest

from basketrec import limits
from basketrec.kernels import rater_scan, sieve
from basketrec.kernels.neighbours import AverageSpec, SearchSpec
from basketrec.models import Neighbours, TrainingData, rater_search
from basketrec.operators.tiles import TileGrid
from basketrec.session import session_settings
from tests.support import assert_same_rows, frame
from tests.test_kernels import batches_to_sorted_rows
from tests.test_rater_scan import generate_ratings, with_histories
from tests.test_shuffled_rows import NO_AQE_NO_BROADCAST_CONF, get_shuffle_stats
from tests.test_sieve import jitter_ratings


@pytest.mark.parametrize("n_shards", [6, 24])
def test_shards_probed_per_pair_stay_bounded_as_shard_count_grows(spark, n_shards):
    exprs = (
        "id div 2 AS customer_id",
        "id % 2 AS product_id",
        "pmod(hash(id div 2), 9973) / 7 + id % 3 AS rating",
    )
    ratings = spark.range(100 * n_shards, numPartitions=2).selectExpr(*exprs)
    data = TrainingData.of(ratings)
    algorithm = Neighbours("baseline", k=3)
    expected = algorithm.fit(data).transform(ratings).toArrow()
    with session_settings(
        spark, NO_AQE_NO_BROADCAST_CONF | {limits.SHARD_RATINGS.key: 100}
    ):
        predictions = algorithm.fit(data).transform(ratings)
        # The largest shuffle feeds the search: one row per target per probed shard, plus one row per rater.
        assert max(get_shuffle_stats(predictions))[0] < (3 + 1) * data.n_ratings
        assert_same_rows(predictions.toArrow(), expected)


@pytest.mark.parametrize(("n_buyers", "copies"), [(140, 1), (420, 3)])
def test_slices_grow_within_bounds_to_reduce_rater_replication(spark, n_buyers, copies):
    exprs = (
        "id div 3 AS customer_id",
        "id % 3 AS product_id",
        "1D + pmod(hash(id), 9) AS rating",
    )
    ratings = spark.range(3 * n_buyers, numPartitions=2).selectExpr(*exprs)
    data = TrainingData.of(ratings)
    algorithm = Neighbours("basic")
    expected = algorithm.fit(data).transform(ratings).toArrow()
    with session_settings(spark, {limits.BLOCK_ROWS.key: 280}):
        with patch.object(
            TileGrid, "run", autospec=True, side_effect=TileGrid.run
        ) as run_spy:
            assert_same_rows(algorithm.fit(data).transform(ratings).toArrow(), expected)
        assert run_spy.call_args.kwargs["raters"].count() == copies * data.n_ratings


@pytest.mark.parametrize(
    ("offset", "scale", "noise"),
    [(0, 1, 0), (0, 1, 1e-6), (-3, 1, 1), (1e15, 1, 0), (0, 3e4, 0)],
)
@pytest.mark.parametrize(
    "search",
    [SearchSpec("msd", 1, 0), SearchSpec("msd", 2, 0.3), SearchSpec("cosine", 2, 1e-9)],
)
@pytest.mark.parametrize("block_raters", [16, 2048])
def test_first_shard_bounds_do_not_prune_true_neighbours(
    offset, scale, noise, search, block_raters
):
    ratings = {
        pair: offset + scale * r
        for pair, r in jitter_ratings(generate_ratings(400), noise).items()
        if sum(pair) % 7
    }
    pairs = [(customer, 0) for customer in range(400)]
    targets = with_histories(pairs, ratings)
    raters = with_histories(filter(ratings.__contains__, pairs), ratings)
    raters.values.values[:], average_specs = raters.customer_id, [AverageSpec(0, 5, 0)]
    column_names = "customer_id", "neighbour_id", "similarity"
    expected = batches_to_sorted_rows(
        rater_scan.nearest([search], 5, None, targets, raters), *column_names
    )
    (full_result,) = rater_scan.weighted_means(
        [search], average_specs, None, targets, raters
    )
    with patch.object(sieve, "_BLOCK_RATERS", block_raters), patch.object(
        rater_scan, "_SIEVE_COST", 0
    ):
        targets.n_shards = targets.n_shards * 3
        (shard_result,) = rater_scan.weighted_means(
            [search], average_specs, None, targets, raters[:120]
        )
        targets.floor = shard_result["floor"]
        assert (
            batches_to_sorted_rows(
                rater_scan.nearest([search], 5, None, targets, raters), *column_names
            )
            == expected
        )
    assert all(
        shard_result["lowest"][customer]
        <= ratings[rater, 0]
        <= shard_result["highest"][customer]
        for customer, rater, _ in expected
    )
    assert np.array_equal(
        shard_result["shifts"][shard_result["final"]],
        full_result["shifts"][shard_result["final"]],
    )


@pytest.mark.parametrize("sampled_per_shard", [1, 1024])
def test_ties_break_by_smaller_id_regardless_of_shard_boundaries(
    spark, sampled_per_shard
):
    rows = [
        (customer % 2, customer, product, r - 2)
        for (customer, product), r in generate_ratings(500).items()
        if (customer + product) % 7 and product < 20
    ]
    ratings = frame(
        spark, rows, "part int, customer_id bigint, product_id bigint, rating double"
    )
    pairs = spark.range(1500).selectExpr(
        "int(id % 2) AS part", "id % 500 AS customer_id", "id div 500 AS product_id"
    )
    data = TrainingData.of(ratings)
    algorithm = Neighbours("baseline", k=12)
    expected = algorithm.fit(data).transform(pairs).toArrow()
    with (
        session_settings(
            spark, {limits.SHARD_RATINGS.key: 90, limits.BLOCK_ROWS.key: 400}
        ),
        patch.object(rater_search, "_SAMPLED_PER_SHARD", sampled_per_shard),
    ):
        assert_same_rows(algorithm.fit(data).transform(pairs).toArrow(), expected)
