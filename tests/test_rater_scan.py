"""Neighbours that are searched for product by product: the same as from all pairs, for far fewer comparisons."""

from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from basketrec import limits
from basketrec.kernels import columns, neighbours, rater_scan
from basketrec.kernels.columns import Ragged, Rows
from basketrec.kernels.neighbours import AverageSpec, SearchSpec
from basketrec.models import Neighbours, TrainingData
from basketrec.models.neighbours import CENTRINGS
from basketrec.models.rater_search import RatersByProduct
from basketrec.session import session_settings
from tests.support import assert_same_rows
from tests.test_kernels import (
    IDS,
    SLICE_CELLS,
    batches_to_sorted_rows,
    make_pair_rows,
    deterministic_settings,
)

NEAR_TIES = st.dictionaries(
    st.tuples(IDS, IDS), st.sampled_from([0.0, 1.0, 1.00001, 2.0, 7.5]), min_size=25
)


def with_histories(pairs, ratings: dict) -> Rows:
    histories = {}
    for (customer, product), rating in sorted(ratings.items()):
        histories.setdefault(customer, {})[product] = rating
    pairs = [pair for pair in pairs if pair[0] in histories]
    own = [histories[customer] for customer, _ in pairs]
    lengths = np.array([len(history) for history in own], int)
    ones = np.ones(len(own), int)
    return make_pair_rows(
        pairs,
        rating=np.array([ratings.get(pair, np.nan) for pair in pairs]),
        values=Ragged(np.zeros(len(own)), ones),
        rated_ids=Ragged(
            np.array([product for history in own for product in history], np.int64),
            lengths,
        ),
        ratings=Ragged(
            np.array([rating for history in own for rating in history.values()]),
            lengths,
        ),
        piece=ones,
        n_shards=ones,
    )


def make_shard(ratings: dict) -> Rows:
    values = Ragged(np.zeros(len(ratings)), np.ones(len(ratings), int))
    return make_pair_rows(
        ratings, rating=np.array(list(ratings.values())), values=values
    )


def generate_ratings(count: int) -> dict:
    """Everyone buys product 0 and seven of sixty others, mostly in small quantities."""
    chance = np.random.default_rng(0)
    baskets = [[0, *(1 + chance.permutation(60)[:7]).tolist()] for _ in range(count)]
    return {
        (who, what): float(chance.geometric(0.3))
        for who, basket in enumerate(baskets)
        for what in basket
    }


def count_scored_pairs(search: SearchSpec, count: int) -> int:
    ratings = generate_ratings(count)
    measured = []
    measure = rater_scan.SIMILARITY_MEASURES[search.similarity]
    buyers = with_histories([(customer, 0) for customer in range(count)], ratings)
    counting = {
        search.similarity: lambda pairs: measured.append(len(pairs.n_shared))
        or measure(pairs)
    }
    with patch.dict(rater_scan.SIMILARITY_MEASURES, counting):
        list(
            rater_scan.weighted_means(
                [search], [AverageSpec(0, 10, 0)], None, buyers, buyers
            )
        )
    return sum(measured)


@deterministic_settings
@given(
    NEAR_TIES,
    st.sets(st.tuples(IDS, IDS)),
    st.sampled_from(["msd", "cosine", "pearson"]),
    SLICE_CELLS,
)
def test_a_scan_that_stops_early_finds_the_neighbours_of_a_full_comparison(
    ratings, targets, measure, slice_cells
):
    targets = sorted(targets | set(ratings))
    everyone = make_shard(ratings)
    wanted = make_pair_rows(
        targets, floor=np.full(len(targets), neighbours.UNQUALIFIED)
    )
    names = "customer_id", "product_id", "neighbour_id", "similarity"
    for search in (SearchSpec(measure, min_support, 1e-9) for min_support in (1, 2, 3)):
        expected = batches_to_sorted_rows(
            neighbours.nearest([search], 2, None, everyone, everyone, wanted), *names
        )
        with (
            patch.object(columns, "SLICE_CELLS", slice_cells),
            patch.multiple(rater_scan, _FIRST_RUN=1, _LONGEST_RUN=2, _SMALLEST_BAND=2),
        ):
            sides = with_histories(targets, ratings), with_histories(ratings, ratings)
            assert (
                batches_to_sorted_rows(
                    rater_scan.nearest([search], 2, None, *sides), *names
                )
                == expected
            )


def test_comparisons_grow_with_the_buyers_of_a_product_and_not_with_their_square():
    few, many = (
        count_scored_pairs(SearchSpec("msd", 1, 0), count) for count in (1000, 8000)
    )
    assert many <= 8 * few and many < 8000**2 / 50


def assert_same_estimates_by_product(spark, trials: list[Neighbours]) -> None:
    cells = spark.range(1200).filter("pmod(hash(id), 12) >= id % 12")
    ratings = cells.selectExpr(
        "id div 12 AS customer_id",
        "id % 12 AS product_id",
        "1D + pmod(hash(-id), 2) AS rating",
    )
    pairs = spark.range(1313).selectExpr(
        "int(id div 13) AS customer_id", "int(id % 13) AS product_id"
    )
    data = TrainingData.of(ratings)
    expected = Neighbours.fit_trials(data, trials).transform(pairs).toArrow()
    with (
        session_settings(
            spark, {limits.SHARD_RATINGS.key: 300, limits.BLOCK_ROWS.key: 400}
        ),
        patch.object(
            RatersByProduct, "run", autospec=True, side_effect=RatersByProduct.run
        ) as run,
    ):
        assert_same_rows(
            Neighbours.fit_trials(data, trials).transform(pairs).toArrow(), expected
        )
    assert [call.kwargs["all_shards"] for call in run.call_args_list] == [False, True]


def test_settings_that_share_a_search_get_their_own_estimates_from_sharded_best_sellers(
    spark,
):
    trials = [
        Neighbours("means", 2, "cosine", 5),
        Neighbours("zscore", 3, "pearson"),
        Neighbours("baseline", 4),
    ]
    assert_same_estimates_by_product(spark, trials)


def test_pairs_that_share_too_few_products_are_not_measured():
    assert 0 < count_scored_pairs(SearchSpec("cosine", 5, 1e-9), 1000) < 1000**2 / 100


def test_targets_that_the_first_shard_settles_keep_their_estimates(spark):
    assert_same_estimates_by_product(
        spark, [Neighbours(centring, k=2) for centring in CENTRINGS]
    )
