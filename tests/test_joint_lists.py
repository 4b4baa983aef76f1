"""Tests for recommendations from multiple neighbour models that share one search.

The search is partitioned by product when the raters span multiple shards.
"""

from unittest.mock import patch

import pytest

from basketrec import limits
from basketrec.models import Neighbours, TrainingData
from basketrec.models.neighbour_search import NeighbourSearch
from basketrec.models.neighbours import CENTRINGS
from basketrec.session import session_settings
from basketrec.sources.store import Table
from tests.support import assert_same_rows


@pytest.fixture
def ratings(spark):
    pair_ids = spark.range(1200).filter("pmod(hash(id), 12) >= id % 12")
    return pair_ids.selectExpr(
        "id div 12 AS customer_id",
        "id % 12 AS product_id",
        "1D + pmod(hash(-id), 2) AS rating",
    )


def test_sharded_recommendations_do_not_pass_neighbours_between_shards(spark, ratings):
    data = TrainingData.of(ratings)
    trials = [Neighbours(name, k=2 + i % 2) for i, name in enumerate(CENTRINGS)]
    expected = Neighbours.fit_trials(data, trials).recommend(3).toArrow()
    with (
        session_settings(
            spark, {limits.SHARD_RATINGS.key: 400, limits.BLOCK_ROWS.key: 500}
        ),
        patch.object(NeighbourSearch, "top_products", None),
    ):
        assert_same_rows(
            Neighbours.fit_trials(data, trials).recommend(3).toArrow(), expected
        )
