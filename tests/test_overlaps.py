"""Tests for neighbour search with a minimum number of co-rated products.

Results must match an exhaustive search while computing exact similarities for only a small fraction of pairs.
"""

from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from basketrec.kernels import columns, neighbours, overlaps
from basketrec.kernels.columns import Rows
from basketrec.kernels.neighbours import PERFECT, UNQUALIFIED, SearchSpec
from tests.test_kernels import (
    IDS,
    SLICE_CELLS,
    batches_to_sorted_rows,
    deterministic_settings,
)
from tests.test_rater_scan import make_shard, generate_ratings

RATINGS = st.dictionaries(
    st.tuples(IDS, IDS),
    st.sampled_from([-1.0, 0.0, 1.0, 1.00001, 2.0, 7.5]),
    min_size=25,
)
MEASURES = st.sampled_from(["cosine", "msd", "pearson"])
FLOORS = st.sampled_from([UNQUALIFIED, PERFECT // 2])
NEIGHBOUR_COLUMNS = "customer_id", "rank", "neighbour_id", "n_shared", "similarity"


def make_tile(ratings: dict, floor: int = UNQUALIFIED) -> tuple:
    shard = make_shard(ratings)
    ids = np.unique(shard.customer_id)
    return (
        None,
        shard,
        shard,
        Rows(customer_id=ids, floor=np.full(len(ids), float(floor))),
    )


@deterministic_settings
@given(RATINGS, MEASURES, FLOORS, st.sampled_from([1, 1e-30, 1e30]), SLICE_CELLS)
def test_overlap_prefilter_matches_exhaustive_search(
    ratings, measure, floor, scale, slice_cells
):
    search = SearchSpec(measure, 3, 1e-9)
    tile = make_tile({pair: scale * r for pair, r in ratings.items()}, floor)
    expected = batches_to_sorted_rows(
        neighbours.nearest([search], 2, *tile), *NEIGHBOUR_COLUMNS
    )
    with patch.object(columns, "SLICE_CELLS", slice_cells), patch.object(
        overlaps, "_RUN", 2
    ):
        assert (
            batches_to_sorted_rows(
                overlaps.nearest(search, 2, *tile), *NEIGHBOUR_COLUMNS
            )
            == expected
        )


def test_computes_exact_cosine_for_few_pairs():
    search = SearchSpec("cosine", 3, 1e-9)
    tile = make_tile(generate_ratings(2000))
    expected = batches_to_sorted_rows(
        neighbours.nearest([search], 3, *tile), *NEIGHBOUR_COLUMNS
    )
    pair_counts = []
    cosine = overlaps.SIMILARITY_MEASURES["cosine"]
    with (
        patch.dict(
            overlaps.SIMILARITY_MEASURES,
            cosine=lambda pairs: pair_counts.append(len(pairs.n_shared))
            or cosine(pairs),
        ),
        patch.object(overlaps, "_RUN", 64),
    ):
        assert (
            batches_to_sorted_rows(
                overlaps.nearest(search, 3, *tile), *NEIGHBOUR_COLUMNS
            )
            == expected
        )
    assert sum(pair_counts) < 2000**2 / 50
