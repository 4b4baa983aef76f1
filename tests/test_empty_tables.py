import pytest

from basketrec.queries.catalogue import discover_queries
from tests.support import run_selected_queries

# Reports with a fixed row count. All other queries return no rows for empty input tables.
FIXED_ROW_COUNTS = dict(
    preparation_funnel=16,
    numeric_summary=3,
    approx_quartiles=9,
    column_quality=10,
    duplicate_rows=1,
    dataset_summary=3,
    approx_dataset_summary=3,
    ranking_summary=1,
    cross_validate_algorithms=11,
    grid_search_baseline=18,
    grid_search_baseline_sgd=21,
    grid_search_knn=18,
    compare_algorithm_lists=14,
    randomized_search_factor_models=20,
    randomized_search_neighbour_models=15,
    ranking_search=12,
)


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("query", list(discover_queries().values()))
def test_query_handles_empty_tables(query, empty_outcomes):
    assert empty_outcomes[query].result().num_rows == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
