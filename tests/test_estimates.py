"""Compare randomized and sketch-based results with exact values."""

import numpy as np
import pytest
from basketrec.functions.hashing import uniform
from basketrec.operators import profiling as profile
from basketrec.operators import splitting
from basketrec.operators.ratings import get_rating_triples
from basketrec.sources.tables import Tables
from tests.support import collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def train(spark, sample_dir):
    return get_rating_triples(Tables(spark, sample_dir).ratings)


def test_approx_distinct_counts_ignore_duplicates_and_partitioning(spark):
    id_exprs = [f"id AS {name}" for name in profile.DISTINCT_COUNT_COLUMNS.values()]
    lines = spark.range(100_000, numPartitions=1).selectExpr(
        *id_exprs, "TIMESTAMP_NTZ '2020-01-01' AS delivered_at"
    )
    summary, summary_with_duplicates = map(
        profile.approx_dataset_summary, (lines, lines.union(lines).repartition(5))
    )
    assert collect_sorted_rows(summary.drop("n_rows")) == collect_sorted_rows(
        summary_with_duplicates.drop("n_rows")
    )
    assert summary.filter("scope = 'all'").first().n_invoices == pytest.approx(
        100_000, rel=0.03
    )


def recall_with_ties(retrieved, ground_truth) -> float:
    """Compute recall, counting any neighbour at least as close as the customer's farthest true neighbour as a hit."""
    threshold = retrieved.customer_id.map(
        ground_truth.groupby("customer_id").similarity.min()
    )
    return (retrieved.similarity.round(9) >= threshold.round(9)).sum() / len(
        ground_truth
    )


def test_random_split_depends_only_on_seed(train):
    split_rows = collect_sorted_rows(splitting.random_split(train))
    n_validation = sum(split == "validation" for *_, split in split_rows)
    assert (
        len(split_rows) == train.count()
        and abs(n_validation - 0.2 * len(split_rows)) <= 2 * len(split_rows) ** 0.5
    )
    assert (
        collect_sorted_rows(splitting.random_split(train.repartition(7))) == split_rows
    )
    assert collect_sorted_rows(splitting.random_split(train, seed=1)) != split_rows


def test_customer_sample_depends_only_on_seed(train):
    sample = collect_sorted_rows(splitting.sample_customers(train))
    assert (
        collect_sorted_rows(
            splitting.sample_customers(train.union(train.limit(99)).repartition(7))
        )
        == sample
    )
    assert collect_sorted_rows(splitting.sample_customers(train, seed=1)) != sample
