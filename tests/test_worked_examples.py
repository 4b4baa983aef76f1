"""Test cases small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from basketrec import models
from basketrec.functions.numeric import divide_half_even, round_half_even
from basketrec.functions.text import format_decimal, parse_decimal
from basketrec.operators import evaluation, lists
from tests.support import frame, collect_sorted_rows

A, B, C, D, X, Y, Z = range(1, 8)
RATING_SCHEMA = "customer_id bigint, product_id bigint, rating double"

RATINGS = {
    1: {A: 5, B: 3, C: 4},
    2: {A: 4, B: 2, D: 5},
    3: {A: 1, C: 2, D: 3},
    4: {B: 4, D: 2},
}

# Customer ID -> (recommended products, train products, test products).
HISTORIES = {
    1: ([X, Y], [A], [A, X, Z]),
    2: ([Y, X], [B], [B]),
    3: ([X, Y], [A], [Z]),
    4: ([X, Z], [B], [X, Y, Z]),
}


@pytest.fixture
def ratings(spark):
    return frame(
        spark,
        [
            (customer, *entry)
            for customer, history in RATINGS.items()
            for entry in history.items()
        ],
        RATING_SCHEMA,
    )


@pytest.fixture
def run(spark):
    recommendation_rows = [
        (0, customer, rank, product)
        for customer, (recommended, *_) in HISTORIES.items()
        for rank, product in enumerate(recommended, start=1)
    ]
    splits = (
        [
            (customer, product, 1)
            for customer, history in HISTORIES.items()
            for product in history[split]
        ]
        for split in (1, 2)
    )
    recommendations_df = frame(
        spark,
        recommendation_rows,
        "run_id bigint, customer_id bigint, rank int, product_id bigint",
    )
    return recommendations_df, *[frame(spark, rows, RATING_SCHEMA) for rows in splits]


def test_outlier_keeps_near_zero_similarity_neighbours_unless_min_similarity_is_set(
    spark, ratings
):
    with_outlier_df = ratings.union(frame(spark, [(9, A, 1e6)], RATING_SCHEMA))
    pair_df = frame(spark, [(9, B)], "customer_id bigint, product_id bigint")
    prediction = models.Neighbours().fit(with_outlier_df).transform(pair_df).first()
    assert (prediction.n_neighbours, prediction.estimate) == (
        2,
        pytest.approx(2.5, abs=1e-5),
    )
    assert (
        models.Neighbours(min_similarity=1e-9)
        .fit(with_outlier_df)
        .transform(pair_df)
        .first()
        .was_impossible
    )


@pytest.mark.parametrize("row", [(None, A, 1.0), (9, A, None), (9, A, math.nan)])
def test_fit_rejects_invalid_ratings(row, spark, ratings):
    with pytest.raises(models.UnsuitableRatings):
        models.Baseline().fit(ratings.union(frame(spark, [row], RATING_SCHEMA)))


def test_computes_summary_metrics(run):
    metrics = evaluation.compute_summary_metrics(*run, size=2).first()
    assert (metrics.hit_rate, metrics.precision_at_n, metrics.recall_at_n) == (
        0.67,
        0.5,
        0.39,
    )
    assert metrics.list_uniqueness == 0.75
    assert (
        evaluation.compute_summary_metrics(*run, size=2, threshold=2).first().hit_rate
        == 0.33
    )


def test_hits_count_only_in_lists_that_reach_the_threshold(run):
    recommendations_df, _, test_df = run
    assert collect_sorted_rows(
        evaluation.hits(recommendations_df, test_df), "customer_id", "product_id"
    ) == [(1, X), (4, X), (4, Z)]
    assert collect_sorted_rows(
        evaluation.hits(recommendations_df, test_df, threshold=2),
        "customer_id",
        "product_id",
    ) == [(4, X), (4, Z)]


def test_product_search_matches_substring_or_whole_name(spark, run):
    products_df = frame(
        spark, [(Y, "green tea"), (Z, "tea")], "product_id bigint, product_name string"
    )
    assert collect_sorted_rows(
        lists.count_lists_with_product(run[0], products_df, "tea")
    ) == [(0, 4, 0)]
    assert collect_sorted_rows(
        lists.count_lists_with_product(run[0], products_df, "tea", whole_name=True)
    ) == [(0, 1, 3)]


def test_half_even_rounding_matches_python_round(spark):
    fractions_df = spark.range(-2000, 2000).selectExpr(
        "id div 40 AS a", "pmod(id, 40) + 1 AS b"
    )
    a, b = F.col("a"), F.col("b")
    rounded_df = fractions_df.select(
        a, b, divide_half_even(a, b), round_half_even(a / b, 2)
    )
    for dividend, divisor, rounded_int, rounded_2dp in rounded_df.collect():
        assert (
            rounded_int == round(dividend / divisor)
            and rounded_2dp == round(dividend / divisor * 100) / 100
        )


def test_format_and_parse_decimal_round_trip(spark):
    values = [0.0, -0.5, 0.1 + 0.2, 1.25e-7, 3e15, 12345678.9]
    values_df = frame(
        spark,
        [(value,) for value in [*values, None, math.nan, math.inf]],
        "value double",
    )
    formatted = [
        row[0] for row in values_df.select(format_decimal(F.col("value"))).collect()
    ]
    assert formatted[-3:] == ["-"] * 3
    assert [
        row[0]
        for row in values_df.select(
            parse_decimal(format_decimal(F.col("value")))
        ).collect()
    ][:-3] == values
