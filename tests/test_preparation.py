from datetime import datetime

import pyarrow.parquet as pq
import pytest

from basketrec import schemas
from basketrec.operators import ratings
from tests.support import frame, collect_sorted_rows

COFFEE = 9
OLD_COFFEE = 1
TEA = 2
CAKE = 3
OFFER = 8

# Sample sales rows: (invoice ID, customer ID, product ID, product name, timestamp, quantity).
SALES = [
    (1, 1, OLD_COFFEE, "coffee", "2020-01-10 09:00:00", 1),
    (1, 1, OLD_COFFEE, "coffee", "2020-01-10 09:00:00", 1),
    (1, 1, TEA, "tea", "2020-01-10 09:00:00", 1),
    (2, 1, OLD_COFFEE, "coffee", "2020-02-10 09:00:00", 1),
    (3, 1, OLD_COFFEE, "coffee", "2020-05-31 23:59:59", 1),
    (3, 1, OFFER, "ΠΡΟΣΦΟΡΑ 1+1", "2020-05-31 23:59:59", 1),
    (4, 2, TEA, "tea", "2020-03-01 09:00:00", 3),
    (5, 2, TEA, "tea", "2020-03-02 09:00:00", -1),
    (6, 1, COFFEE, "coffee", "2020-06-01 00:00:00", 1),
    (6, 1, TEA, "tea", "2020-06-01 00:00:00", 1),
    (7, 2, CAKE, "cake", "2020-07-01 09:00:00", 1),
    (8, 3, TEA, "tea", "2020-07-02 09:00:00", 1),
]


@pytest.fixture
def lines(spark):
    rows = [
        (
            line_id,
            invoice,
            customer,
            None,
            product,
            name,
            datetime.fromisoformat(timestamp),
            float(quantity),
            1.0,
            1.0,
        )
        for line_id, (
            invoice,
            customer,
            product,
            name,
            timestamp,
            quantity,
        ) in enumerate(SALES)
    ]
    return frame(spark, rows, schemas.INVOICE_LINES.toDDL())


def test_resolve_kind_matches_aliases_case_insensitively():
    aliases = [
        "Q",
        "QUANTITY",
        "f1",
        "F2",
        "b1",
        "new_Frequency1",
        "B2",
        "NEW_FREQUENCY2",
    ]
    expected_kinds = [
        "quantity",
        "quantity",
        "frequency1",
        "frequency2",
        "bias1",
        "bias1",
        "bias2",
        "bias2",
    ]
    assert list(map(ratings.resolve_kind, aliases)) == expected_kinds
    with pytest.raises(ValueError, match="unknown rating kind"):
        ratings.resolve_kind("stars")


def test_product_mean_rounds_half_even_to_three_decimals(spark):
    frequencies = {1: [0.01, 0.0, 0.0, 0.0], 2: [0.03, 0.0, 0.0, 0.0]}
    rows = [
        (i, product, value, "frequency1", "train")
        for product in (1, 2)
        for i, value in enumerate(frequencies[product])
    ]
    debiased_df = ratings.debias(frame(spark, rows, schemas.RATINGS.toDDL()))
    assert collect_sorted_rows(
        debiased_df.select("product_id", "product_mean").distinct()
    ) == [(1, 0.002), (2, 0.008)]
