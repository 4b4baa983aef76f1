"""Small synthetic input tables covering edge cases: ties, missing values, duplicates and extreme values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from basketrec import schemas

SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "export_lines": schemas.EXPORT_LINES,
    "products": schemas.PRODUCTS,
    "customers": schemas.CUSTOMERS,
    "ratings": schemas.RATINGS,
    "offer_lists": schemas.OFFER_LISTS,
    "customer_factors": schemas.CUSTOMER_FACTORS,
    "product_factors": schemas.PRODUCT_FACTORS,
    "training_log": schemas.TRAINING_LOG,
    "evaluation_log": schemas.EVALUATION_LOG,
    "search_trials": schemas.SEARCH_TRIALS,
    "cv_results": schemas.CV_RESULTS,
}

WALK_IN_CUSTOMER_ID = 0
CUSTOMER_IDS = [
    WALK_IN_CUSTOMER_ID,
    -(2**63),
    -7,
    2**53,
    2**53 + 1,
    2**63 - 1,
    *range(10, 40),
]
PRODUCT_IDS = [-3, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(95, 106)]
NAMES = [
    "tea",
    "Tea",
    "tea ",
    "",
    "café",
    "café",
    "Ａ",
    "\U0001f375",
    "ICED BREW",
    "iced brew",
    None,
]
NON_PRODUCTS = ["ΠΡΟΣΦΟΡΑ 1+1", "προσφορα", "FREE  ΚΑΦΕΣ", "xFREE ΧΥΜΟΣ"]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
NUMERIC_STRINGS = [
    "0.45",
    "0.450",
    "0.6",
    "0.60",
    "0",
    "-0.0",
    "-2",
    "-",
    "nan",
    None,
    " 0.9",
    "0.9\n",
    "1e3",
    ".5",
    "5.",
    "",
]
CUTOFF = datetime(2020, 6, 1)


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_invoice_lines(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements or [None]) if rng.random() < 0.04 else value

    product_names = dict(zip(PRODUCT_IDS, [*NAMES, *NON_PRODUCTS, "tea"], strict=True))
    lines = []
    for invoice in range(450):
        customer = rng.choice(
            [WALK_IN_CUSTOMER_ID] * 8
            + CUSTOMER_IDS[1:9] * 2
            + [rng.choice(CUSTOMER_IDS)]
        )
        timestamp = CUTOFF + rng.choice(
            [
                timedelta(days=rng.randint(-9, 9)),
                timedelta(microseconds=rng.randint(-1, 0)),
            ]
        )
        for product in rng.choices(
            PRODUCT_IDS[timestamp >= CUTOFF :], k=rng.randint(1, 4)
        ):
            customer_fields = maybe_corrupt(customer), maybe_corrupt(
                NAMES[customer % len(NAMES)], *NAMES
            )
            product_fields = maybe_corrupt(product), maybe_corrupt(
                product_names[product]
            )
            amounts = [
                maybe_corrupt(value, *INVALID_NUMBERS)
                for value in (
                    rng.choice([1.0, 1.0, 2.0, 0.25, 7.0]),
                    2.5,
                    invoice + 1.0,
                )
            ]
            line = (
                len(lines),
                invoice,
                *customer_fields,
                *product_fields,
                maybe_corrupt(timestamp, None, CUTOFF),
                *amounts,
            )
            lines += [line] * maybe_corrupt(1, 2, 3)
    return lines


def _ratings(rng: random.Random) -> list[tuple]:
    values_by_kind = {
        "quantity": [0.0, 1.0, 1.0, 1.0, 2.0, 0.1, 9.5],
        "frequency1": [0.0, 0.01, 0.02, 0.29, 1.0],
        "frequency2": [0.57],
    }
    rows = []
    for split, customers, products in (
        ("train", CUSTOMER_IDS[:-2], PRODUCT_IDS[1:]),
        ("test", CUSTOMER_IDS[:20] + CUSTOMER_IDS[25:], PRODUCT_IDS),
    ):
        for customer in customers:
            count = (
                len(products)
                if customer == WALK_IN_CUSTOMER_ID
                else rng.choice([1, 2, 3, 5, 8, 11])
            )
            for product in rng.sample(products, count):
                rows += [
                    (customer, product, rng.choice(values), kind, split)
                    for kind, values in values_by_kind.items()
                ]
    constant_rating_rows = [
        (500, product, 0.1, "quantity", "train") for product in PRODUCT_IDS[1:8]
    ]
    isolated_customer_rows = [
        (501, 777, 3.0, "quantity", "train"),
        (501, 100, 1.0, "quantity", "test"),
        (500, 100, 1.0, "quantity", "test"),
    ]
    unknown_kind_rows = [
        (1, 1, 1.0, "Quantity", "train"),
        (1, 1, 2.0, "other", "train"),
        (2, 1, 3.0, "other", "test"),
    ]
    return rows + constant_rating_rows + isolated_customer_rows + unknown_kind_rows


def _generate_offer_lists(rng: random.Random) -> list[tuple]:
    return [
        (customer, run, run in (3, 4), rank, product)
        for run, customers in enumerate(
            [CUSTOMER_IDS, CUSTOMER_IDS[::2], [998], [*CUSTOMER_IDS, 998], [998]]
        )
        for customer in customers
        for rank, product in enumerate(
            rng.choice([PRODUCT_IDS[:4], rng.sample(PRODUCT_IDS, rng.randint(1, 10))]),
            start=1,
        )
    ]


def _generate_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[0.0] * 10, *[[rng.uniform(-1, 1) for _ in range(10)] for _ in range(5)]]
    return [
        (entity_id, rng.choice([0.0, -0.3]), rng.choice(vectors)) for entity_id in ids
    ]
