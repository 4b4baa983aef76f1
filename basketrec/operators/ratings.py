"""Implicit ratings derived from purchase quantity and frequency, since there are no explicit ratings.

``quantity``    units purchased
``frequency1``  fraction of the customer's invoices that contain the product
``frequency2``  purchases of the product divided by the customer's number of distinct quantity values
``bias1``       absolute deviation of ``frequency1`` from the product's mean
``bias2``       absolute deviation of ``frequency2`` from the product's mean
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_all
from basketrec.functions.numeric import divide_half_even, rounded_ratio
from basketrec.operators.joins import Lookup
from basketrec.operators.splitting import PAIR_KEYS, TEST, TRAIN
from basketrec.workspace import materialize

QUANTITY, FREQUENCY1, FREQUENCY2, BIAS1, BIAS2 = KINDS = (
    "quantity",
    "frequency1",
    "frequency2",
    "bias1",
    "bias2",
)

# Lowercase aliases for the rating kinds.
ALIASES = {
    "q": QUANTITY,
    "f1": FREQUENCY1,
    "f2": FREQUENCY2,
    "b1": BIAS1,
    "b2": BIAS2,
    "new_frequency1": BIAS1,
    "new_frequency2": BIAS2,
}


def resolve_kind(name: str) -> str:
    """Resolve a case-insensitive name or alias to its canonical rating kind."""
    kind = ALIASES.get(name.lower(), name.lower())
    if kind not in KINDS:
        raise ValueError(
            f"unknown rating kind {name!r}; use one of {', '.join([*KINDS, *ALIASES])}"
        )
    return kind


def filter_by_kind(ratings: DataFrame, kind: str) -> DataFrame:
    return ratings.filter(F.col("rating_kind") == resolve_kind(kind))


def get_rating_triples(
    ratings: DataFrame, kind: str = QUANTITY, split: str = TRAIN
) -> DataFrame:
    """Return the (customer, product, rating) triples for one rating kind and split."""
    return (
        filter_by_kind(ratings, kind)
        .filter(F.col("split") == split)
        .select(*PAIR_KEYS, "rating")
    )


def get_train_test_ratings(
    ratings: DataFrame, kind: str = QUANTITY
) -> tuple[DataFrame, DataFrame]:
    return get_rating_triples(ratings, kind, TRAIN), get_rating_triples(
        ratings, kind, TEST
    )


def with_rating_scale(ratings: DataFrame, kind: str) -> DataFrame:
    """Return both splits of one rating kind, with the min and max train rating added to each row."""
    min_val, max_val = (
        get_rating_triples(ratings, kind).agg(F.min("rating"), F.max("rating")).first()
    )
    scale_columns = [
        F.lit(min_val).cast("double").alias("scale_min"),
        F.lit(max_val).cast("double").alias("scale_max"),
    ]
    return filter_by_kind(ratings, kind).select(
        "split", *PAIR_KEYS, "rating", *scale_columns
    )


def derive_ratings(lines: DataFrame) -> DataFrame:
    """Derive all five rating kinds from merged lines with a ``split`` column, independently for each split."""
    pairs = lines.groupBy("split", *PAIR_KEYS).agg(
        F.sum("quantity").alias(QUANTITY), F.count("*").alias("n_lines")
    )
    customer_counts = lines.groupBy("split", "customer_id").agg(
        F.count_distinct("invoice_id").alias("n_invoices"),
        F.count_distinct("quantity").alias("n_quantities"),
    )
    wide_ratings = pairs.join(customer_counts, ["split", "customer_id"]).select(
        "split",
        *PAIR_KEYS,
        QUANTITY,
        rounded_ratio("n_lines", "n_invoices").alias(FREQUENCY1),
        rounded_ratio("n_lines", "n_quantities").alias(FREQUENCY2),
    )
    base_ratings = materialize(wide_ratings).unpivot(
        ["split", *PAIR_KEYS], None, "rating_kind", "rating"
    )
    return union_all([base_ratings, debias(base_ratings)]).select(
        "rating_kind", "split", *PAIR_KEYS, "rating"
    )


def debias(ratings: DataFrame) -> DataFrame:
    """Derive ``bias1`` and ``bias2`` from the frequency ratings, with ``product_mean`` and ``signed_rating``.

    Uses fixed-point arithmetic (integer thousandths), so rounding a halfway mean does not depend on row order.
    """
    frequencies = ratings.filter(
        F.col("rating_kind").isin(FREQUENCY1, FREQUENCY2)
    ).select(
        F.when(F.col("rating_kind") == FREQUENCY1, BIAS1)
        .otherwise(BIAS2)
        .alias("rating_kind"),
        "split",
        *PAIR_KEYS,
        (F.rint(F.col("rating") * 100).cast("long") * 10).alias("thousandths"),
    )
    product_keys = ["rating_kind", "split", "product_id"]
    means = frequencies.groupBy(*product_keys).agg(
        divide_half_even(F.sum("thousandths"), F.count("*")).alias("mean")
    )
    deviation = (F.col("thousandths") - F.col("mean")) / 1000
    return (
        Lookup.measured(means)
        .join(frequencies, product_keys)
        .select(
            "rating_kind",
            "split",
            *PAIR_KEYS,
            (F.col("mean") / 1000).alias("product_mean"),
            deviation.alias("signed_rating"),
            F.abs(deviation).alias("rating"),
        )
    )


def compute_unit_shares(lines: DataFrame) -> DataFrame:
    """Rate each product by its share of all the units that the customer bought in the split."""
    pairs = materialize(
        lines.groupBy("split", *PAIR_KEYS).agg(F.sum("quantity").alias("units"))
    )
    totals = pairs.groupBy("split", "customer_id").agg(
        F.sum("units").alias("customer_units")
    )
    return pairs.join(totals, ["split", "customer_id"]).withColumn(
        "rating", rounded_ratio("units", "customer_units")
    )


def add_purchases(ratings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Upsert quantity ratings by adding new purchases, reporting each pair's ``old_rating`` and ``action``."""
    combined = union_all(
        [ratings.select(*PAIR_KEYS, "rating"), purchases.select(*PAIR_KEYS, "quantity")]
    )
    totals = combined.groupBy(*PAIR_KEYS).agg(
        F.max("rating").alias("old_rating"), F.sum("quantity").alias("added")
    )
    old_rating = F.col("old_rating")
    delta = F.col("added")
    return totals.select(
        *PAIR_KEYS,
        old_rating,
        (F.coalesce(old_rating, F.lit(0.0)) + F.coalesce(delta, F.lit(0.0))).alias(
            "rating"
        ),
        F.when(old_rating.isNull(), "inserted")
        .when(delta.isNull(), "unchanged")
        .otherwise("updated")
        .alias("action"),
    )
