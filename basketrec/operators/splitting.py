"""Train, validation and test splits for purchases and ratings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.hashing import uniform
from basketrec.operators.joins import Lookup

TRAIN, TEST = "train", "test"
PAIR_KEYS = ["customer_id", "product_id"]

# Inclusive start of the test period, and the minimum invoice count for a customer to be active in a period.
CUTOFF = datetime(2020, 6, 1)
MIN_INVOICES = 10


def delivered_before(cutoff: datetime) -> Column:
    """Check whether delivery precedes ``cutoff`` in wall-clock time, regardless of the session time zone."""
    return F.col("delivered_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def split_label(cutoff: datetime = CUTOFF) -> Column:
    """Return ``train`` before the cutoff, ``test`` at or after it, and null if the delivery time is null."""
    return F.when(delivered_before(cutoff), TRAIN).when(~delivered_before(cutoff), TEST)


def split_by_time(lines: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Drop lines with a null delivery time and add the ``split`` column."""
    return lines.filter(F.col("delivered_at").isNotNull()).withColumn(
        "split", split_label(cutoff)
    )


def get_active_customers(
    lines: DataFrame, min_invoices: int = MIN_INVOICES
) -> DataFrame:
    """For each split, return the customers with at least ``min_invoices`` distinct invoices in it."""
    invoice_counts = lines.groupBy("split", "customer_id").agg(
        F.count_distinct("invoice_id").alias("n_invoices")
    )
    return invoice_counts.filter(F.col("n_invoices") >= min_invoices)


def get_keys_in_both_splits(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` that occur in both train and test."""
    in_both = F.bool_or(F.col("split") == TRAIN) & F.bool_or(F.col("split") == TEST)
    return df.groupBy(key).agg(in_both.alias("in_both")).filter("in_both").select(key)


def align_splits(lines: DataFrame, min_invoices: int = MIN_INVOICES) -> DataFrame:
    """Filter to customers who are active in both splits, then to the products that remain in both.

    Each filter runs once, so dropping a product may leave a customer in only one split. ``lines`` is scanned three
    times and should be persisted or materialized.
    """
    active_lookup = Lookup.measured(
        get_keys_in_both_splits(
            get_active_customers(lines, min_invoices), "customer_id"
        )
    )
    active_lines = active_lookup.join(lines, "customer_id", "left_semi")
    shared_products = Lookup.measured(
        get_keys_in_both_splits(active_lines, "product_id")
    )
    return shared_products.join(active_lines, "product_id", "left_semi").select(
        *lines.columns
    )


def random_split(
    ratings: DataFrame, validation_fraction: float = 0.2, seed: int = 0
) -> DataFrame:
    """Set each rating's ``side`` to ``validation`` with probability ``validation_fraction``, otherwise to ``fit``."""
    is_validation = uniform(seed, "split", *PAIR_KEYS) < validation_fraction
    return ratings.withColumn(
        "side", F.when(is_validation, "validation").otherwise("fit")
    )


def sample_customers(ratings: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``n`` customers uniformly without replacement, with a 1-based ``draw`` index."""
    candidates = (
        ratings.select("customer_id")
        .distinct()
        .withColumn("ticket", uniform(seed, "sample", "customer_id"))
    )
    sampled = candidates.orderBy("ticket", "customer_id").limit(n)
    sorted_sample = sampled.agg(
        F.sort_array(F.collect_list(F.struct("ticket", "customer_id"))).alias("drawn")
    )
    indexed_sample = sorted_sample.select(
        F.posexplode("drawn.customer_id").alias("position", "customer_id")
    )
    return indexed_sample.select((F.col("position") + 1).alias("draw"), "customer_id")


def get_top_rated_products(ratings: DataFrame) -> DataFrame:
    """Return each customer's top-rated product and its rating, breaking ties by smallest product id."""
    best = F.min(F.struct((-F.col("rating")).alias("negated"), "product_id"))
    return ratings.groupBy("customer_id").agg(
        best["product_id"].alias("product_id"), F.max("rating").alias("rating")
    )


def exclude_pairs(ratings: DataFrame, holdout_pairs: DataFrame) -> DataFrame:
    """Remove ``holdout_pairs`` from the training ratings."""
    return ratings.join(holdout_pairs, PAIR_KEYS, "left_anti")
