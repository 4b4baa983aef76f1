"""Evaluate recommendation lists against customers' later purchases.

A *hit* is a recommended product in the customer's test set. A *new product* is in their test but not their
train ratings, a *match* is a recommended new product, and a customer with any new product is *eligible*.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_with_label
from basketrec.functions.arrays import coalesce_to_empty_array, intersect_sorted
from basketrec.functions.numeric import rounded_ratio, round_half_even
from basketrec.operators.cleaning import all_not_null, filter_purchases
from basketrec.operators.lists import (
    LIST_KEYS,
    LIST_SIZE,
    collect_lists,
    compute_list_diversity,
)
from basketrec.operators.splitting import (
    CUTOFF,
    PAIR_KEYS,
    TEST,
    TRAIN,
    delivered_before,
)
from basketrec.workspace import materialize


def get_first_purchases(lines: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return the products that each customer first bought at or after the cutoff."""
    first_purchases = materialize(
        filter_purchases(lines)
        .filter(all_not_null("delivered_at"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count_distinct("invoice_id").alias("n_invoices"),
        )
    )
    is_before_cutoff = delivered_before(cutoff)
    customers = first_purchases.groupBy("customer_id").agg(
        F.bool_or(is_before_cutoff).alias("known_customer")
    )
    return (
        first_purchases.filter(~is_before_cutoff)
        .join(customers, "customer_id")
        .withColumnRenamed("delivered_at", "first_at")
    )


def compute_list_outcomes(
    lists: DataFrame,
    train: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] = (LIST_SIZE,),
) -> DataFrame:
    """Compute ``n_hits``, ``n_matches`` and ``n_new`` for every list truncated to each size ``n``, in one pass."""
    train_pairs = train.select(*PAIR_KEYS, F.lit(False).alias("is_new"))
    test_pairs = (
        test.select(*PAIR_KEYS)
        .join(train_pairs, PAIR_KEYS, "left")
        .fillna({"is_new": True})
    )
    entries = (
        lists.groupBy(*LIST_KEYS, "product_id")
        .agg(F.min("rank").alias("rank"))
        .join(test_pairs, PAIR_KEYS, "left")
    )

    def count_outcomes_at(n: int) -> Column:
        in_top_n = F.col("rank") <= n
        return F.struct(
            F.lit(n).alias("n"),
            F.count_if(in_top_n & F.col("is_new").isNotNull()).alias("n_hits"),
            F.count_if(in_top_n & F.col("is_new")).alias("n_matches"),
        )

    list_outcomes = entries.groupBy(*LIST_KEYS).agg(
        F.array(*map(count_outcomes_at, sizes)).alias("cuts")
    )
    new_product_counts = test_pairs.groupBy("customer_id").agg(
        F.count_if("is_new").alias("n_new")
    )
    return (
        list_outcomes.join(new_product_counts, "customer_id", "left")
        .fillna({"n_new": 0})
        .select(*LIST_KEYS, F.inline("cuts"), "n_new")
    )


def hit_rate(outcomes: DataFrame, thresholds: Sequence[int] = (1,)) -> DataFrame:
    """Compute the ratio of customers with at least ``threshold`` hits to eligible customers, per run and threshold."""
    by_threshold = outcomes.withColumn("threshold", F.explode(F.lit(list(thresholds))))
    return by_threshold.groupBy("run_id", "threshold").agg(
        F.count("*").alias("n_customers"), *_hit_rate_metrics(F.col("threshold"))
    )


def compute_precision_recall(outcomes: DataFrame) -> DataFrame:
    """Compute precision and recall on new products for each eligible customer."""
    return outcomes.filter("n_new > 0").select(
        *LIST_KEYS,
        "n_new",
        "n_matches",
        (F.col("n_matches") / F.col("n")).alias("precision_at_n"),
        (F.col("n_matches") / F.col("n_new")).alias("recall_at_n"),
    )


def compute_mean_precision_recall(outcomes: DataFrame) -> DataFrame:
    """Average precision and recall on new products over eligible customers, per run and list size."""
    return outcomes.groupBy("run_id", "n").agg(
        _count_eligible_customers().alias("eligible_customers"),
        F.sum("n_matches").alias("n_matches"),
        *_mean_precision_recall_metrics(),
    )


def compute_summary_metrics(
    lists: DataFrame,
    train: DataFrame,
    test: DataFrame,
    size: int = LIST_SIZE,
    threshold: int = 1,
) -> DataFrame:
    """Compute hit rate, precision and recall on new products, list uniqueness and catalogue coverage per run."""
    outcomes = compute_list_outcomes(lists, train, test, [size])
    accuracy = outcomes.groupBy("run_id", "n").agg(
        *_hit_rate_metrics(F.lit(threshold)), *_mean_precision_recall_metrics()
    )
    return (
        accuracy.join(compute_list_diversity(lists, train), "run_id")
        .withColumnRenamed("n", "list_size")
        .withColumns(
            {"hit_threshold": F.lit(threshold), "metric_basis": F.lit("new_products")}
        )
    )


def hits(lists: DataFrame, test: DataFrame, threshold: int = 1) -> DataFrame:
    """Return the hit entries from lists with at least ``threshold`` hits."""
    hit_entries = lists.join(test, PAIR_KEYS, "left_semi")
    if threshold <= 1:
        return hit_entries
    qualifying_lists = (
        hit_entries.groupBy(*LIST_KEYS)
        .agg(F.count_distinct("product_id").alias("n"))
        .filter(F.col("n") >= threshold)
    )
    return hit_entries.join(qualifying_lists, LIST_KEYS, "left_semi")


def build_customer_report(
    lists: DataFrame, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Report recommendations, train and test purchases, hits, already-bought recommendations and new products per list."""

    def collect_products(split: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("split") == split, F.col("product_id")))
        )

    purchases = (
        union_with_label("split", {TRAIN: train, TEST: test})
        .groupBy("customer_id")
        .agg(
            collect_products(TRAIN).alias("prior"),
            collect_products(TEST).alias("will_buy"),
        )
    )
    lists_with_purchases = (
        collect_lists(lists)
        .join(purchases, "customer_id", "left")
        .select(
            *LIST_KEYS,
            F.col("product_ids").alias("recommended"),
            coalesce_to_empty_array("prior").alias("prior"),
            coalesce_to_empty_array("will_buy").alias("will_buy"),
        )
    )
    report = lists_with_purchases.withColumns(
        {
            "hits": intersect_sorted("recommended", "will_buy"),
            "prior_recommended": intersect_sorted("recommended", "prior"),
            "new_products": F.array_except("will_buy", "prior"),
        }
    )
    count_columns = {
        "n_hits": "hits",
        "n_prior_recommended": "prior_recommended",
        "n_new": "new_products",
    }
    return report.withColumns(
        {name: F.size(column).cast("long") for name, column in count_columns.items()}
    )


def compute_holdout_outcomes(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """Flag each list as ``found`` if it contains the customer's held-out product."""
    held_out_pairs = held_out.select(*PAIR_KEYS, F.lit(True).alias("hidden"))
    return (
        lists.join(held_out_pairs, PAIR_KEYS, "left")
        .groupBy(*LIST_KEYS)
        .agg((F.count("hidden") > 0).alias("found"))
    )


def compute_holdout_hit_rate(outcomes: DataFrame) -> DataFrame:
    """Compute the fraction of lists that contain the held-out product, per run."""
    return outcomes.groupBy("run_id").agg(
        F.count("*").alias("n_customers"),
        F.count_if("found").alias("n_found"),
        rounded_ratio(F.count_if("found"), F.count("*")).alias("loo_rate"),
    )


def _count_eligible_customers() -> Column:
    return F.count_if(F.col("n_new") > 0)


def _hit_rate_metrics(threshold: Column) -> list[Column]:
    n_hit_customers = F.count_if(F.col("n_hits") >= threshold)
    return [
        n_hit_customers.alias("hit_customers"),
        _count_eligible_customers().alias("eligible_customers"),
        rounded_ratio(n_hit_customers, _count_eligible_customers()).alias("hit_rate"),
    ]


def _mean_precision_recall_metrics() -> list[Column]:
    recall = round_half_even(F.avg(F.try_divide("n_matches", "n_new")), 9)
    return [
        rounded_ratio(
            F.sum("n_matches"), F.col("n") * _count_eligible_customers()
        ).alias("precision_at_n"),
        round_half_even(recall, 2).alias("recall_at_n"),
    ]
