"""Queries for rating matrices, holdouts, splits and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.frames import union_with_label
from basketrec.models import TrainingData
from basketrec.operators import matrices, splitting
from basketrec.operators.joins import Lookup
from basketrec.operators.names import with_names
from basketrec.operators.ratings import (
    FREQUENCY1,
    get_train_test_ratings,
    get_rating_triples,
)
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.sources.tables import Tables


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, sparsity and rating scale of each rating matrix."""
    return matrices.summarize_matrices(Tables(spark, data_dir).ratings)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one zero-filled row of train quantities per customer; ``dense_index`` maps columns to products."""
    return matrices.build_interaction_matrix(
        get_rating_triples(Tables(spark, data_dir).ratings)
    ).rows


def named_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate train quantities by customer name and product name."""
    tables = Tables(spark, data_dir)
    return matrices.aggregate_interactions_by_name(
        get_rating_triples(tables.ratings), tables.products, tables.customers
    )


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix index of each customer and product in the train split."""
    train = get_rating_triples(Tables(spark, data_dir).ratings)
    return union_with_label(
        "entity",
        {
            entity: matrices.build_dense_index(train, entity).toDF("id", "idx")
            for entity in ("customer", "product")
        },
    )


def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test invoice frequencies as sparse rows with shared indices."""
    return matrices.build_sparse_rows(
        *get_train_test_ratings(Tables(spark, data_dir).ratings, FREQUENCY1)
    )


def unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation candidates: customer-product pairs with no rating in the train matrix."""
    return (
        TrainingData.of(get_rating_triples(Tables(spark, data_dir).ratings))
        .unseen_pairs()
        .select(*PAIR_KEYS)
    )


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's train ratings and leave-one-out holdout, with customer and product names."""
    tables = Tables(spark, data_dir)
    train = get_rating_triples(tables.ratings)
    audit = with_names(
        matrices.build_holdout_audit(train, splitting.get_top_rated_products(train)),
        tables.products,
        tables.customers,
    )
    return audit.select(
        *PAIR_KEYS, "source", "customer_name", "product_name", "rating", "is_max"
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 80/20 split of the train ratings."""
    return splitting.random_split(
        get_rating_triples(Tables(spark, data_dir).ratings), seed=seed
    )


def sample_customers(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of customers with the products they bought."""
    train = get_rating_triples(Tables(spark, data_dir).ratings)
    sampled_customers = Lookup.counted(splitting.sample_customers(train, n, seed), n)
    product_ids = F.sort_array(F.collect_list("product_id")).alias("product_ids")
    return (
        sampled_customers.join(train, "customer_id")
        .groupBy("draw", "customer_id")
        .agg(product_ids)
    )
