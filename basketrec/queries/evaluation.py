"""Reports and evaluation metrics for the recommendation lists from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import evaluation, lists
from basketrec.operators.lists import LIST_KEYS, LIST_SIZE, get_offer_lists
from basketrec.operators.names import map_id_arrays_to_names, with_name
from basketrec.operators.ratings import get_train_test_ratings, get_rating_triples
from basketrec.operators.splitting import TEST, get_top_rated_products
from basketrec.sources.tables import Tables
from basketrec.workspace import materialize


def new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each customer bought for the first time in the test period."""
    first_purchases = evaluation.get_first_purchases(
        Tables(spark, data_dir).invoice_lines
    )
    return first_purchases.select(
        "customer_id", "product_id", "first_at", "n_invoices", "known_customer"
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each list's recommendations alongside the customer's train, test and first-time purchases."""
    tables = Tables(spark, data_dir)
    offer_lists = get_offer_lists(tables.offer_lists, leave_one_out=False)
    report = evaluation.build_customer_report(
        offer_lists, *get_train_test_ratings(tables.ratings)
    )
    return with_name(report, tables.customers, "customer").select(
        *LIST_KEYS, "customer_name", *report.drop(*LIST_KEYS).columns
    )


def named_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable ``customer_report``, with product names in place of ids."""
    report = materialize(customer_report(spark, data_dir))
    array_columns = [name for name, dtype in report.dtypes if dtype.startswith("array")]
    return map_id_arrays_to_names(
        report, LIST_KEYS, array_columns, Tables(spark, data_dir).products
    )


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's hit rate at thresholds of 1 and 2 hits, relative to customers who bought a new product."""
    return evaluation.hit_rate(
        _compute_list_outcomes(Tables(spark, data_dir)), thresholds=(1, 2)
    )


def precision_recall_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's precision and recall against the customer's first-time purchases."""
    return evaluation.compute_precision_recall(
        _compute_list_outcomes(Tables(spark, data_dir))
    )


def n_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision and recall at list sizes 3, 5 and 10, for tuning the list size."""
    tables = Tables(spark, data_dir)
    full_lists = get_offer_lists(tables.offer_lists, size=None, leave_one_out=False)
    outcomes = evaluation.compute_list_outcomes(
        full_lists, *get_train_test_ratings(tables.ratings), sizes=(3, 5, 10)
    )
    return evaluation.compute_mean_precision_recall(outcomes)


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leave-one-out run's hit rate on held-out top-rated products; ``holdout_finds`` lists the hits."""
    return evaluation.compute_holdout_hit_rate(
        _compute_holdout_outcomes(Tables(spark, data_dir))
    )


def holdout_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose held-out top-rated product was recommended, per leave-one-out run."""
    return (
        _compute_holdout_outcomes(Tables(spark, data_dir))
        .filter("found")
        .select(*LIST_KEYS)
    )


def hit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's products by how often they were recommended and then purchased."""
    tables = Tables(spark, data_dir)
    hits = evaluation.hits(
        get_offer_lists(tables.offer_lists, leave_one_out=False),
        get_rating_triples(tables.ratings, split=TEST),
    )
    return lists.rank_products_by_popularity(hits, tables.products, "n_hits")


def recommended_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's products by the number of lists that contain them."""
    tables = Tables(spark, data_dir)
    return lists.rank_products_by_popularity(
        get_offer_lists(tables.offer_lists), tables.products, "n_lists"
    )


def name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per list, with product ids and names in rank order."""
    tables = Tables(spark, data_dir)
    return lists.build_named_lists(
        get_offer_lists(tables.offer_lists), tables.products, tables.customers
    )


def list_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who received each distinct ordered list."""
    return lists.compute_list_frequency(
        get_offer_lists(Tables(spark, data_dir).offer_lists)
    )


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list uniqueness and catalogue coverage for each run."""
    tables = Tables(spark, data_dir)
    return lists.compute_list_diversity(
        get_offer_lists(tables.offer_lists), get_rating_triples(tables.ratings)
    )


def product_in_lists(
    spark: SparkSession, data_dir: str, text: str = "ICED BREW"
) -> DataFrame:
    """Count each run's lists with and without a product whose name contains ``text``."""
    tables = Tables(spark, data_dir)
    return lists.count_lists_with_product(
        get_offer_lists(tables.offer_lists), tables.products, text
    )


def _compute_list_outcomes(tables: Tables) -> DataFrame:
    offer_lists = get_offer_lists(tables.offer_lists, LIST_SIZE, leave_one_out=False)
    return evaluation.compute_list_outcomes(
        offer_lists, *get_train_test_ratings(tables.ratings)
    )


def _compute_holdout_outcomes(tables: Tables) -> DataFrame:
    holdout_pairs = get_top_rated_products(get_rating_triples(tables.ratings))
    return evaluation.compute_holdout_outcomes(
        get_offer_lists(tables.offer_lists, leave_one_out=True), holdout_pairs
    )
