"""Queries that build ratings from invoice lines. Tables are written to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from basketrec.frames import union_with_label
from basketrec.operators import cleaning, funnel, ratings, splitting
from basketrec.plans import preparation
from basketrec.sources.rating_store import RatingStore
from basketrec.sources.tables import Tables
from basketrec.workspace import materialize, new_scratch_folder


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product and customer dimensions by id, with source row and distinct name counts."""
    tables = Tables(spark, data_dir)
    dimensions = preparation.load_dimensions(
        spark,
        tables.products,
        tables.customers,
        new_scratch_folder(spark, "dimensions"),
    )
    columns = "id", "name", "source_rows", "distinct_names"
    return union_with_label(
        "entity", {entity: table.toDF(*columns) for entity, table in dimensions.items()}
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to product sales, map products to their latest id and aggregate to one row per invoice and product."""
    lines = Tables(spark, data_dir).invoice_lines
    return preparation.clean_transactions(
        lines, new_scratch_folder(spark, "cleaning")
    ).lines


def split_and_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned lines by time, keeping only the active customers and the products present in both splits."""
    lines = splitting.split_by_time(
        cleaning.clean_lines(Tables(spark, data_dir).invoice_lines)
    )
    projected_lines = lines.select(
        "invoice_id", "product_id", "split", "customer_id", "delivered_at", "quantity"
    )
    return splitting.align_splits(materialize(projected_lines))


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, customers, products and invoices remaining after each preparation step."""
    return funnel.build_preparation_funnel(Tables(spark, data_dir).invoice_lines)


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test ratings of all five kinds to the rating store and read them back."""
    stored_ratings = preparation.prepare_ratings(
        Tables(spark, data_dir).invoice_lines, new_scratch_folder(spark, "preparation")
    )
    return stored_ratings.select("rating_kind", "split", *splitting.PAIR_KEYS, "rating")


def rating_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of a customer's total units in each split."""
    return ratings.compute_unit_shares(
        splitting.split_by_time(
            cleaning.filter_purchases(Tables(spark, data_dir).invoice_lines)
        )
    )


def load_ratings(spark: SparkSession, data_dir: str, kind: str = "F1") -> DataFrame:
    """Load one rating kind by name or alias, with the rating scale of its train split."""
    return ratings.with_rating_scale(Tables(spark, data_dir).ratings, kind)


def add_bias_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two debiased rating kinds to a stored copy of the ratings and return them."""
    return preparation.add_bias_ratings(
        _copy_to_rating_store(Tables(spark, data_dir).ratings)
    )


def merge_new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invoice lines into a stored copy of the train quantity ratings and return the old and new values."""
    tables = Tables(spark, data_dir)
    store = _copy_to_rating_store(
        ratings.filter_by_kind(tables.ratings, ratings.QUANTITY).filter(
            f"split = '{splitting.TRAIN}'"
        )
    )
    return preparation.merge_purchases(
        store, tables.invoice_lines, batch=tables.path("invoice_lines")
    )


def _copy_to_rating_store(source_ratings: DataFrame) -> RatingStore:
    store = RatingStore(
        source_ratings.sparkSession,
        new_scratch_folder(source_ratings.sparkSession, "ratings"),
    )
    store.replace(source_ratings)
    return store
