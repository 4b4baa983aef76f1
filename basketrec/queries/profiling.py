"""Data profiling queries for invoice lines and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.frames import union_with_label
from basketrec.operators import cleaning, distributions, names, profiling
from basketrec.operators.splitting import split_by_time
from basketrec.sources.tables import Tables

_MATRIX_KEYS = ["rating_kind", "split"]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the quantities and amounts of positive lines."""
    return distributions.describe(
        cleaning.filter_positive_lines(Tables(spark, data_dir).invoice_lines),
        cleaning.MEASURE_COLUMNS,
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ``numeric_summary`` quartiles in a single pass using sketches."""
    lines = cleaning.filter_positive_lines(Tables(spark, data_dir).invoice_lines)
    return distributions.approx_percentiles(lines, cleaning.MEASURE_COLUMNS)


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each column of the raw invoice lines."""
    return profiling.profile_columns(Tables(spark, data_dir).invoice_lines)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw invoice lines."""
    return profiling.count_duplicate_rows(Tables(spark, data_dir).invoice_lines)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row, customer, product and invoice counts, overall and per split."""
    return profiling.summarize_dataset(Tables(spark, data_dir).invoice_lines)


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ``dataset_summary`` counts using sketches, for data too large to count exactly."""
    return profiling.approx_dataset_summary(Tables(spark, data_dir).invoice_lines)


def split_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delivery timestamps of the train and test splits."""
    return profiling.summarize_delivery_times(
        split_by_time(Tables(spark, data_dir).invoice_lines)
    )


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer names that map to more than one id."""
    lines = Tables(spark, data_dir).invoice_lines
    id_summaries = {
        entity: cleaning.summarize_ids_by_name(lines, entity).select(
            F.col(f"{entity}_name").alias("name"), "n_ids", "latest_id"
        )
        for entity in ("product", "customer")
    }
    return union_with_label("entity", id_summaries).filter("n_ids > 1")


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names on invoice lines to ids using the product and customer dimensions."""
    tables = Tables(spark, data_dir)
    products = names.resolve_names(tables.invoice_lines, tables.products, "product")
    customers = names.resolve_names(tables.invoice_lines, tables.customers, "customer")
    return union_with_label("entity", {"product": products, "customer": customers})


def quantity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common quantities across all lines, per split and aggregated per invoice."""
    return profiling.get_most_common_quantities(Tables(spark, data_dir).invoice_lines)


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by sales count in each split, with distinct customer counts."""
    return profiling.compute_long_tail(
        split_by_time(Tables(spark, data_dir).invoice_lines)
    )


def approx_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count and approximate distinct customer count for each product name."""
    return profiling.estimate_long_tail(Tables(spark, data_dir).invoice_lines)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products and invoices per customer and split, ranking the top five customers by product count."""
    return profiling.summarize_customer_activity(
        split_by_time(Tables(spark, data_dir).invoice_lines)
    )


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of product and invoice counts per customer, with histogram bin and density."""
    counts = profiling.count_customer_activity(
        split_by_time(Tables(spark, data_dir).invoice_lines)
    )
    renamed = counts.selectExpr(
        "split", "n_products AS products", "n_invoices AS invoices"
    )
    measures = renamed.unpivot("split", None, "measure", "n")
    distribution = distributions.compute_value_distribution(
        measures, ["split", "measure"], "n"
    )
    return distribution.withColumnRenamed("count", "n_customers")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each rating kind and split."""
    bins = distributions.compute_histogram(
        Tables(spark, data_dir).ratings, _MATRIX_KEYS, "rating"
    )
    return bins.withColumnRenamed("n", "n_ratings")


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each rating kind and split."""
    return distributions.compute_density_curves(
        Tables(spark, data_dir).ratings, _MATRIX_KEYS, "rating"
    )
