"""Clean raw point-of-sale lines into one row per invoice and product."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.numeric import is_positive
from basketrec.operators.joins import Lookup

# Product name keywords that identify add-ons, entry errors, promotions, fees and free items.
NON_PRODUCT_WORDS = (
    "ΠΡΟΣΘΕΤΑ",
    "ΛΑΘΟΣ",
    "ΠΡΟΣΦΟΡΑ",
    "ΤΕΛΟΣ",
    "ΔΩΡΕΑΝ",
    "FREE ΚΑΦΕΣ",
    "FREE ΧΥΜΟΣ",
)

MEASURE_COLUMNS = ("quantity", "product_amount", "total_amount")
ACCEPTED = "accepted"


def all_not_null(*columns: str) -> Column:
    return reduce(operator.and_, [F.col(column).isNotNull() for column in columns])


def is_complete() -> Column:
    """Check that the customer id, product id and delivery timestamp are not null."""
    return all_not_null("customer_id", "product_id", "delivered_at")


def has_positive_measures() -> Column:
    """Check that the quantity and both amounts are finite and positive, which excludes refunds."""
    return reduce(operator.and_, map(is_positive, MEASURE_COLUMNS))


def is_non_product(keywords: Sequence[str] = NON_PRODUCT_WORDS) -> Column:
    """Check whether the product name contains any of ``keywords`` as an exact substring. False for null names."""
    name = F.col("product_name")
    return name.isNotNull() & reduce(
        operator.or_, map(name.contains, keywords), F.lit(False)
    )


def line_status(keywords: Sequence[str] = NON_PRODUCT_WORDS) -> Column:
    """Return ``accepted`` for a valid product sale, otherwise the first rejection reason."""
    return (
        F.when(~is_complete(), "incomplete")
        .when(~F.coalesce(has_positive_measures(), F.lit(False)), "not_positive")
        .when(is_non_product(keywords), "non_product")
        .otherwise(ACCEPTED)
    )


def filter_positive_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(has_positive_measures())


def filter_product_sales(
    lines: DataFrame, keywords: Sequence[str] = NON_PRODUCT_WORDS
) -> DataFrame:
    """Return the lines whose status is ``accepted``."""
    return lines.filter(
        is_complete() & has_positive_measures() & ~is_non_product(keywords)
    )


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return lines with non-null customer and product ids and a positive quantity, regardless of amount."""
    return lines.filter(
        all_not_null("customer_id", "product_id") & is_positive("quantity")
    )


def summarize_ids_by_name(lines: DataFrame, entity: str) -> DataFrame:
    """Return ``n_ids``, the ``latest_id`` and its timestamp ``last_at`` for each product or customer name.

    Null timestamps sort earliest, and ties go to the largest id.
    """
    name_col = f"{entity}_name"
    id_col = f"{entity}_id"
    last_seen = (
        lines.filter(all_not_null(name_col, id_col))
        .groupBy(name_col, id_col)
        .agg(F.max("delivered_at").alias("last_at"))
    )
    latest = F.max(F.struct("last_at", id_col))
    return last_seen.groupBy(name_col).agg(
        F.count("*").alias("n_ids"),
        latest[id_col].alias("latest_id"),
        latest["last_at"].alias("last_at"),
    )


def unify_product_ids(
    lines: DataFrame, id_history: DataFrame | None = None
) -> DataFrame:
    """Replace each product id with the latest id for that product name. Lines with a null name keep their id.

    If provided, ``id_history`` is a precomputed summary of the lines and is used as the source of ids.
    """
    ids_by_name = summarize_ids_by_name(
        lines if id_history is None else id_history, "product"
    )
    latest_id_lookup = Lookup.measured(
        ids_by_name.filter("n_ids > 1").select("product_name", "latest_id")
    )
    joined = latest_id_lookup.join(lines, "product_name", "left")
    return joined.withColumn(
        "product_id", F.coalesce("latest_id", "product_id")
    ).select(*lines.columns)


def merge_invoice_lines(lines: DataFrame) -> DataFrame:
    """Aggregate by invoice and product, summing quantities and taking other columns from the first line."""
    keys = ("invoice_id", "product_id")
    agg_overrides = {"line_id": F.min("line_id"), "quantity": F.sum("quantity")}
    aggs = [
        agg_overrides.get(name, F.min_by(name, "line_id")).alias(name)
        for name in lines.columns
        if name not in keys
    ]
    return lines.groupBy(*keys).agg(*aggs).select(*lines.columns)


def clean_lines(
    lines: DataFrame, keywords: Sequence[str] = NON_PRODUCT_WORDS
) -> DataFrame:
    """Filter to product sales, unify their product ids and merge duplicate products within each invoice."""
    return merge_invoice_lines(unify_product_ids(filter_product_sales(lines, keywords)))
