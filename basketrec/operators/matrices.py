"""Build and summarize customer-by-product rating matrices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_with_label
from basketrec.functions.arrays import collect_sorted, coalesce_to_empty_array
from basketrec.functions.numeric import round_half_even
from basketrec.operators.joins import Lookup
from basketrec.operators.names import with_names
from basketrec.operators.ordering import with_row_number
from basketrec.operators.splitting import PAIR_KEYS, TEST, TRAIN


def summarize_matrices(ratings: DataFrame) -> DataFrame:
    """Compute matrix dimensions, sparsity and rating statistics per rating kind and split."""
    n_customers = F.count_distinct("customer_id")
    n_products = F.count_distinct("product_id")
    return ratings.groupBy("rating_kind", "split").agg(
        F.count("*").alias("n_ratings"),
        n_customers.alias("n_customers"),
        n_products.alias("n_products"),
        round_half_even(
            1 - F.count("*") / (n_customers.cast("double") * n_products), 2
        ).alias("sparsity"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def build_dense_index(df: DataFrame, entity: str) -> DataFrame:
    """Map each distinct ``<entity>_id`` to a contiguous, zero-based ``<entity>_idx`` in id order.

    Ids may be of any orderable type, so use this to encode string ids as the integers that models require.
    """
    id_col = f"{entity}_id"
    index_col = f"{entity}_idx"
    return with_row_number(
        df.select(id_col).distinct(), [], [id_col], index_col
    ).withColumn(index_col, F.col(index_col) - 1)


@dataclass(frozen=True)
class InteractionMatrix:
    """A dense matrix: ``rows`` holds each customer's ratings as ``cells``; ``columns`` maps products to indices."""

    rows: DataFrame
    columns: DataFrame


def build_interaction_matrix(ratings: DataFrame) -> InteractionMatrix:
    """Build the dense, zero-filled matrix. Only observed ratings are shuffled; zeros are added after the shuffle."""
    product_index = Lookup.measured(build_dense_index(ratings, "product"))
    n_products = product_index.frame.count()
    sparse_entries = F.col("known")

    def zeros(start: Column, end: Column | int) -> Column:
        return F.array_repeat(F.lit(0.0), (end - start).cast("int"))

    def left_pad_rating(entry: Column, i: Column) -> Column:
        start = F.when(i > 0, sparse_entries[i - 1]["product_idx"] + 1).otherwise(0)
        return F.concat(zeros(start, entry["product_idx"]), F.array(entry["rating"]))

    trailing_zeros = zeros(
        F.element_at(sparse_entries, -1)["product_idx"] + 1, n_products
    )
    dense_rows = (
        product_index.join(ratings, "product_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_known"),
            collect_sorted("product_idx", "rating").alias("known"),
        )
        .select(
            "customer_id",
            "n_known",
            F.concat(
                F.flatten(F.transform(sparse_entries, left_pad_rating)), trailing_zeros
            ).alias("cells"),
        )
    )
    return InteractionMatrix(dense_rows, product_index.frame)


def build_sparse_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Build a sparse row of non-zero ratings per train customer and split, using the train set's indices."""
    non_zero = union_with_label("split", {TRAIN: train, TEST: test}).filter(
        F.col("rating") != 0
    )
    sparse_rows = (
        Lookup.measured(build_dense_index(train, "product"))
        .join(non_zero, "product_id")
        .groupBy("split", "customer_id")
        .agg(collect_sorted("product_idx", "rating").alias("known"))
    )
    customer_splits = build_dense_index(train, "customer").withColumn(
        "split", F.explode(F.lit([TRAIN, TEST]))
    )
    return customer_splits.join(sparse_rows, ["split", "customer_id"], "left").select(
        "split",
        "customer_id",
        "customer_idx",
        coalesce_to_empty_array("known.product_idx").alias("product_idx"),
        coalesce_to_empty_array("known.rating").alias("rating_values"),
    )


def aggregate_interactions_by_name(
    ratings: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Average ratings by customer and product name, combining ids that share a name and dropping ids without one."""
    name_cols = ["customer_name", "product_name"]
    named_ratings = with_names(ratings, products, customers).dropna(subset=name_cols)
    return named_ratings.groupBy(*name_cols).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_ratings")
    )


def build_holdout_audit(ratings: DataFrame, held_out: DataFrame) -> DataFrame:
    """Union each customer's ratings with their held-out rating. A correct holdout shows as two rows flagged ``is_max``."""
    combined = union_with_label("source", {TRAIN: ratings, "held_out": held_out})
    max_ratings = ratings.groupBy("customer_id").agg(F.max("rating").alias("highest"))
    return combined.join(max_ratings, "customer_id").select(
        *PAIR_KEYS,
        "source",
        "rating",
        (F.col("rating") == F.col("highest")).alias("is_max"),
    )
