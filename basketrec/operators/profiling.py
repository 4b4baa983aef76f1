"""Data profiling for invoice lines: missing values, duplicates, counts, best sellers and customer activity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import create_local_df, union_all, union_with_label
from basketrec.functions.numeric import is_positive, nan_to_null
from basketrec.functions.sketches import estimate_distinct_count, build_hll_sketch
from basketrec.operators.cleaning import all_not_null
from basketrec.operators.ordering import with_row_number, get_top_n_per_group
from basketrec.operators.splitting import CUTOFF, TEST, TRAIN, split_label
from basketrec.workspace import materialize

DISTINCT_COUNT_COLUMNS = {
    "n_customers": "customer_id",
    "n_products": "product_id",
    "n_invoices": "invoice_id",
}


def _nan_to_null(df: DataFrame, column: str) -> Column:
    """Return the column with NaN values replaced by null."""
    is_float = df.schema[column].dataType.simpleString() in ("double", "float")
    return (nan_to_null(column) if is_float else F.col(column)).alias(column)


def _sum_or_zero(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, missing values and exact distinct values per column. Each union branch scans only one column."""

    def profile_column(column: str) -> DataFrame:
        value_counts = df.groupBy(_nan_to_null(df, column)).agg(
            F.count("*").alias("_n")
        )
        return value_counts.agg(
            _sum_or_zero("_n").alias("n_rows"),
            _sum_or_zero(F.when(F.col(column).isNull(), F.col("_n"))).alias(
                "n_missing"
            ),
            F.count(column).alias("n_distinct"),
        )

    return union_with_label(
        "column_name", {column: profile_column(column) for column in df.columns}
    )


def count_duplicate_rows(lines: DataFrame) -> DataFrame:
    """Count duplicate lines by content (``n_duplicates``) and by ``line_id`` (``n_resent``)."""
    content_columns = [
        _nan_to_null(lines, column) for column in lines.columns if column != "line_id"
    ]
    content_counts = (
        lines.select(*content_columns).distinct().agg(F.count("*").alias("n_contents"))
    )
    line_id_counts = lines.agg(
        F.count("*").alias("n_rows"), F.count_distinct("line_id").alias("n_numbers")
    )
    return union_all([content_counts, line_id_counts]).agg(
        F.max("n_rows").alias("n_rows"),
        (F.max("n_rows") - F.max("n_contents")).alias("n_duplicates"),
        (F.max("n_rows") - F.max("n_numbers")).alias("n_resent"),
    )


def summarize_delivery_times(lines: DataFrame) -> DataFrame:
    """Summarize delivery times per split: row count, distinct count, mode (earliest on ties), min and max."""
    time_counts = lines.groupBy("split", "delivered_at").agg(F.count("*").alias("n"))
    most_frequent = F.min(F.struct((-F.col("n")).alias("negated"), "delivered_at"))
    return time_counts.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_times"),
        most_frequent["delivered_at"].alias("top_time"),
        F.max("n").alias("top_rows"),
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
    )


def summarize_dataset(lines: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Count rows and distinct customers, products and invoices for the ``all``, ``train`` and ``test`` scopes."""
    distinct_counts = [
        F.count_distinct(key).alias(name)
        for name, key in DISTINCT_COUNT_COLUMNS.items()
    ]
    scoped = _explode_scopes(lines.withColumn("split", split_label(cutoff)), "all")
    return _with_empty_scopes(
        scoped.groupBy("scope").agg(F.count("*").alias("n_rows"), *distinct_counts)
    )


def approx_dataset_summary(lines: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Approximate ``summarize_dataset``, estimating distinct counts with HLL sketches to avoid shuffling ids."""
    sketches = [
        build_hll_sketch(key).alias(name)
        for name, key in DISTINCT_COUNT_COLUMNS.items()
    ]
    per_split = lines.groupBy(split_label(cutoff).alias("split")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    distinct_counts = [
        estimate_distinct_count(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    scoped = _explode_scopes(per_split, "all")
    return _with_empty_scopes(
        scoped.groupBy("scope").agg(F.sum("n_rows").alias("n_rows"), *distinct_counts)
    )


def _explode_scopes(df: DataFrame, overall_scope: str) -> DataFrame:
    """Emit each row once with the overall ``scope`` and once with its split as the scope, if not null."""
    return df.withColumn(
        "scope", F.explode(F.array(F.lit(overall_scope), "split"))
    ).filter(all_not_null("scope"))


def _with_empty_scopes(summary: DataFrame) -> DataFrame:
    scopes = create_local_df(
        summary.sparkSession,
        [{"scope": scope} for scope in ("all", TRAIN, TEST)],
        "scope string",
    )
    return scopes.join(summary, "scope", "left").fillna(0)


def get_most_common_quantities(
    lines: DataFrame, cutoff: datetime = CUTOFF, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent positive quantities for ``raw`` lines, each split and ``per_invoice`` totals."""
    sales = lines.filter(is_positive("quantity"))
    line_counts = _explode_scopes(
        sales.groupBy(split_label(cutoff).alias("split"), "quantity").count(), "raw"
    )
    invoice_counts = (
        sales.filter(all_not_null("product_name"))
        .groupBy("invoice_id", "product_name")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy(F.lit("per_invoice").alias("scope"), "quantity")
        .count()
    )
    counts = (
        union_all([line_counts, invoice_counts])
        .groupBy("scope", F.round("quantity", 6).alias("quantity"))
        .agg(F.sum("count").alias("n_lines"))
    )
    top_quantities = get_top_n_per_group(
        counts, ["scope"], [F.desc("n_lines"), "quantity"], n
    )
    return top_quantities.select("scope", "rank", "quantity", "n_lines")


def compute_long_tail(lines: DataFrame) -> DataFrame:
    """Count sales lines and distinct customers per split and product name, ranked by sales lines."""
    sales = (
        lines.filter(all_not_null("product_name", "customer_id"))
        .groupBy("split", "product_name")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    ranked = with_row_number(sales, ["split"], [F.desc("n_sales"), "product_name"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def estimate_long_tail(lines: DataFrame) -> DataFrame:
    """Count sales lines and estimate distinct customers per product name. Shuffles one sketch per name and mapper."""
    approx_customer_count = estimate_distinct_count(build_hll_sketch("customer_id"))
    return (
        lines.filter(all_not_null("product_name", "customer_id"))
        .groupBy("product_name")
        .agg(
            F.count("*").alias("n_sales"),
            F.least(approx_customer_count, F.count("*")).alias("n_customers"),
        )
    )


def count_customer_activity(lines: DataFrame) -> DataFrame:
    """Count distinct products and invoices per split and customer."""
    return (
        lines.filter(all_not_null("customer_id"))
        .groupBy("split", "customer_id")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("invoice_id").alias("n_invoices"),
        )
    )


def summarize_customer_activity(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Add names to ``count_customer_activity``, and a ``top_rank`` for each split's top customers by product count."""
    keys = ["split", "customer_id"]
    names = lines.groupBy(*keys).agg(F.min("customer_name").alias("customer_name"))
    activity = materialize(names.join(count_customer_activity(lines), keys))
    top_customers = get_top_n_per_group(
        activity, ["split"], [F.desc("n_products"), "customer_id"], top_n, "top_rank"
    )
    # Small enough to broadcast: two splits of top_n customers each.
    return activity.join(
        F.broadcast(top_customers.select(*keys, "top_rank")), keys, "left"
    )
