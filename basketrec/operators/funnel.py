"""Row and entity counts remaining after each data preparation stage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import create_local_df, union_all
from basketrec.operators import cleaning, splitting
from basketrec.operators.joins import Lookup
from basketrec.operators.profiling import DISTINCT_COUNT_COLUMNS
from basketrec.workspace import materialize

STAGES = (
    "dated",
    "positive",
    "real_products",
    "unified_ids",
    "merged",
    "active",
    "shared_customers",
    "shared_products",
)


def build_preparation_funnel(
    lines: DataFrame,
    cutoff: datetime = splitting.CUTOFF,
    min_invoices: int = splitting.MIN_INVOICES,
) -> DataFrame:
    """Compute row, customer, product and invoice counts and the time range for every stage and split.

    Most stages only filter, so each row is tagged with the last stage it reaches and counted once rather than per
    stage. Only the two stages that transform rows start a new stage range.
    """
    status = cleaning.line_status()
    cleaning_depth = (
        F.when(status == cleaning.ACCEPTED, 2)
        .when(status == "non_product", 1)
        .otherwise(0)
    )
    unified = cleaning.unify_product_ids(cleaning.filter_product_sales(lines))
    merged = cleaning.merge_invoice_lines(unified).select(
        "delivered_at", *DISTINCT_COUNT_COLUMNS.values()
    )
    aligned = _with_alignment_depth(
        materialize(splitting.split_by_time(merged, cutoff)), min_invoices
    )
    tagged_dfs = [
        _tag_stage_range(
            splitting.split_by_time(lines, cutoff), "dated", cleaning_depth
        ),
        _tag_stage_range(
            splitting.split_by_time(unified, cutoff), "unified_ids", F.lit(0)
        ),
        _tag_stage_range(aligned, "merged", F.col("depth")),
    ]
    return _count_by_stage(union_all(tagged_dfs))


def _with_alignment_depth(merged: DataFrame, min_invoices: int) -> DataFrame:
    """Add ``depth``, the number of alignment filters (0 to 3) that each merged line passes."""
    active_customers = splitting.get_active_customers(merged, min_invoices)
    active_splits = active_customers.groupBy("customer_id").agg(
        F.collect_list("split").alias("splits")
    )
    customer_depths = active_splits.select(
        "customer_id",
        F.explode("splits").alias("split"),
        F.size("splits").alias("depth"),
    )
    lines_with_depth = (
        Lookup.measured(customer_depths)
        .join(merged, ["customer_id", "split"], "left")
        .fillna({"depth": 0})
    )
    shared_products = splitting.get_keys_in_both_splits(
        lines_with_depth.filter("depth = 2"), "product_id"
    ).withColumn("shared", F.lit(True))
    passes_all_filters = (F.col("depth") == 2) & F.col("shared")
    return (
        Lookup.measured(shared_products)
        .join(lines_with_depth, "product_id", "left")
        .withColumn("depth", F.when(passes_all_filters, 3).otherwise(F.col("depth")))
    )


def _tag_stage_range(df: DataFrame, first_stage: str, depth: Column) -> DataFrame:
    first_index = STAGES.index(first_stage)
    return df.select(
        "split",
        "delivered_at",
        F.lit(first_index).alias("first"),
        (depth + first_index).alias("last"),
        *DISTINCT_COUNT_COLUMNS.values()
    )


def _count_by_stage(df: DataFrame) -> DataFrame:
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    # Treat rows as a fourth entity, keyed by their last stage, to compute row and distinct counts in one pass.
    entity_ids = df.withColumn("row", F.col("last").cast("long")).unpivot(
        ["split", "delivered_at", "first", "last"],
        ["row", *DISTINCT_COUNT_COLUMNS.values()],
        "entity",
        "id",
    )
    per_id = (
        entity_ids.filter("id IS NOT NULL")
        .groupBy("split", "first", "entity", "id")
        .agg(
            F.max("last").alias("last"),
            F.count("*").alias("n"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
    )
    is_row = F.col("entity") == "row"
    per_stage = (
        per_id.groupBy("split", "first", "last", "entity")
        .agg(
            F.sum(F.when(is_row, F.col("n")).otherwise(1)).alias("n"), *time_range_aggs
        )
        .withColumns(
            {name: F.when(is_row, F.col(name)) for name in ("first_at", "last_at")}
        )
        .withColumn("step", F.explode(F.sequence("first", "last")))
    )
    stage_split_grid = [
        {"step": step, "split": split}
        for step in range(len(STAGES))
        for split in (splitting.TRAIN, splitting.TEST)
    ]
    count_aggs = [
        F.sum(F.when(F.col("entity") == entity, F.col("n")).otherwise(0)).alias(name)
        for name, entity in {"n_rows": "row", **DISTINCT_COUNT_COLUMNS}.items()
    ]
    return (
        union_all(
            [
                per_stage,
                create_local_df(
                    df.sparkSession, stage_split_grid, "step int, split string"
                ),
            ]
        )
        .groupBy(F.lit(list(STAGES))[F.col("step")].alias("stage"), "split")
        .agg(*count_aggs, *time_range_aggs)
    )
