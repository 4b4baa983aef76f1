"""Format and summarize recommendation lists, represented as rows of ``run_id, customer_id, rank, product_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.functions.arrays import collect_sorted
from basketrec.functions.numeric import rounded_ratio
from basketrec.operators.names import with_name
from basketrec.operators.ordering import with_row_number

LIST_KEYS = ["run_id", "customer_id"]
LIST_SIZE = 5


def get_offer_lists(
    offer_lists: DataFrame,
    size: int | None = LIST_SIZE,
    leave_one_out: bool | None = None,
) -> DataFrame:
    """Return stored offers as lists truncated to ``size``, from regular runs, leave-one-out runs or both (default)."""
    if size is not None:
        offer_lists = offer_lists.filter(F.col("list_rank") <= size)
    if leave_one_out is not None:
        offer_lists = offer_lists.filter(F.col("leave_one_out") == leave_one_out)
    return offer_lists.select(
        *LIST_KEYS, F.col("list_rank").alias("rank"), "product_id"
    )


def collect_lists(lists: DataFrame) -> DataFrame:
    """Aggregate to one row per list, with ``product_ids`` in rank order."""
    return lists.groupBy(*LIST_KEYS).agg(
        collect_sorted("rank", "product_id")["product_id"].alias("product_ids")
    )


def build_named_lists(
    lists: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per list with customer and product names for publishing. Missing product names are kept as nulls."""
    entries = collect_sorted("rank", "product_id", "product_name")
    named_lists = (
        with_name(lists, products, "product")
        .groupBy(*LIST_KEYS)
        .agg(
            entries["product_id"].alias("product_ids"),
            entries["product_name"].alias("product_names"),
        )
    )
    return with_name(named_lists, customers, "customer").select(
        *LIST_KEYS, "customer_name", "product_ids", "product_names"
    )


def compute_list_frequency(lists: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Count the customers who received each distinct ordered list, per run."""
    counts = (
        collect_lists(lists)
        .groupBy("run_id", "product_ids")
        .agg(F.count("*").alias("n_customers"))
    )
    ids = F.col("product_ids")
    rank_columns = [F.get(ids, index).alias(f"top{index + 1}") for index in range(size)]
    return counts.select(
        "run_id",
        F.array_join(ids.cast("array<string>"), ",").alias("list_key"),
        *rank_columns,
        "n_customers",
    )


def count_lists_with_product(
    lists: DataFrame, products: DataFrame, search_text: str, whole_name: bool = False
) -> DataFrame:
    """Count lists per run with and without a product name containing ``search_text`` (or equal to it if ``whole_name``)."""
    name = F.col("product_name")
    is_match = F.coalesce(
        name == search_text if whole_name else name.contains(search_text), F.lit(False)
    )
    per_list = (
        with_name(lists, products, "product")
        .groupBy(*LIST_KEYS)
        .agg(F.bool_or(is_match).alias("matches"))
    )
    return per_list.groupBy("run_id").agg(
        F.count_if("matches").alias("lists_with"),
        F.count_if(~F.col("matches")).alias("lists_without"),
    )


def rank_products_by_popularity(
    entries: DataFrame, products: DataFrame, count_col: str
) -> DataFrame:
    """Rank each run's products by distinct customer count in ``entries`` and add product names."""
    counts = entries.groupBy("run_id", "product_id").agg(
        F.count_distinct("customer_id").alias(count_col)
    )
    ranked = with_row_number(counts, ["run_id"], [F.desc(count_col), "product_id"])
    return with_name(ranked, products, "product").select(
        "run_id", "product_id", "product_name", count_col, F.col("rank").cast("int")
    )


def compute_list_diversity(lists: DataFrame, train: DataFrame) -> DataFrame:
    """Compute each run's ``list_uniqueness`` (distinct lists per train customer) and ``coverage`` of train products."""
    n_customers, n_products = train.agg(
        F.count_distinct("customer_id"), F.count_distinct("product_id")
    ).first()
    entries = (
        collect_lists(lists)
        .select("run_id", "product_ids")
        .distinct()
        .select("run_id", F.posexplode("product_ids"))
    )
    counts = entries.groupBy("run_id").agg(
        F.count_if(F.col("pos") == 0).alias("distinct_lists"),
        F.count_distinct("col").alias("listed_products"),
    )
    return counts.withColumns(
        {
            "list_uniqueness": rounded_ratio("distinct_lists", F.lit(n_customers), 3),
            "coverage": rounded_ratio("listed_products", F.lit(n_products)),
        }
    )
