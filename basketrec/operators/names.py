"""Map between ids and names. ``entity`` is ``product`` or ``customer``; names are always matched exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.arrays import coalesce_to_empty_array
from basketrec.operators.joins import Lookup


def deduplicate_names(dim_df: DataFrame, entity: str) -> DataFrame:
    """Deduplicate a product or customer dimension by id, keeping the name that sorts first."""
    name_col = f"{entity}_name"
    return dim_df.groupBy(f"{entity}_id").agg(F.min(name_col).alias(name_col))


def deduplicate_names_with_counts(dim_df: DataFrame, entity: str) -> DataFrame:
    """Deduplicate as in ``deduplicate_names``, adding source row and distinct name counts per id."""
    id_col = f"{entity}_id"
    name_col = f"{entity}_name"
    name_counts = dim_df.groupBy(id_col, name_col).agg(F.count("*").alias("n_rows"))
    return name_counts.groupBy(id_col).agg(
        F.min(name_col).alias(name_col),
        F.sum("n_rows").alias("source_rows"),
        F.count(name_col).alias("distinct_names"),
    )


def with_name(df: DataFrame, dim_df: DataFrame, entity: str) -> DataFrame:
    """Add the entity's name to every row, or null if the id is missing from ``dim_df``."""
    return Lookup.measured(deduplicate_names(dim_df, entity)).join(
        df, f"{entity}_id", "left"
    )


def with_names(df: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    return with_name(with_name(df, customers, "customer"), products, "product")


def map_id_arrays_to_names(
    df: DataFrame, keys: Sequence[str], array_cols: Sequence[str], products: DataFrame
) -> DataFrame:
    """Replace the product ids in ``array_cols`` with names, preserving order. ``df`` must be unique on ``keys``."""
    exploded = df.unpivot(list(keys), list(array_cols), "array", "ids").select(
        *keys, "array", F.posexplode("ids").alias("position", "product_id")
    )

    def collect_names(array_col: str) -> Column:
        entry = F.when(
            F.col("array") == array_col, F.struct("position", "product_name")
        )
        return F.sort_array(F.collect_list(entry))["product_name"].alias(array_col)

    name_arrays = (
        with_name(exploded, products, "product")
        .groupBy(*keys)
        .agg(*map(collect_names, array_cols))
    )
    mapped_df = (
        df.drop(*array_cols)
        .join(name_arrays, list(keys), "left")
        .withColumns(
            {array_col: coalesce_to_empty_array(array_col) for array_col in array_cols}
        )
    )
    return mapped_df.select(*df.columns)


def resolve_names(df: DataFrame, dim_df: DataFrame, entity: str) -> DataFrame:
    """Resolve each distinct ``name`` in ``df`` to its smallest matching ``id``, with the match count as ``n_ids``."""
    id_col = f"{entity}_id"
    name = F.col(f"{entity}_name").alias("name")
    distinct_names = df.select(name).filter("name is not null").distinct()
    ids_by_name = (
        dim_df.select(name, id_col)
        .distinct()
        .groupBy("name")
        .agg(F.min(id_col).alias("id"), F.count("*").alias("n_ids"))
    )
    return distinct_names.join(ids_by_name, "name", "left").fillna({"n_ids": 0})
