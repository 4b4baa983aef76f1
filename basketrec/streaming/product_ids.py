"""Streaming job that tracks the latest id for each product name, handling late and out-of-order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.operators.cleaning import all_not_null
from basketrec.schemas import LONG, TEXT, TIME, build_schema
from basketrec.sources.store import KeyedTable
from basketrec.streaming.base import UpsertJob

PRODUCT_ID_OBSERVATIONS = build_schema(
    product_name=TEXT, product_id=LONG, last_at=TIME, n_lines=LONG
)
PRODUCT_IDS = build_schema(
    product_name=TEXT, product_id=LONG, last_at=TIME, n_ids=LONG, n_lines=LONG
)


class LiveProductIds(UpsertJob):
    """Records each observed (name, id) pair in ``sightings`` and derives ``product_ids``, with one row per name."""

    def __init__(self, lines: DataFrame, output_dir: str):
        super().__init__(lines, output_dir)
        self.sightings = KeyedTable(
            self.spark,
            f"{output_dir}/sightings",
            PRODUCT_ID_OBSERVATIONS,
            ["product_name", "product_id"],
        )
        self.table = KeyedTable(
            self.spark, f"{output_dir}/product_ids", PRODUCT_IDS, ["product_name"]
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _totals(self) -> DataFrame:
        return (
            self.lines.filter(
                all_not_null("product_name", "product_id", "delivered_at")
            )
            .groupBy("product_name", "product_id")
            .agg(F.max("delivered_at").alias("last_at"), F.count("*").alias("n_lines"))
        )

    def _store(self, updates_df: DataFrame, label: str) -> None:
        self.sightings.upsert(updates_df, label)
        latest = F.max(F.struct("last_at", "product_id"))
        current_ids = (
            self.sightings.read_around(updates_df)
            .groupBy("product_name")
            .agg(
                latest["product_id"].alias("product_id"),
                latest["last_at"].alias("last_at"),
                F.count("*").alias("n_ids"),
                F.sum("n_lines").alias("n_lines"),
            )
        )
        self.table.upsert(current_ids, label)
