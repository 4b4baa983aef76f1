"""Streaming job that incrementally updates quantity and invoice-frequency ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_all
from basketrec.functions.numeric import rounded_ratio
from basketrec.operators.cleaning import filter_purchases
from basketrec.operators.splitting import PAIR_KEYS
from basketrec.schemas import DOUBLE, LONG, build_schema
from basketrec.sources.store import KeyedTable
from basketrec.streaming.base import UpsertJob, flag_first_occurrences

LIVE_RATINGS = build_schema(
    customer_id=LONG,
    product_id=LONG,
    quantity=DOUBLE,
    pair_invoices=LONG,
    customer_invoices=LONG,
    frequency1=DOUBLE,
)


class LiveRatings(UpsertJob):
    """Incrementally maintains the ``ratings`` table.

    Deduplication keys include the invoice id and totals are partially aggregated before the shuffle, so the
    walk-in account does not cause skew. A micro-batch reads only the ``buckets`` that contain its customers,
    so the bucket count should be much larger than the number of customers per batch.
    """

    def __init__(self, lines: DataFrame, output_dir: str, buckets: int = 16):
        super().__init__(lines, output_dir)
        self.table = KeyedTable(
            self.spark, f"{output_dir}/ratings", LIVE_RATINGS, PAIR_KEYS, buckets
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _totals(self) -> DataFrame:
        """Aggregate totals per customer-product pair, plus a per-customer rollup row with a null ``product_id``."""
        purchases = filter_purchases(self.lines)
        exploded_df = purchases.withColumn(
            "product_id", F.explode(F.array("product_id", F.lit(None)))
        )
        events = union_all(
            [
                purchases.select(*PAIR_KEYS, "quantity"),
                flag_first_occurrences(
                    exploded_df, PAIR_KEYS, "invoice_id", "invoices"
                ),
            ]
        )
        return events.groupBy(*PAIR_KEYS).agg(
            F.sum("quantity").alias("quantity"), F.sum("invoices").alias("invoices")
        )

    def _store(self, updates_df: DataFrame, label: str) -> None:
        """Recompute and upsert all ratings of the affected customers.

        A new invoice changes all of a customer's frequencies. Totals never decrease, so the maximum is the latest.
        """
        is_pair = F.col("product_id").isNotNull()
        existing_df = self.table.read_around(updates_df)
        pair_totals = (
            union_all(
                [
                    existing_df,
                    updates_df.filter(is_pair).withColumnRenamed(
                        "invoices", "pair_invoices"
                    ),
                ]
            )
            .groupBy(*PAIR_KEYS)
            .agg(
                F.max("quantity").alias("quantity"),
                F.max("pair_invoices").alias("pair_invoices"),
            )
        )
        customer_totals = (
            union_all(
                [
                    existing_df,
                    updates_df.filter(~is_pair).withColumnRenamed(
                        "invoices", "customer_invoices"
                    ),
                ]
            )
            .groupBy("customer_id")
            .agg(F.max("customer_invoices").alias("customer_invoices"))
        )
        frequency = rounded_ratio("pair_invoices", "customer_invoices")
        self.table.upsert(
            pair_totals.join(customer_totals, "customer_id").withColumn(
                "frequency1", frequency
            ),
            label,
        )
