"""Streaming job that tracks purchases of offered products."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import union_all
from basketrec.operators.cleaning import filter_purchases
from basketrec.operators.joins import Lookup
from basketrec.operators.lists import LIST_SIZE, get_offer_lists
from basketrec.operators.splitting import CUTOFF, PAIR_KEYS, delivered_before
from basketrec.schemas import INT, LONG, TIME, build_schema
from basketrec.sources.store import KeyedTable
from basketrec.streaming.base import UpsertJob, flag_first_occurrences

LIST_HITS = build_schema(
    run_id=LONG,
    customer_id=LONG,
    list_rank=INT,
    product_id=LONG,
    first_hit_at=TIME,
    n_invoices=LONG,
)

_LIST_POSITION_KEYS = ["customer_id", "run_id", "list_rank"]
_OFFER_KEYS = [*_LIST_POSITION_KEYS, "product_id"]


class LiveListHits(UpsertJob):
    """Maintains the ``hits`` table: offers from non-leave-one-out runs that the customer bought since ``start_time``.

    Only purchases that match an offer enter the state store, so state grows with hits rather than total sales.
    The offer lists are read once per start. Each micro-batch joins that snapshot and writes only to the ``buckets``
    that contain its customers.
    """

    def __init__(
        self,
        lines: DataFrame,
        offer_lists: DataFrame,
        output_dir: str,
        start_time: datetime = CUTOFF,
        size: int = LIST_SIZE,
        buckets: int = 16,
    ):
        super().__init__(lines, output_dir)
        self.since = start_time
        self.offers = get_offer_lists(
            offer_lists, size, leave_one_out=False
        ).withColumnRenamed("rank", "list_rank")
        self.table = KeyedTable(
            self.spark, f"{output_dir}/hits", LIST_HITS, _LIST_POSITION_KEYS, buckets
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _totals(self) -> DataFrame:
        offer_lookup = Lookup.measured(self.offers.select(*_OFFER_KEYS))
        offers = (
            F.broadcast(offer_lookup.frame)
            if offer_lookup.is_small
            else offer_lookup.frame
        )
        hits = (
            filter_purchases(self.lines)
            .filter(~delivered_before(self.since))
            .join(offers, PAIR_KEYS)
        )
        events = union_all(
            [
                hits.select(*_OFFER_KEYS, "delivered_at"),
                flag_first_occurrences(hits, _OFFER_KEYS, "invoice_id", "invoices"),
            ]
        )
        return events.groupBy(*_OFFER_KEYS).agg(
            F.min("delivered_at").alias("first_hit_at"),
            F.sum("invoices").alias("n_invoices"),
        )

    def _store(self, updates_df: DataFrame, label: str) -> None:
        self.table.upsert(updates_df, label)
