"""Minimal end-to-end pipeline from raw invoice lines to recommendation lists with customer and product names."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.models import Baseline, Recommender
from basketrec.operators import evaluation, splitting
from basketrec.operators.lists import LIST_SIZE
from basketrec.operators.names import with_names
from basketrec.operators.ratings import QUANTITY, resolve_kind, get_train_test_ratings
from basketrec.plans.preparation import prepare_ratings
from basketrec.sources.provenance import input_label
from basketrec.sources.store import Table, fingerprint
from basketrec.workspace import materialize

log = logging.getLogger(__name__)

NAMED_ENTRY_COLUMNS = [
    "customer_id",
    "rank",
    "customer_name",
    "product_id",
    "product_name",
]


@dataclass(frozen=True)
class Recommendations:
    """Recommendation lists with names, and their test hit rate (None if no customer bought a new product)."""

    lists: DataFrame
    hit_rate: float | None


def recommend_from_transactions(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    output_dir: str,
    recommender: Recommender = Baseline(),
    kind: str = QUANTITY,
    list_size: int = LIST_SIZE,
    cutoff: datetime = splitting.CUTOFF,
    min_invoices: int = splitting.MIN_INVOICES,
    run_key: str | None = None,
) -> Recommendations:
    """Prepare ratings, fit the model and write ``list_size`` unseen products per active customer to ``lists``.

    Stages already persisted in ``output_dir`` with the same input and settings are reused. Input that is not
    file-backed is treated as unchanged only if the same ``run_key`` is given.
    """
    ratings = prepare_ratings(
        lines, output_dir, cutoff, min_invoices, resume=True, run_key=run_key
    )
    train, test = get_train_test_ratings(ratings, kind)

    def build_recommendations() -> DataFrame:
        recommendations = materialize(recommender.fit(train).recommend(list_size))
        return with_names(recommendations, products, customers).select(
            *NAMED_ENTRY_COLUMNS, "estimate"
        )

    source_label = input_label(ratings, products, customers, run_key=run_key)
    cache_key = fingerprint(source_label, recommender, resolve_kind(kind), list_size)
    lists = Table(lines.sparkSession, f"{output_dir}/lists").ensure(
        cache_key, build_recommendations
    )

    outcomes = evaluation.compute_list_outcomes(
        lists.withColumn("run_id", F.lit(0)), train, test, [list_size]
    )
    metrics = evaluation.hit_rate(outcomes).first()
    log.info("lists scored on the test split: %s", metrics)
    return Recommendations(lists, metrics.hit_rate if metrics else None)
