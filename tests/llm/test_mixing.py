import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrec import limits
from basketrec.llm import queries
from basketrec.llm.mixing import MixTarget, SourceSizes, sample_documents, mix_sources
from basketrec.session import session_settings
from tests.llm.support import make_edge_case_rows, with_conflicting_columns
from tests.support import frame, physical_plan, collect_sorted_rows

SIZES = SourceSizes(tokens=np.array([100, 1_000, 50_000]), sources=np.array([3, 2, 1]))
MAX_DOC_TOKENS = 60


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["web"] * 3000 + ["books"] * 500 + [None] * 200 + [""] * 100
    rows = [
        (doc_id, source, rng.randint(1, MAX_DOC_TOKENS))
        for doc_id, source in enumerate(sources)
    ]
    return frame(spark, rows, "doc_id long, source string, tokens long")


def mixed(corpus, target=MixTarget(entropy=0.9, max_epochs=8), seed=0):
    return mix_sources(
        corpus, target, block_tokens=400, seed=seed, tokens=F.col("tokens")
    )


@pytest.fixture(scope="module")
def draws(corpus):
    return mixed(corpus).toPandas().fillna({"source": "none"})


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    exponent = SIZES.exponent_for(MixTarget(entropy=0.8, max_epochs=1000), SIZES.total)
    shares = np.repeat(SIZES.tokens, SIZES.sources) ** exponent
    shares /= shares.sum()
    assert -(shares * np.log(shares)).sum() == pytest.approx(0.8 * np.log(6))

    constrained_exponent = SIZES.exponent_for(
        MixTarget(entropy=0.8, max_epochs=3), SIZES.total
    )
    assert constrained_exponent > exponent and SIZES.weights(constrained_exponent)[
        0
    ] * SIZES.total / 100 == pytest.approx(3)
    assert SIZES.exponent_for(MixTarget(entropy=0), SIZES.total) == pytest.approx(1)
    with pytest.raises(ValueError, match="cannot fill"):
        SIZES.exponent_for(MixTarget(max_epochs=2), 3 * SIZES.total)


def test_each_source_fills_token_budget_within_one_document(corpus, draws):
    totals = corpus.toPandas().fillna({"source": "none"}).groupby("source").tokens.sum()
    weights = totals ** draws.exponent[0] / (totals ** draws.exponent[0]).sum()
    assert np.allclose(draws.groupby("source").weight.first(), weights)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * np.log(4))
    shortfall = (weights * totals.sum()).round() - draws.groupby("source").tokens.sum()
    assert shortfall.between(0, MAX_DOC_TOKENS - 1).all()


def test_all_but_last_epoch_are_permutations_of_whole_blocks(draws):
    assert not draws.duplicated(["doc_id", "epoch"]).any()
    small_source = draws[draws.source == ""]
    first, second, *_, last = (
        rows.sort_values("position") for _, rows in small_source.groupby("epoch")
    )
    assert len(first) == len(second) == 100 and list(first.block.unique()) != list(
        second.block.unique()
    )
    block_sizes = last.groupby("block").size()
    assert (block_sizes != first.groupby("block").size()[block_sizes.index]).sum() <= 1


def test_ordering_by_position_interleaves_sources(draws):
    assert draws.position.between(0, 1).all()
    first_half_tokens = draws[draws.position < 0.5].groupby("source").tokens.sum()
    assert np.allclose(
        first_half_tokens / draws.groupby("source").tokens.sum(), 0.5, atol=0.12
    )


def test_sampling_depends_on_seed_not_partitioning_or_join_strategy(
    spark, corpus, draws
):
    expected = sorted(zip(draws.doc_id, draws.epoch))
    with session_settings(
        spark, {limits.BROADCAST_BYTES.key: 0, limits.HOT_KEY_ROWS.key: 500}
    ):
        assert (
            collect_sorted_rows(mixed(corpus.repartition(7)), "doc_id", "epoch")
            == expected
        )
    assert collect_sorted_rows(mixed(corpus, seed=1), "doc_id", "epoch") != expected


def test_sampling_respects_max_epochs_and_avoids_shuffle(corpus):
    sampled_df = mixed(corpus, MixTarget(max_epochs=2, budget=90_000))
    assert "hashpartitioning" not in physical_plan(sampled_df)
    samples = sampled_df.toPandas()
    assert (
        samples.doc_id.value_counts().max() == 2
        and 90_000 - 4 * MAX_DOC_TOKENS < samples.tokens.sum() <= 90_002
    )


def test_proportional_weights_preserve_edge_case_rows(spark):
    rows = [
        (*row, ["a", None][i % 2])
        for i, row in enumerate([*make_edge_case_rows(), (None, "x"), (None, "y")])
    ]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    docs = with_conflicting_columns(
        docs, "epoch", "weight", "tokens", "_source", "_unit", "_draw"
    )
    sampled_df = sample_documents(docs, MixTarget(entropy=0))
    assert sampled_df.dtypes == docs.dtypes and collect_sorted_rows(
        sampled_df
    ) == collect_sorted_rows(docs)


def test_empty_input_or_zero_budget_returns_no_rows(corpus):
    assert (
        mixed(corpus.limit(0)).collect()
        == mixed(corpus, MixTarget(budget=0)).collect()
        == []
    )


def test_temperature_mixture_query_balances_sources(spark, sample_dir):
    tokens = (
        queries.temperature_mixture(spark, sample_dir)
        .toPandas()
        .groupby("source")
        .n_tokens.sum()
    )
    shares = tokens / tokens.sum()
    assert -(shares * np.log(shares)).sum() / np.log(len(shares)) == pytest.approx(
        0.999, abs=0.001
    )
