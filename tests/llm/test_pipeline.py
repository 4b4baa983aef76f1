"""Tests for the corpus pipeline. The insults are synthetic test data."""

import hashlib
import random
from itertools import chain

import pytest

import corpus_pipeline
from basketrec import limits
from basketrec.llm.bpe import decode_documents
from basketrec.llm.queries import ENCODING_RANKS, read_table
from basketrec.llm.vocabulary import read_rank_file, tokenizer_file
from basketrec.session import session_settings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import frame, collect_sorted_rows

CLEAN = range(300)
TOXIC = range(300, 360)
COPIES = range(360, 380)
UNREADABLE = range(380, 384)


def write_corpus(output_dir, documents: list[tuple], labels: list[tuple]) -> str:
    write_table(output_dir, "documents", documents, DOCUMENT_SCHEMA)
    write_table(output_dir, "labels", labels, "doc_id long, quality int, toxic int")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=TOXIC.stop)
    texts = [generate_text(rng, 50, language) for language in languages]
    for doc_id in TOXIC:
        texts[doc_id] += " " + " ".join(rng.sample(["dolt", "numpty", "nincompoop"], 2))
    texts += [text.replace(" ", "\n", 3) for text in texts[: len(COPIES)]] + [
        None,
        "",
        "1 2 3",
        "совсем другой язык",
    ]
    languages += languages[: len(COPIES)] + [None] * len(UNREADABLE)
    documents = [
        (doc_id, text, language, "web" if doc_id % 5 else "books", len(text or ""))
        for doc_id, (text, language) in enumerate(zip(texts, languages))
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, TOXIC.stop, 2)]
    return write_corpus(tmp_path_factory.mktemp("planted"), documents, labels)


def test_each_stage_removes_only_expected_documents(spark, planted_dir, tmp_path):
    docs = read_table(spark, planted_dir, "documents")
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], planted_dir).write.parquet(f"{tmp_path}/{name}")
        outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    _, language_filtered, non_toxic, deduplicated, mixed, encoded = [
        output.toPandas().sort_values("doc_id") for output in outputs
    ]
    assert list(language_filtered.doc_id) == [*CLEAN, *TOXIC, *COPIES]
    assert list(non_toxic.doc_id) == [*CLEAN, *COPIES]
    assert list(deduplicated.doc_id) == [*CLEAN]
    assert (mixed.source == "books").mean() == pytest.approx(0.4, abs=0.01) and set(
        mixed.doc_id
    ) < set(CLEAN)
    assert list(encoded.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in mixed.text
    ]

    decoded = decode_documents(
        corpus_pipeline.run(spark, planted_dir),
        read_rank_file(tokenizer_file(ENCODING_RANKS)),
    )
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == list(
        zip(mixed.doc_id, mixed.text.str.encode("utf-8"))
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, planted_dir, name, stage
):
    rows = [
        (doc_id, text, "xx", None, None) for doc_id, text in make_edge_case_rows()
    ] + [(None,) * 5]
    rows += [(50, generate_text(random.Random(1), 60_000), None, None, None)] * 2
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "fingerprint",
        "epoch",
        "weight",
        "hits",
    )
    result = stage(spark, docs, planted_dir)
    ids, *extra_columns = zip(
        *collect_sorted_rows(
            result, "doc_id", "score", "fingerprint", "epoch", "weight", "hits"
        )
    )
    assert set(chain(*extra_columns)) == {"mine"} and ids.count(50) == (
        1 if name == "simhash_near_dedup" else 2
    )
    if name == "language_id":
        assert {None, 0, 1, 2}.isdisjoint(ids)
    else:
        assert len(ids) == len(rows) - (7 if name == "simhash_near_dedup" else 0)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.balance_sources]
)
def test_stage_output_is_unchanged_without_broadcast(spark, planted_dir, stage):
    base_df = read_table(spark, planted_dir, "documents")
    duplicates_df = frame(
        spark, [(999, "one row many times", "ka", "web", 18)] * 200, DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(
        base_df.union(duplicates_df), "_key", "_salt", "_slices"
    )
    expected = collect_sorted_rows(stage(spark, docs, planted_dir))
    with session_settings(
        spark, {limits.BROADCAST_BYTES.key: 0, limits.HOT_KEY_ROWS.key: 50}
    ):
        assert collect_sorted_rows(stage(spark, docs, planted_dir)) == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
