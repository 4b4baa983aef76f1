import random

import xxhash
from pyspark.sql import functions as F

from basketrec.llm.fingerprints import (
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, physical_plan

TEXT_PAIR_SCHEMA = "text string, other string"


def digests(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in paragraphs
    }


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def assert_exact_change(change, old_text: str | None, new_text: str | None) -> None:
    before = digests(old_text)
    after = digests(new_text)
    assert (change.removed, change.added) == (
        sorted(before - after),
        sorted(after - before),
    )
    assert change.likeness == (
        len(before & after) / len(before | after) if before | after else 1
    )


def test_peeling_decoder_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        tuple(
            make_numbered_paragraphs(rng.choices(range(size + 1), k=size))
            for _ in range(2)
        )
        for size in range(0, 240, 2)
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        pairs[5],
    ]
    docs = with_conflicting_columns(
        frame(spark, pairs, TEXT_PAIR_SCHEMA), "fingerprint", "_sketches", "new_change"
    )
    rows = compare_versions(docs, {"new": "other"}).collect()
    assert len(rows) == len(pairs) and {row["_sketches"] for row in rows} == {"mine"}
    for row in rows:
        assert_exact_change(row.new_change, row.text, row.other)
        assert (row.fingerprint == row.new_fingerprint) == (
            digests(row.text) == digests(row.other)
        )
    assert {1, 2} <= {row.new_change.attempts for row in rows}


def test_decode_attempts_scale_with_diff_size_not_text_size(spark):
    long_text = make_numbered_paragraphs(range(30_000))
    pairs = [
        (long_text, make_numbered_paragraphs(range(3, 30_004))),
        (long_text, make_numbered_paragraphs(range(15_000, 45_000))),
    ]
    small_diff, large_diff = compare_versions(
        frame(spark, pairs, TEXT_PAIR_SCHEMA), {"new": "other"}
    ).collect()
    for row in (small_diff, large_diff):
        assert_exact_change(row.new_change, row.text, row.other)
    assert (
        len(small_diff.fingerprint) < 2_100
        and small_diff.new_change.attempts == 1 < large_diff.new_change.attempts
    )


def test_subtracts_stored_fingerprints_without_source_text(spark):
    old_text = make_numbered_paragraphs(range(500))
    pairs = [
        (old_text, make_numbered_paragraphs(range(4, 503))),
        ("", "a"),
        ("", ""),
        (old_text, make_numbered_paragraphs(range(200))),
    ]
    fingerprint_pairs = (
        frame(spark, pairs, TEXT_PAIR_SCHEMA)
        .select(fingerprint(F.col("text")), fingerprint(F.col("other")))
        .collect()
    )
    fingerprint_pairs.append(("16/", "32/"))
    changes = frame(spark, fingerprint_pairs, "old string, new string").select(
        subtract_fingerprints(F.col("old"), F.col("new"))
    )
    *decoded, over_capacity, width_mismatch = [row[0] for row in changes.collect()]
    for change, pair in zip(decoded, pairs):
        assert_exact_change(change, *pair)
    assert over_capacity is None and width_mismatch is None


def test_plan_has_no_udfs_or_shuffles_and_empty_input_returns_no_rows(spark):
    docs = spark.range(3).selectExpr("string(id) AS text", "'1' AS other")
    plan = physical_plan(compare_versions(docs, {"new": "other"}))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert (
        compare_versions(frame(spark, [], TEXT_PAIR_SCHEMA), {"new": "other"}).collect()
        == []
    )
