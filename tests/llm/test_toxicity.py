"""Tests for toxicity scoring and lexicon learning. All insults are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketrec.llm import queries
from basketrec.llm.automaton import LexiconAutomaton, Term
from basketrec.llm.characters import LowerCasedTexts, character_classes
from basketrec.llm.lexicon import Lexicon, split_words
from basketrec.llm.lexicon_learning import learn_lexicon
from basketrec.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

LEXICON = Lexicon.of(["dolt", "nincompoop", "blockhead*"], ordinary_words=["bolt"])
LABEL_SCHEMA = "doc_id long, toxic int"
CLASSES = character_classes()
WORDS = st.text("abcé", min_size=1, max_size=7)


def edit_distance(a: str, b: str) -> int:
    """Compute the restricted Damerau-Levenshtein distance using dynamic programming."""
    table = [[max(i, j) for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = min(
                table[i - 1][j] + 1,
                table[i][j - 1] + 1,
                table[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def score_texts(spark, texts: list, lexicon: Lexicon = LEXICON) -> list:
    return score_toxicity(make_texts_df(spark, texts).coalesce(1), lexicon).collect()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.builds(Term, WORDS, st.integers(0, 2), st.just(False))
        | WORDS.map(lambda stem: Term(stem, 0, True))
    ),
    st.lists(st.text("abcéx", min_size=1, max_size=8), max_size=30),
)
def test_automaton_finds_nearest_term_within_max_edits(terms, words):
    expected = []
    for word_idx, word in enumerate(words):
        distances = [
            (
                (
                    0
                    if term.is_stem and word.startswith(term.spelling)
                    else edit_distance(word, term.spelling)
                ),
                term_idx,
            )
            for term_idx, term in enumerate(terms)
        ]
        if candidates := [
            (edits, term_idx)
            for edits, term_idx in distances
            if edits <= terms[term_idx].max_edits
        ]:
            expected.append((word_idx, *reversed(min(candidates))))
    matches = LexiconAutomaton(terms).match(
        split_words(LowerCasedTexts(pa.array([" ".join(words)]), CLASSES))
    )
    assert list(zip(*matches)) == expected


def test_flags_misspelled_terms_but_not_ordinary_words(spark):
    abusive = [
        "Such a DOLT.",
        "é d0lt",
        "a d*lt",
        "dlot",
        "what a nincompooop",
        "you nincumpop",
        "blockheads!",
    ]
    rows = score_texts(spark, [*abusive, "a bolt and a block", "the doltish anecdote"])
    assert [row.score >= 0.5 for row in rows] == [True] * len(abusive) + [False] * 2
    assert [row.hits[0].edits for row in rows[:-2]] == [0, 1, 1, 1, 1, 2, 0]
    assert all(
        row.text[hit.start : hit.end].lower() == hit.word
        for row in rows
        for hit in row.hits
    )


@pytest.mark.parametrize(
    "text, is_abuse",
    [
        ("You dolt, you nincompoop!", True),
        ('The poster read "you dolt, you nincompoop" in red.', False),
        ("Elle lit « dolt » et „nincompoop“ ici.", False),
        ("> you dolt\nPlease do not write that.", False),
        ("The word dolt is centuries old.", False),
        ('"Fine" you dolt, "fine".', True),
        ("You're a dolt and it's plain.", True),
        ('An open " mark\nyou dolt\nand a closing one".', True),
    ],
)
def test_distinguishes_quotation_from_abuse(spark, text, is_abuse):
    [row] = score_texts(spark, [text])
    assert row.hits and (row.score >= 0.5) == is_abuse


def test_context_window_does_not_cross_document_boundaries(spark):
    standalone_score = score_texts(spark, ["dolt"])[0].score
    assert (
        score_texts(spark, ['he said "so', "dolt", 'you" dolt'])[1].score
        == standalone_score
    )


def test_edge_case_rows_score_zero_and_pass_filter_unchanged(spark):
    rows = [*make_edge_case_rows(), (50, "many calm words " * 50_000 + "you dolt")]
    docs = with_conflicting_columns(
        frame(spark, rows, TEXT_SCHEMA), "score", "hits", "_toxicity"
    )
    assert collect_sorted_rows(
        score_toxicity(docs, LEXICON).where("score != 0"), "doc_id"
    ) == [(50,)]
    assert collect_sorted_rows(drop_toxic(docs, LEXICON)) == collect_sorted_rows(
        docs.where("doc_id != 50")
    )
    assert score_texts(spark, []) == []


def test_learn_lexicon_selects_toxic_terms_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    insults = ["dolt", "numpty", "blockheaded", "blockheads", "blockheadish"]
    texts = [generate_text(rng, 60) + " bolt" * (i % 9 == 0) for i in range(300)]
    texts += [
        f"{generate_text(rng, 60)} {' and '.join(rng.sample(insults, 2))}"
        for _ in range(60)
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(360)] + [
        (0, None),
        (301, 0),
        (999, 1),
        (None, 1),
    ]
    docs = make_texts_df(spark, [f"{text} and" for text in texts] + [None])
    lexicon = learn_lexicon(docs, frame(spark, labels, LABEL_SCHEMA))
    assert sorted(lexicon.entries) == [
        "blockhea*",
        "dolt",
        "numpty",
    ] and lexicon.ordinary_words == {"bolt"}
    rows = score_texts(
        spark,
        ["kaki blockheadedness", "kaki nunpty", "kaki bolt", "kaki colt and"],
        lexicon,
    )
    assert [row.score >= 0.5 for row in rows] == [True, True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_produce_empty_lexicon(spark, labels):
    lexicon = learn_lexicon(
        make_texts_df(spark, ["one text", None]), frame(spark, labels, LABEL_SCHEMA)
    )
    assert (
        lexicon.entries == []
        and score_texts(spark, ["one text"], lexicon)[0].score == 0
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels = queries.read_table(spark, large_dir, "labels")
    result = queries.toxicity_scores(spark, large_dir).toArrow()
    held_out = (
        result.to_pandas().query("held_out").merge(labels.toPandas(), on="doc_id")
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.95 * held_out.predicted.sum()
    )

    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    flipped_labels = labels.withColumn(
        "toxic", F.abs(F.col("toxic") - queries.is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)).toArrow(), result)
