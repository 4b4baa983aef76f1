"""Learn a lexicon of abusive terms from labelled documents."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import column
from basketrec.llm.characters import LowerCasedTexts, character_classes
from basketrec.llm.columns import apply_chunked_udf, whole_text
from basketrec.llm.lexicon import (
    STEM_WILDCARD,
    MAX_STRENGTH,
    Lexicon,
    document_features,
    logistic,
    split_words,
)
from basketrec.llm.ragged import list_array
from basketrec.llm.sampling import label_counts, sample_per_label
from basketrec.llm.toxicity import toxicity
from basketrec.operators.joins import Lookup
from basketrec.workspace import materialize, materialize_observed

_STEM_LENGTHS = range(4, 9)

# Minimum lift for a candidate: its frequency in toxic documents divided by its frequency in clean documents.
_MIN_LIFT = 16
# Matched words with lift below this threshold are treated as ordinary words.
_ORDINARY_LIFT = 4
# Minimum marginal coverage for a term, as a number of toxic documents and as a fraction of all toxic documents.
_LEAST_GAIN, _LEAST_SHARE = 0.7, 0.001
# Each match of a term multiplies the document's uncovered weight by this factor.
_MIN_UNCOVERED_SHARE = 0.7
# Number of matches in toxic documents that offsets one in a clean document, and that gives a term strength 0.5.
_CONFIDENT_USE_COUNT = 5


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    toxic_sample: int = 4_000,
    clean_sample: int = 12_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_candidates: int = 4_000,
) -> Lexicon:
    """Learn the words and stems that predict label 1, using samples of approximately the given sizes.

    Candidates are much more frequent in toxic documents than in clean ones. They are selected greedily by marginal
    coverage of toxic documents, which skips words that only co-occur with abusive terms. Ordinary words that a term
    would match are then allowlisted, and the scores are calibrated on the sample. Only the ``max_candidates`` most
    frequent candidates are considered; together with the sample size, this bounds memory use during selection.

    Null labels and labels without a matching document are ignored, conflicting labels resolve to 1, and texts are
    deduplicated. With no toxic documents, the lexicon is empty.
    """
    labels_df = labels.select(
        column(id_col).alias("doc_id"),
        (column(label_col).cast("int") == 1).alias("toxic"),
    )
    labels_df = labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    target_sizes = {True: toxic_sample, False: clean_sample}
    sampled_labels = Lookup.measured(
        sample_per_label(
            labels_df, "toxic", "doc_id", label_counts(labels_df, "toxic"), target_sizes
        )
    )
    texts_df = sampled_labels.join(
        docs.select(column(id_col).alias("doc_id"), whole_text(text_col).alias("text")),
        "doc_id",
    )
    count_exprs = dict(
        in_toxic=F.count_if("toxic"), in_clean=F.count_if(~F.col("toxic"))
    )
    sample_df, class_counts = materialize_observed(
        texts_df.groupBy("text").agg(F.max("toxic").alias("toxic")), **count_exprs
    )
    if not class_counts["in_toxic"]:
        return Lexicon.of([])

    vocabulary_df = materialize(
        _explode_distinct_words(sample_df)
        .groupBy("word")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    prior_odds = class_counts["in_toxic"] / max(class_counts["in_clean"], 1)
    candidates = Lookup.measured(
        _candidate_words(vocabulary_df, prior_odds, max_candidates)
    )
    matches_df = candidates.join(
        _explode_distinct_words(sample_df.filter("toxic")), "word"
    )
    lexicon = Lexicon.of(
        _select_covering_entries(matches_df.toArrow(), class_counts["in_toxic"])
    )
    return _calibrate_lexicon(
        _exclude_ordinary_words(lexicon, vocabulary_df, prior_odds), sample_df
    )


def _explode_distinct_words(docs: DataFrame) -> DataFrame:
    """Return one row per distinct word in each document."""
    tokenized = apply_chunked_udf(
        partial(_list_words, character_classes()), F.col("text"), "words array<string>"
    )
    word = F.explode(F.array_distinct(tokenized.words)).alias("word")
    return docs.select("toxic", F.xxhash64("text").alias("document"), word)


def _list_words(classes: np.ndarray, texts: pa.Array) -> dict:
    words = split_words(LowerCasedTexts(texts, classes))
    return dict(words=list_array(words.spellings(slice(None)), words.bounds))


def _candidate_words(
    vocabulary_df: DataFrame, prior_odds: float, max_candidates: int
) -> DataFrame:
    """Return one row per candidate ``entry`` and matching ``word``, with the entry's count in clean documents."""
    stems = [
        F.when(
            F.length("word") > length,
            F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    entries_df = vocabulary_df.withColumn(
        "entry", F.explode(F.array_compact(F.array("word", *stems)))
    )
    counts_df = entries_df.groupBy("entry").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    )
    high_lift_df = counts_df.filter(
        (F.col("in_toxic") > 1)
        & (F.col("in_toxic") >= F.col("in_clean") * prior_odds * _MIN_LIFT)
    )
    candidates_df = (
        high_lift_df.orderBy(F.desc("in_toxic"), "entry")
        .limit(max_candidates)
        .select("entry", "in_clean")
    )
    return (
        entries_df.filter("in_toxic > 0")
        .select("entry", "word")
        .join(F.broadcast(candidates_df), "entry")
    )


def _select_covering_entries(matches: pa.Table, n_toxic: int) -> dict[str, float]:
    """Select entries by greedy coverage and return their strengths. Each word counts towards at most one selection."""
    if not len(matches):
        return {}
    # Break ties in gain by preferring whole words, then the longest stem.
    entries = sorted(
        matches["entry"].unique().to_pylist(),
        key=lambda e: (e.endswith(STEM_WILDCARD), -len(e), e),
    )
    entry_ids = pc.index_in(matches["entry"], pa.array(entries)).to_numpy()
    word_ids = pc.index_in(matches["word"], matches["word"].unique()).to_numpy()
    _, doc_ids = np.unique(matches["document"].to_numpy(), return_inverse=True)
    pair_keys, pair_ids = np.unique(
        entry_ids * np.int64(n_toxic) + doc_ids, return_inverse=True
    )
    pair_entry_ids, pair_doc_ids = np.divmod(pair_keys, n_toxic)

    toxic_counts = np.bincount(entry_ids)
    clean_penalty = (
        _CONFIDENT_USE_COUNT
        * np.bincount(entry_ids, matches["in_clean"].to_numpy())
        / toxic_counts
    )
    strengths = np.minimum(
        toxic_counts / (toxic_counts + clean_penalty + _CONFIDENT_USE_COUNT),
        MAX_STRENGTH,
    )
    entry_weights = (
        (np.bincount(pair_entry_ids) > 1)
        * toxic_counts
        / (toxic_counts + clean_penalty)
    )

    doc_weights = np.ones(n_toxic)
    uncovered_words = np.ones(word_ids.max() + 1)
    selected = {}
    while True:
        decay = _MIN_UNCOVERED_SHARE ** np.bincount(pair_ids, uncovered_words[word_ids])
        gains = entry_weights * np.bincount(
            pair_entry_ids, doc_weights[pair_doc_ids] * (1 - decay)
        )
        best_id = gains.argmax()
        if gains[best_id] < max(_LEAST_GAIN, _LEAST_SHARE * n_toxic):
            return selected
        selected[entries[best_id]] = strengths[best_id]
        doc_weights[pair_doc_ids[pair_entry_ids == best_id]] *= decay[
            pair_entry_ids == best_id
        ]
        uncovered_words[word_ids[entry_ids == best_id]] = 0


def _exclude_ordinary_words(
    lexicon: Lexicon, vocabulary_df: DataFrame, prior_odds: float
) -> Lexicon:
    """Allowlist ordinary words that match a term, and downweight its fuzzy matches by the number of such words."""
    ordinary_df = vocabulary_df.filter(
        F.col("in_toxic") < F.col("in_clean") * prior_odds * _ORDINARY_LIFT
    )
    matches_df = ordinary_df.select(
        "in_clean", F.inline(toxicity(F.col("word"), lexicon).hits)
    )
    false_positives = (
        matches_df.filter("edits > 0 OR in_clean > 1")
        .select("word", "term", "edits")
        .collect()
    )
    false_positive_counts = np.zeros_like(lexicon.strengths)
    entry_ids = {entry: i for i, entry in enumerate(lexicon.entries)}
    for _, term, edits in false_positives:
        false_positive_counts[entry_ids[term], max(edits, 1) :] += 1
    allowlist = frozenset(row.word for row in false_positives)
    return replace(
        lexicon,
        strengths=lexicon.strengths / (1 + false_positive_counts),
        ordinary_words=allowlist,
    )


def _calibrate_lexicon(lexicon: Lexicon, sample_df: DataFrame) -> Lexicon:
    """Fit logistic regression on documents with hits, with a unit-variance normal prior around the default weights."""
    scored_df = sample_df.select(
        "toxic", toxicity(F.col("text"), lexicon).alias("of")
    ).filter("of.evidence > 0")
    rows = sorted(scored_df.select("toxic", "of.evidence", "of.n_words").collect())
    labels, evidence, n_words = np.array(rows, float).reshape(-1, 3).T
    features = document_features(evidence, n_words)
    prior = np.array(lexicon.calibration)
    # Scaling each step by the inverse of an upper bound on the Hessian guarantees descent (Böhning 1992).
    inverse_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-6:
        step = inverse_bound @ (
            features.T @ (labels - logistic(features @ weights)) + prior - weights
        )
        weights = weights + step
    return replace(lexicon, calibration=tuple(weights.tolist()))
