"""Language identification that models each document as a mixture of languages.

Each word is assumed to come from one language, with a likelihood computed from its character n-grams. Expectation-
maximisation (EM) estimates the document's language proportions, and the language set is selected by likelihood with
a per-language penalty (following Lui, Lau and Baldwin 2014). An extra background component with a uniform n-gram
distribution accounts for words in scripts that no known language uses.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.frames import column, unused_column_name
from basketrec.llm.characters import LETTER, MARK, LowerCasedTexts, character_classes
from basketrec.llm.columns import apply_chunked_udf, whole_text, with_struct_fields
from basketrec.llm.ragged import (
    CHUNK_SIZE,
    binary_array,
    lengths_to_bounds,
    iter_chunks,
    flat_bytes,
)
from basketrec.llm.sampling import label_counts, sample_per_label

UNDETERMINED = "und"

# Character 1- to 4-grams, including word boundaries, are hashed into 2^18 buckets (1 MB per language).
_ORDERS, _BUCKET_BITS = 4, 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Fraction of a language's n-gram probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.02
# Any word may be a name or a loanword, so its likelihoods are floored at this fraction of its highest likelihood.
_LOANWORD_RATE = 1e-3
_CONVERGENCE_TOLERANCE = 1e-3
_RESULT_SCHEMA = "lang_pred string, score double, languages map<string, double>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log priors, and log-likelihood ratios of each n-gram bucket against a uniform distribution."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_ratios: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = 5_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit an n-gram model on a hash-based sample of about ``sample_per_language`` full texts per language.

    Rows without a language label are ignored and texts are deduplicated. With no labelled rows, the model is empty.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        whole_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(F.col("lang") != UNDETERMINED)
    row_counts = label_counts(labelled_df, "lang")
    languages = tuple(row_counts)
    sample_df = sample_per_label(
        labelled_df,
        "lang",
        "text",
        row_counts,
        dict.fromkeys(row_counts, sample_per_language),
    ).distinct()
    count_fn = partial(_count_ngrams, languages, character_classes())
    partial_counts_df = sample_df.mapInArrow(
        count_fn, "language int, bucket int, n long"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    counts = np.zeros((len(languages), _NUM_BUCKETS + 1), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _SMOOTHING) * _NUM_BUCKETS * frequencies + _SMOOTHING)
    log_ratios[:, _NUM_BUCKETS] = 0
    return LanguageModel(
        languages,
        np.log([n / sum(row_counts.values()) for n in row_counts.values()]),
        log_ratios,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, text_col: str = "text"
) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score`` columns computed from each full text, without a shuffle.

    ``languages`` maps each selected language to its proportion of the words, with ``und`` for unrecognised words.
    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.
    ``lang_pred`` is the top known language. ``score`` is its proportion for mixed-language texts, and its posterior
    probability otherwise. Ties are broken by language sort order.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Each input
    row, including duplicates, produces one output row. Other columns are preserved, except that existing columns
    with an output column's name are overwritten.
    """
    return with_struct_fields(
        docs, _language_prediction_column(model, penalty, text_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    penalty: float = 2.0,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` (default: any known) with at least ``min_score``, unchanged."""
    prediction_col = unused_column_name(docs, "language")
    is_allowed = F.col(prediction_col).lang_pred.isin(
        list(model.languages) if languages is None else languages
    )
    scored_df = docs.withColumn(
        prediction_col, _language_prediction_column(model, penalty, text_col)
    )
    return scored_df.filter(
        is_allowed & (F.col(prediction_col).score >= min_score)
    ).drop(prediction_col)


def _language_prediction_column(model: LanguageModel, penalty: float, text_col: str):
    # Scale the chunk size so the word-by-language matrix stays about the same size for any number of languages.
    chunk_size = CHUNK_SIZE * 8 // max(8, len(model.languages))
    return apply_chunked_udf(
        partial(_identify_batch, model, penalty, character_classes()),
        whole_text(text_col),
        _RESULT_SCHEMA,
        chunk_size,
    )


class _NGrams:
    """Words in a batch of texts, with the hash buckets of the n-grams ending at each character of each distinct word."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        text = LowerCasedTexts(texts, classes)
        is_letter = text.classes == LETTER
        is_word_char = is_letter | (text.classes == MARK)
        words = text.words(is_word_char)
        self.has_letter = np.logical_or.reduceat(is_letter, text.bounds[:-1])
        self.words_per_text = np.diff(words.bounds)

        # Words are zero-terminated, so each terminator also marks the start of the next word.
        terminated_codes = (text.codes * is_word_char)[
            is_word_char | np.roll(is_word_char, 1)
        ]
        encoded = binary_array(
            terminated_codes, lengths_to_bounds(words.ends - words.starts + 1)
        ).dictionary_encode()
        data, byte_bounds = flat_bytes(encoded.dictionary)
        codes = data.view(np.uint32)
        self.places = encoded.indices.to_numpy()
        self.bounds = byte_bounds // codes.itemsize

        self.buckets = np.empty((_ORDERS, len(codes)), np.intp)
        hashes = np.ones_like(codes)
        for order, buckets in enumerate(self.buckets):
            hashes = (np.roll(hashes ^ hashes >> 15, 1) + codes) * _HASH_FACTOR
            buckets[:] = hashes >> (32 - _BUCKET_BITS)
            # N-grams that overlap the previous word go to a sentinel bucket with zero weight.
            for offset in range(order - 1):
                buckets[np.minimum(self.bounds[:-1] + offset, self.bounds[1:] - 1)] = (
                    _NUM_BUCKETS
                )


def _count_ngrams(
    languages: tuple, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams = _NGrams(texts, classes)
                occurrences = np.repeat(
                    np.bincount(ngrams.places), np.diff(ngrams.bounds)
                )
                counts[language] += np.bincount(
                    ngrams.buckets.ravel(),
                    np.tile(occurrences, _ORDERS),
                    _NUM_BUCKETS + 1,
                )
    for language, bucket_counts in counts.items():
        bucket_ids = np.flatnonzero(bucket_counts[:_NUM_BUCKETS]).astype(np.int32)
        language_ids = np.full(len(bucket_ids), languages.index(language), np.int32)
        yield pa.record_batch(
            dict(
                language=language_ids,
                bucket=bucket_ids,
                n=bucket_counts[bucket_ids].astype(np.int64),
            )
        )


class _Evidence(NamedTuple):
    """Likelihood matrix of components (rows) by words (columns), with the word count of each text."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def of(self, texts: np.ndarray) -> "_Evidence":
        if texts.all():
            return self
        return _Evidence(
            self.likelihoods.compress(np.repeat(texts, self.lengths), axis=1),
            self.lengths[texts],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_bounds(self.lengths)[:-1], axis=-1)

    def mixed(self, proportions: np.ndarray) -> np.ndarray:
        return (np.repeat(proportions, self.lengths, axis=1) * self.likelihoods).sum(
            axis=0
        )


def _identify_batch(
    model: LanguageModel, penalty: float, classes: np.ndarray, texts: pa.Array
) -> dict:
    ngrams = _NGrams(texts, classes)
    n_languages = len(model.languages)
    proportions = np.zeros((len(texts), n_languages + 1))
    predictions = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    if n_languages and ngrams.has_letter.any():
        evidence = _Evidence(
            _word_likelihoods(model, ngrams), ngrams.words_per_text
        ).of(ngrams.has_letter)
        log_likelihoods = evidence.per_text(np.log(evidence.likelihoods))
        log_joint = (
            log_likelihoods
            + np.append(model.log_priors, model.log_priors.min())[:, None]
        )
        posteriors = np.exp(log_joint - log_joint.max(axis=0))
        mixture_weights = _select_languages(
            evidence, log_joint.argmax(axis=0), log_likelihoods.max(axis=0), penalty
        )

        is_mixture = (mixture_weights > 0).sum(axis=0) > 1
        top_languages = np.where(is_mixture, mixture_weights, log_joint)[
            :n_languages
        ].argmax(axis=0)
        confidence = np.where(
            is_mixture, mixture_weights, posteriors / posteriors.sum(axis=0)
        )
        proportions[ngrams.has_letter], predictions[ngrams.has_letter] = (
            mixture_weights.T,
            top_languages,
        )
        scores[ngrams.has_letter] = confidence[
            top_languages, np.arange(len(top_languages))
        ].clip(0, 1)

    labels = pa.array([*model.languages, UNDETERMINED])
    is_present = proportions > 0
    offsets = lengths_to_bounds(is_present.sum(axis=1)).astype(np.int32)
    languages = pa.MapArray.from_arrays(
        offsets, labels.take(np.nonzero(is_present)[1]), proportions[is_present]
    )
    return dict(lang_pred=labels.take(predictions), score=scores, languages=languages)


def _word_likelihoods(model: LanguageModel, ngrams: _NGrams) -> np.ndarray:
    """Return likelihoods relative to each word's best component. N-gram orders overlap, so log ratios are averaged."""
    log_scores = np.zeros(
        (len(model.languages) + 1, len(ngrams.bounds) - 1), np.float32
    )
    for row, log_ratios in zip(log_scores, model.log_ratios):
        row[:] = np.add.reduceat(
            log_ratios.take(ngrams.buckets).mean(axis=0), ngrams.bounds[:-1]
        )
    return np.exp(
        np.maximum(
            log_scores - log_scores.max(axis=0), np.float32(np.log(_LOANWORD_RATE))
        )
    ).take(ngrams.places, axis=1)


def _select_languages(
    evidence: _Evidence,
    top_components: np.ndarray,
    best_scores: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each text's proportions for the component set with the highest penalised likelihood.

    The baseline is each text's best single component, given by ``top_components``. Components are added in descending
    order of their proportion in the full mixture. The full mixture's likelihood is an upper bound for every subset,
    so the search stops early for a text once that bound minus the penalty cannot beat its best score.
    """
    n_components = len(evidence.likelihoods)
    best_proportions = np.eye(n_components)[:, top_components]
    full_proportions, upper_bound = _fit_proportions(
        evidence, np.ones(best_proportions.shape, np.float32)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    for size in range(2, n_components + 1):
        size_penalty = (size - 1) * penalty * np.log1p(evidence.lengths)
        can_improve = upper_bound - size_penalty > best_scores
        if not can_improve.any():
            break
        proportions, log_likelihoods = _fit_proportions(
            evidence.of(can_improve),
            (full_proportions * (ranks < size))[:, can_improve],
        )
        penalised_scores = log_likelihoods - size_penalty[can_improve]
        is_better = penalised_scores > best_scores[can_improve]
        improved_idx = np.flatnonzero(can_improve)[is_better]
        best_proportions[:, improved_idx], best_scores[improved_idx] = (
            proportions[:, is_better],
            penalised_scores[is_better],
        )
    return best_proportions


def _fit_proportions(
    evidence: _Evidence, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM until each text's proportions converge. Return the proportions and their log-likelihood."""
    proportions = initial_weights / initial_weights.sum(axis=0)
    active_idx = np.arange(proportions.shape[1])
    active_evidence = evidence
    while len(active_idx):
        current = proportions[:, active_idx]
        proportions[:, active_idx] = (
            current
            * active_evidence.per_text(
                active_evidence.likelihoods / active_evidence.mixed(current)
            )
            / active_evidence.lengths
        )
        not_converged = (
            np.abs(proportions[:, active_idx] - current).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        active_idx = active_idx[not_converged]
        active_evidence = active_evidence.of(not_converged)
    return proportions, evidence.per_text(np.log(evidence.mixed(proportions)))
