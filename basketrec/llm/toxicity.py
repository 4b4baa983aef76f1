"""Toxicity scoring from fuzzy lexicon matches, each weighted by its surrounding context."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.frames import unused_column_name
from basketrec.llm.automaton import LexiconAutomaton
from basketrec.llm.characters import (
    LETTER,
    NUMBER,
    SPACE,
    LowerCasedTexts,
    Words,
    character_classes,
)
from basketrec.llm.columns import apply_chunked_udf, whole_text, with_struct_fields
from basketrec.llm.lexicon import Lexicon, document_features, logistic, split_words
from basketrec.llm.ragged import list_array

# Cue words for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "called",
        "quoted",
        "reported",
        "word",
        "words",
        "term",
        "slur",
        "insult",
    ),
    *("sagte", "schrieb", "nannte", "zitiert", "wort", "begriff", "schimpfwort"),
    *("dit", "écrit", "traité", "cité", "mot", "terme", "insulte"),
    *("dijo", "escribió", "llamó", "citado", "palabra", "término", "insulto"),
)
ADDRESSING_WORDS = (
    *("you", "your", "yourself"),
    *("bist", "dich", "dein", "deine", "euch"),
    *("tu", "toi", "vous"),
    *("tú", "eres", "usted"),
)
QUOTATION_MARKS = "\"'“”„‘’«»‹›"

_HITS_TYPE = "array<struct<start long, end long, word string, term string, edits int, quoted boolean, score double>>"


@dataclass(frozen=True)
class ContextWeights:
    """Context-dependent adjustments to the log-odds that a match is abusive.

    A match is ``quoted`` if it is enclosed by quotation marks on the same line within ``quote_reach`` characters, or
    if its line starts with ``>``. It is ``reported`` or ``addressed`` if a corresponding cue word occurs within
    ``window`` words on either side, and ``clustered`` if another match does. The ``addressed`` and ``clustered``
    weights do not apply to quoted matches.
    """

    window: int = 5
    quote_reach: int = 300
    quoted: float = -4.0
    reported: float = -2.5
    addressed: float = 1.5
    clustered: float = 0.5
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = ADDRESSING_WORDS


def toxicity(
    text: Column, lexicon: Lexicon, context: ContextWeights = ContextWeights()
) -> Column:
    """Return a struct of ``score``, ``evidence``, ``n_words`` and ``hits`` for a non-null text column.

    Each hit holds its span in code points, the matched word, the lexicon term, their edit distance, and the
    probability that it is abusive. ``evidence`` is the surprisal, in bits, of no hit being abusive, with each repeat
    of a word weighted half as much as the previous one. The lexicon's calibration maps the evidence and text length
    to ``score``.
    """
    return apply_chunked_udf(
        _Scorer(lexicon, context),
        text,
        f"score double, evidence double, n_words long, hits {_HITS_TYPE}",
    )


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextWeights = ContextWeights(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``hits`` and the other ``toxicity`` fields for each full text. No shuffle is required.

    Text with no hits, including null or empty text, scores 0. Each input row, including duplicates, produces one
    output row. Other columns are preserved, except that existing columns with an output column's name are overwritten.
    """
    return with_struct_fields(docs, toxicity(whole_text(text_col), lexicon, context))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.5,
    context: ContextWeights = ContextWeights(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unmodified."""
    score_col = unused_column_name(docs, "toxicity")
    scored_docs = docs.withColumn(
        score_col, toxicity(whole_text(text_col), lexicon, context).score
    )
    return scored_docs.filter(F.col(score_col) < threshold).drop(score_col)


class _Scorer:
    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self._lexicon, self._context = lexicon, context
        self._automaton = LexiconAutomaton(lexicon.terms)
        self._classes = character_classes()
        self._entries = pa.array(lexicon.entries, pa.string())
        self._ordinary_words = pa.array(lexicon.ordinary_words, pa.string())

    def __call__(self, texts: pa.Array) -> dict:
        text = LowerCasedTexts(texts, self._classes)
        words = split_words(text)
        matches = self._automaton.match(words)
        is_hit = ~_is_in(words.spellings(matches.words), self._ordinary_words)
        word_indices, terms, edits = [values[is_hit] for values in matches]
        doc_indices = np.searchsorted(words.bounds, word_indices, "right") - 1

        quoted = self._quoted(
            text, words.starts[word_indices], words.ends[word_indices]
        )
        priors = self._lexicon.strengths[terms, edits]
        weighted_priors = priors * np.exp(
            self._shifts(words, word_indices, doc_indices, quoted)
        )
        probabilities = weighted_priors / (weighted_priors + 1 - priors)
        hit_words = words.spellings(word_indices)
        n_words = np.diff(words.bounds)
        surprisal = -np.log2(1 - probabilities) * 0.5 ** _count_prior_hits(
            doc_indices, hit_words, probabilities
        )
        evidence = np.bincount(doc_indices, surprisal, len(texts))
        scores = np.zeros(len(texts))
        features = document_features(evidence[evidence > 0], n_words[evidence > 0])
        scores[evidence > 0] = logistic(
            (features * self._lexicon.calibration).sum(axis=1)
        )

        offsets = text.bounds[doc_indices]
        hits = dict(
            start=words.starts[word_indices] - offsets,
            end=words.ends[word_indices] - offsets,
            word=hit_words,
        )
        hits |= dict(
            term=self._entries.take(terms),
            edits=edits,
            quoted=quoted,
            score=probabilities,
        )
        hits_by_doc = list_array(
            pa.record_batch(hits).to_struct_array(),
            np.searchsorted(word_indices, words.bounds),
        )
        return dict(score=scores, evidence=evidence, n_words=n_words, hits=hits_by_doc)

    def _shifts(
        self,
        words: Words,
        word_indices: np.ndarray,
        doc_indices: np.ndarray,
        quoted: np.ndarray,
    ) -> np.ndarray:
        context = self._context
        unclipped_windows = word_indices[:, None] + np.arange(
            -context.window, context.window + 1
        )
        windows = unclipped_windows.clip(
            words.bounds[doc_indices, None], words.bounds[doc_indices + 1, None] - 1
        )
        context_indices, inverse = np.unique(windows, return_inverse=True)
        context_words = words.spellings(context_indices)
        reported = _is_in(context_words, context.reporting_words)[inverse].any(axis=1)
        addressed = _is_in(context_words, context.addressing_words)[inverse].any(axis=1)
        clustered = (
            np.isin(windows, word_indices) & (windows != word_indices[:, None])
        ).any(axis=1)
        unquoted_shifts = context.addressed * addressed + context.clustered * clustered
        return (
            np.where(quoted, context.quoted, unquoted_shifts)
            + context.reported * reported
        )

    def _quoted(
        self, text: LowerCasedTexts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each span is inside quotation marks or on a blockquote line.

        An opening quote has no letter or digit before it and no space after it; a closing quote is the reverse.
        """
        line_ends = np.flatnonzero(text.codes == ord("\n"))
        lines = np.searchsorted(line_ends, starts)
        line_starts = np.append(0, line_ends + 1)[lines]

        quotes = np.flatnonzero(
            np.isin(text.codes, list(map(ord, QUOTATION_MARKS)), kind="sort")
        )
        before = text.classes[quotes - 1]
        after = text.classes[quotes + 1]
        opens = ~np.isin(before, (LETTER, NUMBER)) & (after != SPACE) | (
            text.codes[quotes] == ord("«")
        )
        closes = ~np.isin(after, (LETTER, NUMBER)) & (before != SPACE) | (
            text.codes[quotes] == ord("»")
        )
        quotes, opens, closes = [
            np.append(values[opens | closes], False)
            for values in (quotes, opens, closes)
        ]
        right = np.searchsorted(quotes[:-1], starts)
        opened = opens[right - 1] & (
            quotes[right - 1]
            >= np.maximum(line_starts, starts - self._context.quote_reach)
        )
        closed = closes[right] & (
            quotes[right]
            <= np.minimum(line_ends[lines], ends + self._context.quote_reach)
        )
        return opened & closed | (text.codes[line_starts] == ord(">"))


def _count_prior_hits(
    doc_indices: np.ndarray, hit_words: pa.Array, probabilities: np.ndarray
) -> np.ndarray:
    """Return each hit's zero-based rank per document and word, ordered by descending probability, then position."""
    keys = (
        doc_indices * len(doc_indices)
        + hit_words.dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((-probabilities, keys))
    ranks = np.empty(len(keys))
    ranks[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return ranks


def _is_in(words: pa.Array, value_set) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )
