"""Lexicon of abusive terms, and word tokenization for lexicon lookups."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from basketrec.llm.automaton import Term
from basketrec.llm.characters import OTHER, SPACE, LowerCasedTexts, Words

STEM_WILDCARD = "*"

# Default probability that a term is abusive, and the discount factors applied at edit distances 0, 1 and 2.
MAX_STRENGTH = 0.9
_EDIT_DISCOUNTS = (1, 0.7, 0.5)

# Minimum term lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 8)

# Symbols used to obfuscate a letter inside a word.
_OBFUSCATION_CODE_POINTS = [ord(char) for char in "*@$!"]

_TYPICAL_WORD_COUNT = 250


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Terms, their abuse probabilities at edit distances 0, 1 and 2, and an allowlist of similar ordinary words.

    ``calibration`` holds the coefficients that map ``document_features`` to a document's log-odds.
    """

    terms: tuple[Term, ...]
    strengths: np.ndarray
    ordinary_words: frozenset[str] = frozenset()
    calibration: tuple[float, float, float] = (0.0, 3.0, 0.0)

    @classmethod
    def of(
        cls,
        entries: Iterable[str] | dict[str, float],
        ordinary_words: Iterable[str] = (),
    ) -> "Lexicon":
        """Build a lexicon from words and stems (ending in ``*``). Pass a dict to set each entry's strength."""
        strengths = (
            entries
            if isinstance(entries, dict)
            else dict.fromkeys(entries, MAX_STRENGTH)
        )
        if not all(0 < strength < 1 for strength in strengths.values()):
            raise ValueError("a strength must be between 0 and 1")
        return cls(
            tuple(map(_parse_term, strengths)),
            np.outer(list(strengths.values()), _EDIT_DISCOUNTS),
            frozenset(ordinary_words),
        )

    @property
    def entries(self) -> list[str]:
        return [term.spelling + STEM_WILDCARD * term.is_stem for term in self.terms]


def split_words(text: LowerCasedTexts) -> Words:
    """Split text into alphanumeric runs. A single symbol such as ``*`` between two runs joins them into one word."""
    is_word_char = (text.classes != OTHER) & (text.classes != SPACE)
    infix_idx = (
        np.flatnonzero(
            is_word_char[:-2] & (text.classes[1:-1] == OTHER) & is_word_char[2:]
        )
        + 1
    )
    is_word_char[
        infix_idx[np.isin(text.codes[infix_idx], _OBFUSCATION_CODE_POINTS)]
    ] = True
    return text.words(is_word_char)


def document_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return intercept, log-evidence and log-length features. One hit with probability 0.5 gives evidence 1."""
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log(evidence),
            np.log(n_words / _TYPICAL_WORD_COUNT),
        ]
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _parse_term(entry: str) -> Term:
    spelling = entry.lower().removesuffix(STEM_WILDCARD)
    if not spelling:
        raise ValueError("a term needs at least one letter")
    if entry.endswith(STEM_WILDCARD):
        return Term(spelling, is_stem=True)
    return Term(
        spelling,
        sum(len(spelling) >= min_length for min_length in _EDIT_LENGTH_THRESHOLDS),
    )
