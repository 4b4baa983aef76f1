r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE merges independently.

The pieces are the matches of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to an input symbol that also encodes the limited lookahead the pattern needs. Each symbol
defines a state transition function of a small finite automaton. Function composition is associative, so a prefix scan
computes the state at every character in a logarithmic number of array operations. The state and symbol together
determine where each piece starts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketrec.llm.characters import (
    LETTER,
    MARK,
    NUMBER,
    OTHER,
    SPACE,
    character_bounds,
    character_classes,
    code_points,
)
from basketrec.llm.ragged import binary_array, flat_bytes

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Each character class serves as both an input symbol and the state for a run of that class.
_RUN_CLASSES = (OTHER, LETTER, NUMBER, SPACE)
# Lookahead symbols: a space or other whitespace before non-whitespace, and an apostrophe starting a contraction.
_LEADING_BLANK, _LAST_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)
# Additional states: between pieces, after a leading space, and one or two letters remaining in a contraction.
_BETWEEN, _LED, _ONE_LEFT, _TWO_LEFT = range(4, 8)
_SYMBOLS = _STATES = range(8)


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: distinct values, an index per occurrence, and each text's offsets into the indices."""

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (_ONE_LEFT, _TWO_LEFT):
        return (_ONE_LEFT if state == _TWO_LEFT else _BETWEEN), False
    if symbol in _RUN_CLASSES:
        return symbol, state not in (symbol, _LED)
    if symbol in (_LEADING_BLANK, _LAST_SPACE):
        return (_LED if symbol == _LEADING_BLANK else _BETWEEN), True
    if state in (OTHER, _LED):
        return OTHER, False
    return (_ONE_LEFT if symbol == _SHORT_CONTRACTION else _TWO_LEFT), True


class PreTokenizer:
    """Pre-tokenizer that precomputes all compositions of transition functions, so composing two is a table lookup."""

    def __init__(self):
        self._classes = np.where(
            character_classes() == MARK, OTHER, character_classes()
        ).astype(np.uint8)
        transitions = [
            [_step(state, symbol) for state in _STATES] for symbol in _SYMBOLS
        ]
        # Each symbol has a start-of-text variant that ignores the previous state.
        transitions += [[_step(_BETWEEN, symbol)] * len(_STATES) for symbol in _SYMBOLS]
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = sorted(set(symbol_functions))
        for function in functions:
            functions += sorted(
                {compose(function, other) for other in symbol_functions}
                - set(functions)
            )
        self._function_of = np.array(
            [functions.index(function) for function in symbol_functions], np.int32
        )
        self._composed = np.array(
            [[functions.index(compose(f, g)) for g in functions] for f in functions],
            np.int32,
        )
        self._begins = np.array(
            [
                [row[function[_BETWEEN]][1] for row in transitions]
                for function in functions
            ]
        )

    def split(self, texts: pa.Array) -> Pieces:
        data, text_bounds = flat_bytes(texts)
        offsets = character_bounds(data)
        if len(data):
            symbols = self._symbols(
                code_points(data), np.searchsorted(offsets, text_bounds)
            )
            prev_prefixes = np.roll(self._scan(self._function_of.take(symbols)), 1)
            offsets = offsets[
                np.append(
                    self._begins.take(prev_prefixes * self._begins.shape[1] + symbols),
                    True,
                )
            ]
        pieces = binary_array(data, offsets).dictionary_encode()
        return Pieces(
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.searchsorted(offsets, text_bounds),
        )

    def _symbols(self, codes: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(codes)
        is_text_start = np.zeros(len(codes) + 2, bool)
        is_text_start[text_bounds] = True

        is_space = symbols == SPACE
        last_space_idx = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1 : len(codes)]
        )
        symbols[last_space_idx] = np.where(
            codes[last_space_idx] == ord(" "), _LEADING_BLANK, _LAST_SPACE
        )

        apostrophe_idx = np.flatnonzero(codes == ord("'"))
        for suffix in CONTRACTIONS:
            match_idx = apostrophe_idx
            for offset, letter in enumerate(suffix, 1):
                match_idx = match_idx[~is_text_start[match_idx + offset]]
                match_idx = match_idx[codes[match_idx + offset] == ord(letter)]
            symbols[match_idx] = (
                _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
            )

        symbols[is_text_start[: len(codes)]] += len(_SYMBOLS)
        return symbols

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in even indices."""
        if len(function_ids) < 2:
            return function_ids
        n_functions = len(self._composed)
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            self._composed.take(function_ids[:-1:2] * n_functions + function_ids[1::2])
        )
        prefixes[2::2] = self._composed.take(
            prefixes[1:-1:2] * n_functions + function_ids[2::2]
        )
        return prefixes
