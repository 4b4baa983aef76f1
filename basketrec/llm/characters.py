"""Helpers for representing text as arrays of code points and Unicode character classes."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketrec.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    flat_bytes,
    concat_ranges,
)

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Return a code point to class lookup table. It is built once per job and shipped to tasks for consistency."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    codes[_SURROGATES] = 0
    data = np.frombuffer(code_points_to_text(codes).encode(), np.uint8)
    characters = binary_array(data, character_bounds(data)).cast(pa.string())
    class_masks = {
        MARK: pc.match_substring_regex(characters, r"\pM"),
        NUMBER: pc.utf8_is_numeric(characters),
        LETTER: pc.utf8_is_alpha(characters),
    }
    classes = np.full(len(codes), OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        classes[mask.to_numpy(zero_copy_only=False)] = char_class
    classes[_WHITE_SPACE] = SPACE
    return classes


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def code_points_to_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def character_bounds(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the character boundaries in a UTF-8 buffer."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


class Words(NamedTuple):
    """Word spans: word ``i`` is ``codes[starts[i]:ends[i]]``, and ``bounds`` delimits the words of each text."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spellings(self, indices: np.ndarray | slice) -> pa.Array:
        lengths = self.ends[indices] - self.starts[indices] + 1
        codes = self.codes[concat_ranges(self.starts[indices], lengths)]
        codes[np.cumsum(lengths) - 1] = ord(" ")
        return pc.split_pattern(pa.array([code_points_to_text(codes)]), " ").values[:-1]


class LowerCasedTexts:
    """Lowercased texts, each terminated by a newline so that words never span two texts."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        self.codes = code_points(flat_bytes(terminated)[0])
        self.classes = classes.take(self.codes)
        self.bounds = lengths_to_bounds(pc.utf8_length(terminated).to_numpy())

    def words(self, word_mask: np.ndarray) -> Words:
        """Return each contiguous run of characters selected by ``word_mask`` as a word."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(self.codes, starts, ends, np.searchsorted(starts, self.bounds))
