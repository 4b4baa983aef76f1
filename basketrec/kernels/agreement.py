"""Fast path for nearest-neighbour search by mean squared difference (MSD) when ``min_support`` is at most 1.

A rater is a perfect match if they share at least one product with the target and agree on every shared rating.
Bitsets check this for 64 raters at a time. Targets with too few perfect matches fall back to ``kernels.sieve``.
"""

import numpy as np

from basketrec.kernels.columns import slices, quantize_scores, concat_ranges
from basketrec.kernels.histories import Histories
from basketrec.kernels.neighbours import PERFECT, Nearest, SearchSpec

_WORD_BITS = 64

# Initial and maximum rater batch size, in bitset words. The size doubles after each batch.
_FIRST_WORDS, _MOST_WORDS = 16, 64

# Maximum size, in words, of the table that maps (product, rating) pairs to rater bitsets.
_MAX_TABLE_SIZE = 2_000_000

# Shrink slices by this factor so that the working set fits in the CPU cache.
_SLICE_DIVISOR = 16


def applies_to(search: SearchSpec) -> bool:
    return (
        search.similarity == "msd"
        and search.min_support <= 1
        and search.min_similarity <= 1
    )


def similarity_upper_bound(n_ratings: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return the highest quantized similarity if one rating differs by ``distance``, plus one unit for rounding."""
    return quantize_scores(n_ratings / (n_ratings + distance**2)) + 1


def can_match_exactly(targets: Histories) -> np.ndarray:
    """Flag targets eligible for ``fill_perfect_matches``, excluding those where a near match could round to perfect."""
    if len(targets.legend) * _FIRST_WORDS > _MAX_TABLE_SIZE:
        return np.zeros(len(targets), bool)
    values = np.sort(np.unique(targets.legend.rating.view(np.int64)).view(float))
    close = np.flatnonzero(
        similarity_upper_bound(targets.lengths.max(), np.diff(values)) >= PERFECT
    )
    if not len(close):
        return np.ones(len(targets), bool)
    ambiguous = np.isin(targets.legend.rating, values[np.append(close, close + 1)])
    history = targets.of(slice(None))
    return np.bincount(history.owner, ambiguous[history.mark], len(targets)) == 0


def fill_perfect_matches(
    nearest: Nearest, queries: Histories, raters: Histories, targets: np.ndarray
) -> np.ndarray:
    """Fill ``nearest`` for the ``targets`` with enough perfect matches and return their mask over ``queries``."""
    k, n_found, pending = (
        nearest.level.shape[1],
        np.zeros(len(queries), np.intp),
        queries.longest_first(targets),
    )
    start, n_words = 0, _FIRST_WORDS
    while start < len(raters) and len(pending):
        query_codes = queries.marks.take(
            concat_ranges(queries.starts[pending], queries.lengths[pending])
        )
        code_to_row, bitsets = _build_agreement_bitsets(
            raters[start : start + n_words * _WORD_BITS], query_codes
        )
        for rows in (
            pending[chunk]
            for chunk in slices(np.full(len(pending), bitsets[0].size * _SLICE_DIVISOR))
        ):
            merged = np.zeros((len(rows), *bitsets.shape[1:]), bitsets.dtype)
            for indices in queries.by_place(rows):
                merged[: len(indices)] |= bitsets.take(
                    code_to_row.take(queries.marks.take(indices)), axis=0
                )
            matches, counts = _first_set_bits(
                merged[:, 0] & ~merged[:, 1], k - n_found[rows]
            )
            nearest.rating.put(
                concat_ranges(rows * k + n_found[rows], counts), start + matches
            )
            n_found[rows] += counts
        pending, start = pending[n_found[pending] < k], start + n_words * _WORD_BITS
        n_words = min(2 * n_words, _MOST_WORDS, _MAX_TABLE_SIZE // len(queries.legend))
    filled = n_found == k
    nearest.level[filled], nearest.similarity[filled], nearest.rating[pending] = (
        PERFECT,
        1,
        0,
    )
    return filled


def _build_agreement_bitsets(
    raters: Histories, query_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row lookup by (product, rating) code and a bitset table of the raters who agree and who disagree.

    Only the codes in ``query_codes`` get a dedicated row.
    """
    codes = np.flatnonzero(np.bincount(query_codes))
    code_to_row = np.full(len(raters.legend), -1)
    code_to_row[codes] = np.arange(len(codes))
    rows = raters.of(slice(None))
    n_words = -(-len(raters) // _WORD_BITS)
    word = rows.owner // _WORD_BITS
    bit = np.uint64(1) << (rows.owner % _WORD_BITS).astype(np.uint64)
    table = np.zeros((len(codes) + 1, 2, n_words), np.uint64)
    rated = np.zeros((raters.n_products, n_words), np.uint64)
    np.bitwise_or.at(
        table.ravel(), code_to_row.take(rows.mark) * 2 * n_words + word, bit
    )
    np.bitwise_or.at(rated.ravel(), rows.product.astype(np.intp) * n_words + word, bit)
    np.bitwise_xor(
        rated.take(raters.legend.product[codes], axis=0),
        table[:-1, 0],
        out=table[:-1, 1],
    )
    return code_to_row, table


def _first_set_bits(
    bitsets: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions of each row's first set bits, up to ``limits``, and the count per row."""
    popcounts = np.bitwise_count(bitsets)
    popcounts *= (
        np.cumsum(popcounts, axis=1, dtype=np.intp) - popcounts < limits[:, None]
    )
    word_indices = np.flatnonzero(popcounts > 0)
    totals = popcounts.sum(axis=1, dtype=np.intp)
    bits = np.unpackbits(
        bitsets.take(word_indices).astype("<u8", copy=False).view(np.uint8),
        bitorder="little",
    )
    counts = np.minimum(totals, limits)
    positions = np.flatnonzero(bits.view(bool)).take(
        concat_ranges(np.cumsum(totals) - totals, counts)
    )
    offsets = (
        word_indices % bitsets.shape[1] - np.arange(len(word_indices))
    ) * _WORD_BITS
    return positions + offsets.take(positions // _WORD_BITS), counts
