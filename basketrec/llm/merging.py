"""Vectorised byte-pair encoding (BPE) merges over batches of pre-tokenized pieces."""

import heapq

import numpy as np
import pyarrow as pa

from basketrec.llm.ragged import (
    lengths_to_bounds,
    flat_bytes,
    concat_ranges,
    sum_segments,
)
from basketrec.llm.vocabulary import NO_MERGE, Vocabulary

# Merging in rounds is quadratic in piece length, so the rare pieces longer than this use a heap instead.
_HEAP_MERGE_THRESHOLD = 512
_TOMBSTONE = -1


def merge_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flattened token ids and the token count of each piece."""
    data, bounds = flat_bytes(pieces)
    symbols = vocabulary.byte_ids.take(data)
    lengths = np.diff(bounds)
    is_short = (lengths > 1) & (lengths <= _HEAP_MERGE_THRESHOLD)
    _merge_in_rounds(symbols, bounds[:-1][is_short], lengths[is_short], vocabulary)
    for piece_idx in np.flatnonzero(lengths > _HEAP_MERGE_THRESHOLD):
        _merge_by_heap(symbols[bounds[piece_idx] : bounds[piece_idx + 1]], vocabulary)
    is_token = symbols != _TOMBSTONE
    return symbols[is_token], sum_segments(is_token, bounds)


def _merge_in_rounds(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Merge each piece's lowest-rank pair (leftmost on ties) in place, once per round, until no merges remain."""
    active_idx = concat_ranges(starts, lengths)
    ranks = vocabulary.ranks(symbols[active_idx], np.roll(symbols[active_idx], -1))
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    while len(lengths):
        bounds = lengths_to_bounds(lengths)
        min_keys = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
        has_merge = min_keys >> 32 != NO_MERGE
        merge_idx = min_keys[has_merge] & 0xFFFFFFFF
        symbols[active_idx[merge_idx]] = vocabulary.merged_ids[ranks[merge_idx]]
        symbols[active_idx[merge_idx + 1]] = _TOMBSTONE

        ranks[merge_idx] = NO_MERGE
        idx_with_prev = merge_idx[merge_idx > bounds[:-1][has_merge]]
        idx_with_next = merge_idx[merge_idx + 2 < bounds[1:][has_merge]]
        left = np.concatenate([idx_with_prev - 1, idx_with_next])
        right = np.concatenate([idx_with_prev, idx_with_next + 2])
        ranks[left] = vocabulary.ranks(
            symbols[active_idx[left]], symbols[active_idx[right]]
        )

        is_active = np.repeat(has_merge, lengths)
        is_active[merge_idx + 1] = False
        active_idx = active_idx[is_active]
        ranks = ranks[is_active]
        lengths = lengths[has_merge] - 1


def _merge_by_heap(symbols: np.ndarray, vocabulary: Vocabulary) -> None:
    """Merge one long piece in place using a min-heap and a linked list, in the same order as ``_merge_in_rounds``."""
    n_symbols = len(symbols)
    ranks = np.append(vocabulary.ranks(symbols[:-1], symbols[1:]), NO_MERGE)
    prev_idx = np.arange(-1, n_symbols)
    next_idx = np.arange(1, n_symbols + 1)
    heap = np.sort((ranks << 32 | np.arange(n_symbols))[ranks != NO_MERGE]).tolist()
    while heap:
        rank, merge_idx = divmod(heapq.heappop(heap), 1 << 32)
        if ranks[merge_idx] != rank:
            continue
        removed_idx = next_idx[merge_idx]
        symbols[merge_idx], symbols[removed_idx] = (
            vocabulary.merged_ids[rank],
            _TOMBSTONE,
        )
        ranks[merge_idx] = ranks[removed_idx] = NO_MERGE
        next_idx[merge_idx] = next_idx[removed_idx]
        prev_idx[next_idx[merge_idx]] = merge_idx
        for left in (int(prev_idx[merge_idx]), merge_idx):
            if left >= 0 and next_idx[left] < n_symbols:
                pair_key = int(symbols[left]) << 32 | int(symbols[next_idx[left]])
                ranks[left] = NO_MERGE
                if pair_key in vocabulary.pairs:
                    ranks[left] = vocabulary.pair_ranks[
                        vocabulary.pairs.get_loc(pair_key)
                    ]
                    heapq.heappush(heap, int(ranks[left]) << 32 | left)
