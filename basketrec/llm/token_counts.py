"""Token counting with vectorized BPE merges, without materializing each document's token sequence."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketrec.llm.columns import apply_chunked_udf, whole_text, with_struct_fields
from basketrec.llm.merging import merge_pieces
from basketrec.llm.pretokens import PreTokenizer
from basketrec.llm.ragged import sum_segments
from basketrec.llm.vocabulary import Vocabulary

# BPE runs once per distinct pre-token in a chunk, so larger chunks benefit more from deduplication.
_CHUNK_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, matching the vocabulary's original tokenizer library.

    Each task stores the distinct pre-tokens of a chunk of texts in one ragged array. Every iteration merges the
    lowest-ranked pair in all pre-tokens at once, and the remaining symbols are counted. No shuffle is required.
    A special token in the text counts as one token; no BOS or EOS token is added.

    Null text is treated as empty and has zero tokens. Each input row, including duplicates, produces one output row.
    Other columns are preserved, except that existing columns with an output column's name are overwritten.
    """
    count_fn = partial(_count_batch_tokens, PreTokenizer(), vocabulary)
    return with_struct_fields(
        docs,
        apply_chunked_udf(
            count_fn, whole_text(text_col), "n_bytes long, n_tokens long", _CHUNK_BYTES
        ),
    )


def _count_batch_tokens(
    splitter: PreTokenizer, vocabulary: Vocabulary, texts: pa.Array
) -> dict:
    segments, bounds = _split_on_special_tokens(texts, vocabulary.special_strings)
    pretokens = splitter.split(segments)
    _, token_counts = merge_pieces(pretokens.distinct, vocabulary)
    if vocabulary.whole_pieces_first:
        token_counts[
            [pretoken in vocabulary.ids for pretoken in pretokens.distinct.to_pylist()]
        ] = 1
    n_special = np.diff(bounds) - 1
    n_tokens = (
        sum_segments(token_counts[pretokens.places], pretokens.bounds[bounds])
        + n_special
    )
    return dict(n_bytes=pc.binary_length(texts), n_tokens=n_tokens)


def _split_on_special_tokens(
    texts: pa.Array, special_tokens: tuple[str, ...]
) -> tuple[pa.Array, np.ndarray]:
    if not special_tokens:
        return texts, np.arange(len(texts) + 1)
    longest_first_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    segments = pc.split_pattern_regex(texts, longest_first_pattern)
    return segments.values, segments.offsets.to_numpy()
