"""Byte-level BPE encoding and decoding."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketrec.frames import column
from basketrec.llm.columns import apply_chunked_udf, whole_text, with_struct_fields
from basketrec.llm.merging import merge_pieces
from basketrec.llm.pretokens import PreTokenizer
from basketrec.llm.ragged import binary_array, lengths_to_bounds, flat_bytes, list_array
from basketrec.llm.vocabulary import Vocabulary

_PACKED_DTYPE = np.dtype("<u4")

# Per-task token id cache limits: entry count and bytes per piece (about 25 MB in total). It is cleared when full.
_CACHED_PIECES, _LONGEST_CACHED = 150_000, 32


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding ``n_tokens``, ``token_ids`` and ``token_offsets`` without a shuffle.

    Offsets give each token's starting byte in the UTF-8 text, so any span of ids decodes to a known slice of it.
    Special tokens in the input are treated as plain text. With ``packed``, ids and offsets are stored not as arrays
    but as the little-endian uint32 buffers that training data loaders read. With ``decode``, the same task also
    decodes the ids into a binary ``decoded`` column, which is cheaper than calling ``decode_documents`` later.

    Null text is treated as empty and yields no tokens. Each input row, including duplicates, produces one output
    row. Other columns pass through, and any that share a name with an output column are overwritten.
    """
    seq_type = "binary" if packed else "array<int>"
    ddl = f"n_tokens long, token_ids {seq_type}, token_offsets {seq_type}" + (
        ", decoded binary" if decode else ""
    )
    encode = partial(_encode, Codec(vocabulary), packed, decode)
    return with_struct_fields(
        docs, apply_chunked_udf(encode, whole_text(text_col), ddl)
    )


def decode_documents(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, given as arrays or packed binary, into a ``decoded`` column.

    The result is binary because a token sequence may end mid-character. Null decodes to empty bytes. An
    out-of-vocabulary id fails the job, since it means the ids were encoded with a different vocabulary.
    """
    codec = Codec(vocabulary)
    return with_struct_fields(
        encoded,
        apply_chunked_udf(
            lambda ids: {"decoded": codec.decode(ids)},
            column(ids_col),
            "decoded binary",
        ),
    )


class Codec:
    """Encodes and decodes chunks of texts within one task."""

    def __init__(self, vocabulary: Vocabulary, cached_pieces: int = _CACHED_PIECES):
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer()
        id_to_token = {token_id: token for token, token_id in vocabulary.ids.items()}
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_binary()
        )
        self._token_bytes = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._cache: dict[bytes, bytes] = {}
        self._cached_pieces = cached_pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each text within them."""
        pieces = self._splitter.split(texts)
        packed, piece_bounds = flat_bytes(
            self._packed_ids(pieces.distinct).take(pieces.places)
        )
        return (
            packed.view(_PACKED_DTYPE),
            piece_bounds[pieces.bounds] // _PACKED_DTYPE.itemsize,
        )

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = lengths_to_bounds(self._token_bytes.take(ids))
        return (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            _PACKED_DTYPE
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        if pa.types.is_list(sequences.type):
            ids = sequences.flatten()
            bounds = lengths_to_bounds(
                sequences.value_lengths().fill_null(0).to_numpy()
            )
        else:
            packed, byte_bounds = flat_bytes(sequences.fill_null(b""))
            ids = packed.view(_PACKED_DTYPE)
            bounds = byte_bounds // _PACKED_DTYPE.itemsize
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, token_bounds = flat_bytes(tokens)
        return binary_array(data, token_bounds[bounds])

    def _packed_ids(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, running BPE merges only on cache misses."""
        if len(self._cache) > self._cached_pieces:
            self._cache.clear()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        ids, lengths = merge_pieces(
            distinct_pieces.take(np.array(cache_misses, np.int64)), self._vocabulary
        )
        merged = binary_array(
            ids.astype(_PACKED_DTYPE), lengths_to_bounds(lengths)
        ).to_numpy(zero_copy_only=False)
        direct_ids = self._vocabulary.ids if self._vocabulary.whole_pieces_first else {}
        for i, piece, packed in zip(cache_misses, pieces[cache_misses], merged):
            encoded[i] = (
                direct_ids[piece].to_bytes(_PACKED_DTYPE.itemsize, "little")
                if piece in direct_ids
                else packed
            )
            if len(piece) <= _LONGEST_CACHED:
                self._cache[piece] = encoded[i]
        return pa.array(encoded, pa.large_binary())


def _encode(codec: Codec, packed: bool, decode: bool, texts: pa.Array) -> dict:
    ids, bounds = codec.encode(texts)
    to_arrow = binary_array if packed else list_array
    token_ids = to_arrow(ids, bounds)
    token_offsets = to_arrow(codec.offsets(ids, bounds), bounds)
    result = dict(
        n_tokens=np.diff(bounds), token_ids=token_ids, token_offsets=token_offsets
    )
    return dict(result, decoded=codec.decode(token_ids)) if decode else result
