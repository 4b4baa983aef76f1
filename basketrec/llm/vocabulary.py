"""Byte-level BPE vocabularies loaded from public tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to their own code point in a tokenizer JSON file. All others map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token ids and BPE merge rules. Lower-ranked pairs are merged first."""

    ids: dict[bytes, int]
    special_strings: tuple[str, ...]
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    whole_pieces_first: bool

    @classmethod
    def of(
        cls,
        ids: dict[bytes, int],
        merges: dict[tuple[bytes, bytes], int],
        special_strings=(),
        whole=False,
    ):
        """Build a vocabulary. ``merges`` maps pairs to ranks. With ``whole``, pre-tokens in ``ids`` skip merging."""
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
        )
        ranks = np.array([*merges.values(), NO_MERGE], np.int64)
        merged_ids = np.zeros(max(merges.values(), default=0) + 1, np.int32)
        merged_ids[ranks[:-1]] = [ids[left + right] for left, right in merges]
        return cls(
            ids, tuple(special_strings), byte_ids, pairs, ranks, merged_ids, whole
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if it has no merge rule."""
        return self.pair_ranks[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_rank_file(path: str | Path) -> Vocabulary:
    """Read a ``.tiktoken`` file. Two tokens merge if their concatenation is a token, whose id is the merge rank."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    splits = (
        ((token[:i], token[i:]), rank)
        for token, rank in ids.items()
        for i in range(1, len(token))
    )
    return Vocabulary.of(
        ids,
        {pair: rank for pair, rank in splits if pair[0] in ids and pair[1] in ids},
        whole=True,
    )


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a plain byte-level BPE ``tokenizers`` file. Raise ``ValueError`` for settings that alter tokenization."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *[
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ],
        *[
            token.get(key)
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable_bytes, 0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    special_tokens = [token["content"] for token in added_tokens]
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary.of(
        ids,
        {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)},
        special_tokens,
    )
