"""Compare pre-tokens, token counts and token IDs with the reference tokenizer libraries."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketrec.llm import queries
from basketrec.llm.bpe import Codec, decode_documents, encode_documents
from basketrec.llm.pretokens import PreTokenizer
from basketrec.llm.token_counts import count_tokens
from basketrec.llm.vocabulary import read_rank_file, read_tokenizer_json, tokenizer_file
from tests.llm.support import (
    TEXT_SCHEMA,
    make_edge_case_rows,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan

# The split pattern of byte-level BPE tokenizers.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

FRAGMENTS = [*"''''  \n\t\xa0\x1cstmdlrevS1²é中!́😀", "re", "ll", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=30,
)


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file(tokenizer_file(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def merges():
    return read_tokenizer_json(tokenizer_file(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks, cached_pieces=50)


@pytest.fixture(scope="module")
def true_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks.ids, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)]


@settings(deadline=None, max_examples=300)
@given(TRICKY_TEXTS)
def test_pretokens_match_split_pattern(splitter, texts):
    distinct, indices, bounds = splitter.split(pa.array(texts))
    pieces = [piece.decode() for piece in distinct.take(indices).to_pylist()]
    assert [pieces[start:end] for start, end in zip(bounds, bounds[1:])] == [
        regex.findall(PATTERN, t) for t in texts
    ]


@settings(deadline=None)
@given(TRICKY_TEXTS | st.lists(st.text(), min_size=1))
def test_token_ids_match_reference_regardless_of_cache_state(codec, true_ids, texts):
    ids, bounds = codec.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])] == list(
        map(true_ids, texts)
    )


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinsh", " ", "中文的"])
@pytest.mark.parametrize("length", [511, 512, 513, 20_000])
def test_long_pretoken_encoding_matches_reference(codec, true_ids, letters, length):
    text = "".join(random.Random(length).choices(letters, k=length))
    assert codec.encode(pa.array([text]))[0].tolist() == true_ids(text)


def test_edge_case_token_counts_match_reference(spark, merges, true_count):
    rows = [*make_edge_case_rows(), (None, "no id"), *enumerate(random_texts(500), 100)]
    result = count_tokens(
        with_conflicting_columns(
            frame(spark, rows, TEXT_SCHEMA), "N_TOKENS", "_fields"
        ),
        merges,
    ).collect()
    assert len(result) == len(rows) and {
        (row["_fields"], row["meta.origin"]) for row in result
    } == {("mine", "kept")}
    assert all(
        (row.n_bytes, row.n_tokens)
        == (len((row.text or "").encode()), true_count(row.text))
        for row in result
    )


def test_count_tokens_accepts_rank_file_vocabulary(spark, ranks, true_ids):
    result = count_tokens(make_texts_df(spark, random_texts(200)), ranks).collect()
    assert all(row.n_tokens == len(true_ids(row.text)) for row in result)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_edge_case_rows(spark, ranks, true_ids, packed):
    encoded = encode_documents(
        with_conflicting_columns(
            frame(spark, make_edge_case_rows(), TEXT_SCHEMA), "token_ids"
        ),
        ranks,
        packed=packed,
    )
    rows = decode_documents(encoded, ranks).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        text = (row.text or "").encode()
        ids, offsets = [
            np.frombuffer(v, "<u4").tolist() if packed else v
            for v in (row.token_ids, row.token_offsets)
        ]
        assert (ids, row.n_tokens, row.decoded) == (true_ids(row.text), len(ids), text)
        assert [
            ranks.ids[text[start:end]]
            for start, end in zip(offsets, [*offsets[1:], None])
        ] == ids


def test_null_or_empty_arrays_decode_to_empty_bytes_and_invalid_ids_raise(
    spark, ranks, codec
):
    df = frame(spark, [(None,), ([],)], "token_ids array<int>")
    assert [row.decoded for row in decode_documents(df, ranks).collect()] == [b"", b""]
    for invalid_ids in ([-1], [len(ranks.ids)], [1, None]):
        with pytest.raises((IndexError, ValueError)):
            codec.decode(pa.array([invalid_ids]))


def test_operators_handle_empty_input_and_do_not_shuffle(spark, ranks, merges):
    for operator, vocabulary in ((count_tokens, merges), (encode_documents, ranks)):
        assert operator(frame(spark, [], TEXT_SCHEMA), vocabulary).collect() == []
        plan = physical_plan(
            operator(make_texts_df(spark, ["a"]), vocabulary).filter(
                F.col("n_tokens") > 0
            )
        )
        assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(tokenizer_file(queries.COUNTING_TOKENIZER).read_bytes())
    (tmp_path / "lower.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer_json(tmp_path / "lower.json")


def test_tokenization_queries_match_reference(spark, sample_dir, true_ids, true_count):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    counts = {doc_id: true_count(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)

    expected = []
    for doc_id, text in texts.items():
        ids = np.array(true_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
