import base64
import os
import struct
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.bpe import (
    DEFAULT_RANK_FILE,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from feedloom.llm.jobs import token_digests
from tests.llm.support import documents, prose
from tests.support import collect_multiset

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    "a",
    "the",
    "ing",
    *" \n\t\xa0\u3000",
    "'",
    "'ll",
    "'s",
    "re",
    "0",
    "19",
    "-",
    "=",
    "é",
    "語",
    "😀",
]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 41, 257, 515])
)
TEXTS = st.lists(FRAGMENT_RUNS, max_size=60).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


def read_bpe_ranks(name: str = DEFAULT_RANK_FILE) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def in_one_piece(name: str = DEFAULT_RANK_FILE):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_bpe_ranks(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def with_tiny_leaves(name: str = DEFAULT_RANK_FILE) -> Tokenizer:
    return Tokenizer(read_bpe_ranks(name), leaf_size=7)


@pytest.mark.parametrize("name", [DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(database=None, deadline=None, max_examples=150)
@given(TEXTS)
def test_chunked_encoding_matches_whole_text_encoding(name, text):
    ids = with_tiny_leaves(name).encode(text)
    assert ids == in_one_piece(name)(text)
    assert with_tiny_leaves(name).decode(ids) == text.encode()


@settings(database=None, deadline=None)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_with_empty_identity(first, second, third):
    join, (a, b, c) = with_tiny_leaves().join, map(
        in_one_piece(), (first, second, third)
    )
    assert (
        join(join(a, b), c)
        == join(a, join(b, c))
        == in_one_piece()(first + second + third)
    )
    assert join([], a) == a == join(a, [])


def test_join_handles_millions_of_blank_lines():
    (pair,), (single,) = in_one_piece()("\n\n"), in_one_piece()("\n")
    assert with_tiny_leaves().join([single], [pair] * 1_100_000) == [
        pair
    ] * 1_100_000 + [single]


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "\x00\ufeff\r\n",
        "x" + "a" * 50_001,
        prose(1, 150_000),
        "twice",
        "twice",
    ]
    encoded_df = encode_documents(documents(spark, [(None, text) for text in texts]))
    expected = [tuple(in_one_piece()(text or "")) for text in texts]
    assert collect_multiset(encoded_df) == Counter(
        (None, len(ids), ids) for ids in expected
    )
    assert collect_multiset(decode_documents(encoded_df)) == Counter(
        (None, (text or "").encode()) for text in texts
    )
    null_tokens_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL)) AS encoded(doc_id, token_ids)"
    )
    assert collect_multiset(decode_documents(null_tokens_df)) == Counter(
        [(1, b""), (2, b"a")]
    )


def test_empty_input(spark):
    assert decode_documents(encode_documents(documents(spark, []))).collect() == []


def test_job_hashes_token_ids_and_decoded_bytes(spark, samples):
    expected = Counter()
    for row in pd.read_parquet(samples / "sf0.01" / "documents.parquet").itertuples():
        ids = in_one_piece()(row.text)
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert collect_multiset(token_digests(spark, str(samples / "sf0.01"))) == expected
