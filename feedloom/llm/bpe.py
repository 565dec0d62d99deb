"""Divide-and-conquer byte-level BPE: encode each half of a text, then join the token lists associatively.

Joining re-encodes a window around the split boundary, widening it until its outermost tokens are unchanged. Tokens
outside the window are then guaranteed to be final, because the correctness of an encoding is a local property:

* Under the split pattern, whether a pre-token starts at a position depends only on the four preceding and two following
  characters. Pre-tokenization is thus correct in the window except near its edges, and in each half except near the
  boundary.
* A token sequence is the encoding of a pre-token if and only if every adjacent pair is the encoding of its own bytes.
  See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).

If the old and new encodings share a token at least four characters from both the window edge and the boundary, every
adjacent pair on either side of that token is validated by one of the two encodings.
"""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from feedloom.llm.frames import (
    select_id_and_text,
    to_list_array,
    slice_text_batches,
    to_utf8_bytes,
)

# The GPT-2 pre-tokenization pattern. The 256-character group does not affect matches: it only lets the regex engine
# consume millions of whitespace characters without a stack entry for each.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Four characters span at most 16 tokens; one more is needed as the token that both encodings share.
_MARGIN = 17


class Tokenizer:
    """BPE tokenizer built from rank file contents. Texts and token lists over ``leaf_size`` are split recursively."""

    def __init__(self, ranks: bytes, leaf_size: int = 2048):
        vocab = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=vocab, special_tokens={}
        )
        self._starts_inside_character = {
            rank for token, rank in vocab.items() if b"\x80" <= token < b"\xc0"
        }
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_size:
            return self._leaves.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two texts into the encoding of their concatenation. The empty list is the identity."""
        left_width = right_width = 2 * _MARGIN
        while True:
            start = max(len(left) - left_width, 0)
            end = min(right_width, len(right))
            while start > 0 and left[start] in self._starts_inside_character:
                start -= 1
            while end < len(right) and right[end] in self._starts_inside_character:
                end += 1
            window = self._leaves.encode_ordinary(
                self.decode(left[start:] + right[:end]).decode()
            )
            left_is_stable = (
                start == 0 or window[:_MARGIN] == left[start : start + _MARGIN]
            )
            right_is_stable = (
                end == len(right) or window[-_MARGIN:] == right[end - _MARGIN : end]
            )
            if left_is_stable and right_is_stable:
                return left[:start] + window + right[end:]
            left_width *= 1 if left_is_stable else 4
            right_width *= 1 if right_is_stable else 4

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``rank_file`` is read on the driver and defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``. There are no
    special tokens. Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so null or duplicate ids have no effect. Other columns are ignored, and empty input
    produces empty output.
    """

    def encode(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for rows in slice_text_batches(batches):
            encoded = [
                np.array(ids, np.int32) for ids in _encode_batch(tokenizer, rows)
            ]
            lengths = [len(ids) for ids in encoded]
            yield [
                rows["doc_id"],
                lengths,
                to_list_array(np.concatenate(encoded), np.cumsum([0, *lengths])),
            ]

    return _map_with_tokenizer(
        select_id_and_text(documents),
        rank_file,
        encode,
        n_tokens="BIGINT",
        token_ids="ARRAY<INT>",
    )


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes.

    A null array decodes to empty bytes and null token ids are skipped. An out-of-vocabulary id raises an error.
    """

    def decode(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for rows in batches:
            decoded = [
                tokenizer.decode(ids.values.to_numpy().tolist())
                for ids in rows["token_ids"]
            ]
            yield [rows["doc_id"], pa.array(decoded, pa.binary())]

    token_ids = (
        "array_compact(coalesce(CAST(token_ids AS ARRAY<INT>), array())) AS token_ids"
    )
    normalized = encoded.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", token_ids)
    return _map_with_tokenizer(normalized, rank_file, decode, decoded="BINARY")


def round_trip_documents(
    documents: DataFrame, rank_file: str | None = None
) -> DataFrame:
    """Encode documents as in :func:`encode_documents` and decode them in the same pass.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian uint32, the format used by training shards)
    and the ``decoded`` bytes.
    """

    def round_trip(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for rows in slice_text_batches(batches):
            encoded = list(_encode_batch(tokenizer, rows))
            packed = [np.array(ids, "<u4").tobytes() for ids in encoded]
            yield [
                rows["doc_id"],
                list(map(len, encoded)),
                packed,
                list(map(tokenizer.decode, encoded)),
            ]

    output_types = {"n_tokens": "BIGINT", "packed_ids": "BINARY", "decoded": "BINARY"}
    return _map_with_tokenizer(
        select_id_and_text(documents), rank_file, round_trip, **output_types
    )


def _encode_batch(tokenizer: Tokenizer, rows: pa.RecordBatch) -> Iterator[list[int]]:
    return (
        tokenizer.encode(text.decode(errors="replace"))
        for text in to_utf8_bytes(rows["text"])
    )


def _map_with_tokenizer(
    rows: DataFrame, rank_file: str | None, func: Callable, **output_types: str
) -> DataFrame:
    """Apply ``func`` to each partition with a tokenizer. It yields column lists: ``doc_id``, then ``output_types``."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    ranks = rows.sparkSession.sparkContext.broadcast(path.read_bytes())
    schema = {"doc_id": "BIGINT", **output_types}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(Tokenizer(ranks.value), batches):
            yield pa.record_batch(columns, names=list(schema))

    return rows.mapInArrow(
        process_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in schema.items()),
    )
