"""Compute exact phrase counts per language. Phrases are ASCII-lowercased word n-grams that do not cross punctuation.

Phrases are grouped by their text. Hashes are only used to prefilter candidates, and since every occurrence has the
same hash, a phrase is either counted in full or skipped entirely.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.llm.frames import map_text_batches, slice_text_batches, to_utf8_bytes
from feedloom.llm.words import GOLDEN_GAMMA, mix64, split_words

# Characters that end a text segment. They are mapped to line feeds in the same pass that lowercases the text.
_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + _SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(_SEGMENT_DELIMITERS)).encode(),
)
_BYTES_PER_COUNT_BATCH = 4 << 20
_PHRASES_PER_FILTER_WORD = 2
# 16 MB, enough for about ten million phrases. Beyond that, the false positive rate increases.
MAX_FILTER_WORDS = 1 << 21


class _TokenizedSegments:
    """A tokenized batch of rows (``lang``, ``text``). Phrases are identified by the position of their first word."""

    def __init__(self, rows: pa.RecordBatch):
        self._langs = rows["lang"].cast(pa.large_binary())
        self._words = words = split_words(
            [
                text.translate(_NORMALIZATION_TABLE)
                for text in to_utf8_bytes(rows["text"])
            ]
        )
        self._row_of_word = np.repeat(np.arange(len(rows)), np.diff(words.bounds))
        is_segment_start = np.zeros(len(words.starts) + 1, bool)
        is_segment_start[words.bounds] = True
        is_segment_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        self._piece_of_word = np.cumsum(is_segment_start[:-1])

    def places(self, length: int) -> np.ndarray:
        """Return the start positions of all phrases of ``length`` words that lie within one segment."""
        end_segments = self._piece_of_word[length - 1 :]
        return np.flatnonzero(self._piece_of_word[: len(end_segments)] == end_segments)

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        hashes = self._word_hashes[positions]
        for offset in range(1, length):
            hashes = hashes * GOLDEN_GAMMA + self._word_hashes[positions + offset]
        return mix64(hashes)

    def spellings(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return each phrase's key: its space-separated words, a line feed (never part of a word) and its language."""
        space, line_feed = (
            pa.scalar(text, pa.large_binary()) for text in (b" ", b"\n")
        )
        offsets = np.append(
            np.column_stack([self._words.starts, self._words.ends]),
            len(self._words.data),
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._words.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        phrases = pc.binary_join_element_wise(
            *(words_and_gaps.take(2 * (positions + n)) for n in range(length)), space
        )
        return pc.binary_join_element_wise(
            phrases, self._langs.take(self._row_of_word[positions]), line_feed
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        lang_hashes = np.array(
            [zlib.crc32(lang) for lang in self._langs.to_pylist()], np.uint64
        )
        return self._words.hashes() + lang_hashes[self._row_of_word]


@dataclass(frozen=True)
class PhraseFilter:
    """A size-bounded Bloom filter of phrases, with no false negatives and few false positives."""

    bits: Broadcast

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_filter_bits(hashes, len(self.bits.value))
        return self.bits.value[word_indices] & masks == masks


def build_phrase_filter(
    phrases: DataFrame, length: int, max_words: int = MAX_FILTER_WORDS
) -> PhraseFilter:
    """Build a Bloom filter on the cluster from rows (``lang``, ``phrase``) whose phrases have ``length`` words."""
    word_count = min(phrases.count() // _PHRASES_PER_FILTER_WORD + 1, max_words)

    def compute_bit_masks(rows: pa.RecordBatch) -> dict:
        segments = _TokenizedSegments(rows)
        word_indices, masks = _bloom_filter_bits(
            segments.hashes(segments.places(length), length), word_count
        )
        return {"word": word_indices, "mask": masks}

    masks = map_text_batches(
        phrases.selectExpr("lang", "phrase AS text"),
        compute_bit_masks,
        "word BIGINT, mask BIGINT",
    )
    merged_masks = masks.groupBy("word").agg(*exprs("bit_or(mask) AS mask")).toArrow()
    bits = np.zeros(word_count, np.int64)
    bits[merged_masks["word"].to_numpy()] = merged_masks["mask"].to_numpy()
    return PhraseFilter(phrases.sparkSession.sparkContext.broadcast(bits))


def count_phrases(
    texts: DataFrame,
    length: int,
    *,
    both_parts: PhraseFilter | None = None,
    either_part: PhraseFilter | None = None
) -> DataFrame:
    """Return the ``count`` of each ``phrase`` of ``length`` words per ``lang``, including overlapping occurrences.

    The optional filters apply to a phrase's prefix and suffix of ``length - 1`` words. A phrase is counted only if
    both pass ``both_parts`` and at least one passes ``either_part``.
    """

    def extract_phrase_keys(rows: pa.RecordBatch) -> pa.Array:
        segments = _TokenizedSegments(rows)
        positions = segments.places(length)
        for phrase_filter, combine in (
            (either_part, np.logical_or),
            (both_parts, np.logical_and),
        ):
            if phrase_filter:
                positions = positions[
                    combine(
                        *(
                            phrase_filter.passes(
                                segments.hashes(positions + n, length - 1)
                            )
                            for n in (0, 1)
                        )
                    )
                ]
        return segments.spellings(positions, length)

    def count_keys(phrase_keys: list[pa.Array]) -> pa.RecordBatch:
        distinct_keys, key_counts = pc.value_counts(
            pa.chunked_array(phrase_keys)
        ).flatten()
        return pa.record_batch(
            {"spelling": distinct_keys.cast(pa.binary()), "count": key_counts}
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for phrase_keys in map(extract_phrase_keys, slice_text_batches(batches)):
            pending.append(phrase_keys)
            pending_bytes += phrase_keys.nbytes
            if pending_bytes >= _BYTES_PER_COUNT_BATCH:
                yield count_keys(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield count_keys(pending)

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "spelling BINARY, count BIGINT"
    )
    counts = partial_counts.groupBy(*exprs("string(spelling) AS spelling")).agg(
        *exprs("sum(count) AS count")
    )
    return counts.selectExpr(
        r"substring(spelling, instr(spelling, '\n') + 1) AS lang",
        r"substring_index(spelling, '\n', 1) AS phrase",
        "count",
    )


def _bloom_filter_bits(
    hashes: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to the index of a 64-bit filter word and a mask with up to three bits set."""
    one = np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * np.uint64(word_count) >> 32).view(np.int64), masks.view(
        np.int64
    )
