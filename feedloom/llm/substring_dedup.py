"""Remove long passages that already appear in an earlier document, using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed before every word where the hash is the
minimum of some sliding window. Boundaries depend only on nearby words, so an insertion does not move distant ones, and
every long passage contains whole chunks regardless of its offset. Chunks are deduplicated by digest.

Duplicate chunks that are contiguous both in a document and in their source (the first document to contain them) are
merged into a span, and a long enough span is a duplicate passage with no further checks. This resolves nearly all
duplicate text. However, passages rarely align with chunk boundaries, and their chunks may have different sources, so
word windows that surround shared chunks and are not contained in a long span are also deduplicated by digest. The
result is equivalent to comparing all windows of all texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs
from feedloom.llm.frames import (
    map_text_batches,
    unwrap_struct,
    to_utf8_bytes,
    wrap_in_struct,
)
from feedloom.llm.words import (
    TokenizedTexts,
    segmented_arange,
    is_space,
    mix64,
    random_numbers,
    split_words,
)
from feedloom.operators.joins import join_lookup
from feedloom.workspace import eager_shuffle_cleanup, stage, unstage

# A 16-bit gear hash depends only on the last 16 bytes, which cover at most eight words.
_GEAR_BITS = 16
_GEAR_WORDS = _GEAR_BITS // 2
_ALL_BYTES = np.arange(256)
_GEAR_TABLE = random_numbers(256).astype(np.uint16)[
    np.where(is_space(_ALL_BYTES), ord(" "), _ALL_BYTES)
]
# Shorter chunks would match by chance, so they are extended to overlap the next chunk.
_MIN_CHUNK_WORDS = 6

_ROW_KEY = ("doc_id", "version")
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class Chunker:
    """Splits texts so that shared chunks fully cover the ``core`` of any shared passage of ``min_words`` words."""

    min_words: int

    def __post_init__(self) -> None:
        if self.min_words < 3 * _GEAR_WORDS:
            raise ValueError(
                f"Passages of fewer than {3 * _GEAR_WORDS} words are too short to be found by chunks."
            )

    @property
    def window(self) -> int:
        """Maximum chunk length in words; the average chunk is half as long."""
        return self.min_words // 3

    @property
    def core(self) -> range:
        """Word offsets far enough from a passage's ends that surrounding text cannot move their chunk boundaries."""
        return range(_GEAR_WORDS + self.window - 1, self.min_words - self.window)

    def chunks(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's text index, start word, end word and digest. Word indices run across the whole batch."""
        boundaries = self._cuts(words)
        text_indices = np.searchsorted(words.bounds, boundaries[:-1], side="right") - 1
        starts = boundaries[:-1]
        ends = np.maximum(boundaries[1:], boundaries[:-1] + _MIN_CHUNK_WORDS)
        in_bounds = ends <= words.bounds[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]

        lengths = ends - starts
        offsets = segmented_arange(lengths)
        terms = (
            words.hashes()[np.repeat(starts, lengths) + offsets]
            * (random_numbers(self.window) | 1)[offsets]
        )
        return (
            text_indices,
            starts,
            ends,
            mix64(np.add.reduceat(terms, np.cumsum(lengths) - lengths)).view(np.int64),
        )

    def _cuts(self, words: TokenizedTexts) -> np.ndarray:
        """Return each chunk's start word and the last chunk's end. A text's start takes priority over any hash."""
        positions = segmented_arange(np.diff(words.bounds))
        ranks = np.roll(gear_hashes(words), 1).astype(np.int64) + 1
        ranks[positions < _GEAR_WORDS] = 2 << _GEAR_BITS
        ranks[positions == 0] = 0
        minima = np.append(
            ranks << 32 | np.arange(len(ranks)), [len(ranks)] * self.window
        )
        covered = 1
        while covered < self.window:
            step = min(covered, self.window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima[np.diff(minima, prepend=-1) != 0] & 0xFFFFFFFF


def gear_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return ``hash = (hash << 1) + GEAR[byte]`` after each word, with its trailing whitespace read as one space."""
    spaces = is_space(words.data)
    hashes = _GEAR_TABLE.take(words.data[~(spaces & np.roll(spaces, 1))])
    for level in range(_GEAR_BITS.bit_length() - 1):
        step = 1 << level
        hashes[step:] += hashes[:-step] << step
    return hashes[np.cumsum(words.ends - words.starts + 1) - 1]


def remove_repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Words must match exactly, but the whitespace between them may differ. The first document to contain a passage
    keeps it, and repeats within a document are not removed. Returns all rows and columns with the remaining ``text``,
    which may be empty. Adds or overwrites ``removed_words`` and ``removed_spans`` (zero-based ``start`` and
    ``length``, in code points of the original text).

    Null or empty texts and rows with a null id pass through unchanged. Rows that share an id are never deduplicated
    against each other. Text is never truncated, and empty input gives empty output.
    """
    chunker = Chunker(min_words)
    row_key = "CAST(doc_id AS BIGINT) AS doc_id", "hash(text) AS version"
    texts = documents.selectExpr(*row_key, "CAST(text AS STRING) AS text").where(
        "doc_id IS NOT NULL"
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        chunks = stage(_chunk_texts(texts, chunker), "chunks")
        sources = stage(
            _find_digest_sources(chunks, "min_by(first_seen, doc_id) AS source_word"),
            "chunk_sources",
        )
        shared_spans = stage(
            _find_shared_spans(chunks.join(sources, "digest"), chunker), "stretches"
        )
        unstage(chunks, sources)
        windows = stage(
            _find_unresolved_windows(texts.join(shared_spans, list(_ROW_KEY)), chunker),
            "windows",
        )
        sources = stage(_find_digest_sources(windows), "window_sources")
        duplicate_windows = windows.join(sources, "digest").where("doc_id > source_id")
        duplicates = stage(
            _collect_repeated_passages(shared_spans, duplicate_windows, min_words),
            "repeated_passages",
        )
        unstage(shared_spans, windows, sources)

    @F.arrow_udf(
        "text BINARY, n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
    )
    def remove_passages_udf(affected_texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(affected_texts.cast(pa.large_binary()), passages, strict=True)
        return pa.array(
            [_remove_passages(text.as_py(), spans.values) for text, spans in rows],
            _REMOVAL_RESULT_TYPE,
        )

    joined = wrap_in_struct(documents, *row_key).join(
        duplicates, list(_ROW_KEY), "left"
    )
    affected_text = F.expr("IF(passages IS NULL, NULL, CAST(row.text AS STRING))")
    return unwrap_struct(
        joined.select(
            "row", remove_passages_udf(affected_text, "passages").alias("cut")
        ),
        text="coalesce(CAST(cut.text AS STRING), row.text)",
        removed_words="cut.n_words",
        removed_spans="cut.spans",
    )


def _chunk_texts(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Split texts into chunks, with ``first_seen`` as the word offset of the digest's first occurrence in the text.

    A chunk that repeats within its text is emitted a second time, with its occurrence number added to the digest.
    This lets a copy of a repetitive text align with its source throughout, not just at the first occurrences.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(to_utf8_bytes(batch["text"]))
        text_indices, starts, ends, digests = chunker.chunks(words)
        first_indices, ranks = _rank_occurrences(digests + text_indices)
        repeat_indices = np.flatnonzero(ranks)
        output_indices = np.append(np.arange(len(digests)), repeat_indices)
        offsets = (starts - words.bounds[text_indices]).astype(np.int32)
        return {
            **{
                name: batch[name].take(text_indices[output_indices])
                for name in _ROW_KEY
            },
            "first_word": offsets[output_indices],
            "n_words": (ends - starts).astype(np.int32)[output_indices],
            "first_seen": offsets[np.append(first_indices, repeat_indices)],
            "digest": np.append(digests, (digests + ranks)[repeat_indices]),
        }

    schema = "doc_id BIGINT, version INT, first_word INT, n_words INT, first_seen INT, digest BIGINT"
    return map_text_batches(texts, chunk_batch, schema)


def _rank_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each value, the index of its first occurrence and its zero-based occurrence number."""
    _, first_indices, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    ranks = np.empty_like(inverse)
    ranks[np.argsort(inverse, kind="stable")] = segmented_arange(counts)
    return first_indices[inverse], ranks


def _find_digest_sources(df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return each ``digest`` found in multiple documents, with the lowest ``doc_id`` as ``source_id``."""
    sources = df.groupBy("digest").agg(
        *exprs("min(doc_id) AS source_id", "max(doc_id) AS last_id", *extra_aggs)
    )
    return sources.where("source_id < last_id").drop("last_id")


def _find_shared_spans(shared_chunks: DataFrame, chunker: Chunker) -> DataFrame:
    """Collect each text's shared spans into ``stretches``, including those for which it is the source.

    ``is_passage`` flags spans of at least ``min_words`` from an earlier document. Contiguous chunks form a run
    regardless of source; runs shorter than the chunker's core cannot indicate a duplicate passage and are dropped.
    """

    def assign_run_ids(df: DataFrame, key: tuple[str, ...], id_col: str) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY first_word)"
        flagged = df.selectExpr(
            "*", f"first_word > lag(end_word) {window} AS after_gap"
        )
        return flagged.selectExpr(
            *df.columns, f"count_if(after_gap) {window} AS {id_col}"
        )

    alignment_key = (*_ROW_KEY, "source_id", "shift")
    chunk_spans = shared_chunks.selectExpr(
        *_ROW_KEY,
        "source_id",
        "source_word - first_word AS shift",
        "first_word",
        "first_word + n_words AS end_word",
    )
    run_window = "OVER (PARTITION BY doc_id, version, run)"
    run_words = (
        f"max(end_word) {run_window} - min(first_word) {run_window} AS run_words"
    )
    runs = (
        assign_run_ids(chunk_spans, _ROW_KEY, "run")
        .selectExpr("*", run_words)
        .where(f"run_words >= {len(chunker.core)}")
    )
    bounds = exprs("min(first_word) AS first_word", "max(end_word) AS end_word")
    spans = (
        assign_run_ids(runs, alignment_key, "stretch")
        .groupBy(*alignment_key, "stretch")
        .agg(*bounds)
    )
    is_passage = f"source_id < doc_id AND end_word - first_word >= {chunker.min_words} AS is_passage"
    agg_exprs = exprs(
        f"collect_list(struct(first_word, end_word, {is_passage})) AS stretches"
    )
    return spans.groupBy(*_ROW_KEY).agg(*agg_exprs)


def _find_unresolved_windows(
    texts_with_spans: DataFrame, chunker: Chunker
) -> DataFrame:
    """Return the windows that have a shared core but are not fully contained in a known duplicate passage.

    These include the first occurrence of every duplicate window, because a passage always has an earlier source.
    """
    width, core = chunker.min_words, chunker.core

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = split_words(to_utf8_bytes(batch["text"]))
        spans = batch["stretches"].flatten()
        span_starts, span_ends = _span_bounds(spans) + np.repeat(
            words.bounds[:-1], batch["stretches"].value_lengths().to_numpy()
        )
        is_passage = spans.field("is_passage").to_numpy(zero_copy_only=False)
        positions = np.arange(len(words.starts))
        text_indices = np.repeat(np.arange(len(batch)), np.diff(words.bounds))

        resolved_until = _max_span_ends(
            span_starts[is_passage], span_ends[is_passage], len(positions)
        )
        starts = positions[
            (resolved_until < positions + width)
            & (positions + width <= words.bounds[text_indices + 1])
        ]
        unshared_before = np.append(
            0,
            np.cumsum(
                _max_span_ends(span_starts, span_ends, len(positions)) <= positions
            ),
        )
        starts = starts[
            unshared_before[starts + core.start] == unshared_before[starts + core.stop]
        ]
        return {
            **{name: batch[name].take(text_indices[starts]) for name in _ROW_KEY},
            "first_word": (starts - words.bounds[text_indices[starts]]).astype(
                np.int32
            ),
            "digest": _window_hashes(words, width)[starts].view(np.int64),
        }

    return map_text_batches(
        texts_with_spans,
        extract_windows,
        "doc_id BIGINT, version INT, first_word INT, digest BIGINT",
    )


def _collect_repeated_passages(
    shared_spans: DataFrame, duplicate_windows: DataFrame, min_words: int
) -> DataFrame:
    """Collect each text's ``passages`` that also occur in an earlier document. Passages may overlap."""
    from_chunks = (
        shared_spans.selectExpr(*_ROW_KEY, "inline(stretches)")
        .where("is_passage")
        .drop("is_passage")
    )
    from_windows = duplicate_windows.selectExpr(
        *_ROW_KEY, "first_word", f"first_word + {min_words} AS end_word"
    )
    agg_exprs = exprs("collect_set(struct(first_word, end_word)) AS passages")
    return from_chunks.unionByName(from_windows).groupBy(*_ROW_KEY).agg(*agg_exprs)


def _remove_passages(text: bytes | None, passages: pa.StructArray | None) -> dict:
    """Return the remaining ``text`` (None if unchanged), the number of words removed and the removed spans."""
    if passages is None:
        return {"text": None, "n_words": 0, "spans": []}
    words = split_words([text])
    starts = np.append(words.starts - words.offsets[0], len(text))
    covered = _max_span_ends(*_span_bounds(passages), len(words.starts)) > np.arange(
        len(words.starts)
    )
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in (
        starts[np.diff(covered, prepend=False, append=False)].reshape(-1, 2).tolist()
    ):
        kept_parts.append(text[byte_offset:start])
        char_offset += _count_code_points(kept_parts[-1])
        spans.append(
            {"start": char_offset, "length": _count_code_points(text[start:end])}
        )
        byte_offset = end
        char_offset = char_offset + spans[-1]["length"]
    return {
        "text": b"".join([*kept_parts, text[byte_offset:]]),
        "n_words": int(covered.sum()),
        "spans": spans,
    }


def _span_bounds(spans: pa.StructArray) -> np.ndarray:
    """Return a 2 x N array of the spans' start and end word indices."""
    return np.array(
        [spans.field(name).to_numpy() for name in ("first_word", "end_word")], np.int64
    )


def _max_span_ends(starts: np.ndarray, ends: np.ndarray, word_count: int) -> np.ndarray:
    """Return, for each word, the maximum end of the spans that start at or before it."""
    max_ends = np.zeros(word_count, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends)


def _window_hashes(words: TokenizedTexts, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words by repeatedly doubling the window size."""
    hashes, covered = words.hashes(), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _count_code_points(text: bytes) -> int:
    return len(text.decode(errors="replace"))
