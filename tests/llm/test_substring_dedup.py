import random

import numpy as np
import pandas as pd
import pytest

from feedloom.llm.jobs import deduplicated_passages
from feedloom.llm.substring_dedup import Chunker, gear_hashes, remove_repeated_passages
from feedloom.llm.words import random_numbers, split_words
from tests.llm.support import documents, prose, words_in


def brute_force_dedup(
    texts: list[str | None], window_size: int = 50
) -> list[list[str]]:
    """Return each text's words, excluding those in a sliding window that also occurs in an earlier text."""
    seen, remaining = set(), []
    for words in map(words_in, texts):
        windows = [
            hash(tuple(words[n : n + window_size]))
            for n in range(len(words) - window_size + 1)
        ]
        covered = {
            n + offset
            for n, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        remaining.append([word for n, word in enumerate(words) if n not in covered])
        seen.update(windows)
    return remaining


def test_gear_hashes_match_reference_rolling_hash():
    text = prose(1, 300).encode()
    gear_table = random_numbers(256).tolist()
    rolling_hash = 0
    expected = []
    for byte in text + b" ":
        rolling_hash = ((rolling_hash << 1) + gear_table[byte]) % 2**16
        expected += [rolling_hash] * (byte == ord(" "))
    assert gear_hashes(split_words([text.replace(b" ", b"\r\n ")])).tolist() == expected


@pytest.mark.parametrize("min_words", [24, 50, 100])
def test_shared_chunks_cover_passage_core_at_any_offset(min_words):
    chunker = Chunker(min_words)
    rng = random.Random(2)
    for seed in range(1000):
        passage = (
            prose(seed, min_words)
            if seed % 2
            else " ".join(rng.choices("abcdefgh", k=min_words))
        )
        offsets = {n: rng.randrange(30) for n in (5000, 9000)}
        texts = [
            f"{prose(seed + n, offset)} {passage} {prose(n, seed % 20)}"
            for n, offset in offsets.items()
        ]
        words = split_words([text.encode() for text in texts])
        doc_indices, starts, ends, digests = chunker.chunks(words)
        is_shared = (doc_indices == 1) & np.isin(digests, digests[doc_indices == 0])
        covered = set().union(*map(range, starts[is_shared], ends[is_shared]))
        assert covered >= {
            words.bounds[1] + offsets[9000] + position for position in chunker.core
        }


def test_removes_entire_duplicate_passages_and_preserves_other_text(spark):
    passages = [prose(n, length) for n, length in enumerate((20, 49, 50, 51, 60, 400))]
    long_text = prose(10, 150_000)
    texts = [
        *(
            f"{prose(100 + n, n % 40)} <{n} {passages[n % 6]}\n>{n} {prose(300 + n, n % 23)}"
            for n in range(150)
        ),
        *(
            passages[2],
            passages[4].replace(" ", "\t\n"),
            f"{passages[3]} é😀 {passages[5]} x {passages[3]}",
        ),
        *(
            f"{prose(11, 80)} {prose(11, 80)}",
            f"{long_text} {passages[4]}",
            f"before {long_text[-5000:]}",
        ),
        *(None, "", " ", "same " * 300, "same " * 300),
    ]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    assert [words_in(row.text) for row in rows] == brute_force_dedup(texts)
    for row, text in zip(rows, texts, strict=True):
        assert (row.removed_words, row.version) == (
            len(words_in(text)) - len(words_in(row.text)),
            "untouched",
        )
        for start, length in reversed(row.removed_spans):
            text = text[:start] + text[start + length :]
        assert row.text == text


def get_remaining_words(spark, texts: list[str]) -> list[list[str]]:
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    return [words_in(row.text) for row in rows]


def test_repeated_or_reordered_chunks_are_not_false_positives(spark):
    line, words = prose(1, 20), words_in(prose(2, 70))
    texts = [
        *(f"{prose(3, 30)} {line} {line} {prose(4, 30)}", " ".join([line] * 8)),
        *(" ".join([*words[22:], prose(5, 30), *words[:48]]), " ".join(words)),
    ]
    assert (
        get_remaining_words(spark, texts)
        == brute_force_dedup(texts)
        == list(map(words_in, texts))
    )


def test_removes_duplicates_of_repetitive_text_and_multiple_copies_per_document(spark):
    shuffled = "\n".join(
        random.Random(1).choices([prose(n, 7) for n in range(3)], k=400)
    )
    passage = prose(4, 400)
    texts = [
        shuffled,
        shuffled,
        passage,
        f"{passage} between {passage}",
        "same " * 60,
        "same " * 50_000,
    ]
    assert get_remaining_words(spark, texts) == brute_force_dedup(texts)


def test_removes_duplicate_passage_whose_chunks_first_appear_in_shorter_excerpts(spark):
    words = words_in(prose(1, 60))
    texts = [
        " ".join(words[:48]),
        " ".join(words[12:]),
        *(f"{prose(n, 15)} {' '.join(words)}" for n in (2, 3)),
    ]
    assert get_remaining_words(spark, texts) == [
        *map(words_in, texts[:3]),
        words_in(prose(3, 15)),
    ]


def test_dedup_of_overlapping_excerpts_matches_brute_force(spark):
    rng = random.Random(5)
    sources = [
        words_in(prose(1, 1500)),
        rng.choices("ab", k=1500),
        words_in(prose(2, 9)) * 170,
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(1400)
        return " ".join(rng.choice(sources)[start : start + rng.randint(5, 80)])

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(600)
    ]
    assert get_remaining_words(spark, texts) == brute_force_dedup(texts)


def test_handles_null_and_duplicate_ids(spark):
    passage, prefix = prose(1, 80), prose(2, 30)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"{prefix} {passage}"),
        (2, "short"),
        (3, passage),
    ]
    result_df = (
        remove_repeated_passages(documents(spark, rows))
        .orderBy("doc_id", "removed_words")
        .select("doc_id", "text")
    )
    assert list(map(tuple, result_df.collect())) == [
        *rows[:3],
        (2, "short"),
        (2, f"{prefix} "),
        (3, ""),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    docs_pdf = pd.read_parquet(samples / "sf0.1" / "documents.parquet").sort_values(
        "doc_id"
    )
    rows = sorted(deduplicated_passages(spark, str(samples / "sf0.1")).collect())
    assert [words_in(row.text) for row in rows] == brute_force_dedup(
        docs_pdf.text.tolist()
    )
