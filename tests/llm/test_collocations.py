import random
import re
from collections import Counter, defaultdict

import pytest

from feedloom.llm import collocations
from feedloom.llm.collocations import (
    ExpansionSchedule,
    cohesion_score,
    mine_collocations,
)
from feedloom.llm.jobs import language_collocations
from feedloom.llm.phrase_counts import count_phrases
from tests.llm.support import (
    run_reference_sql,
    prose,
    with_conflicting_columns,
    words_in,
)
from tests.support import collect_multiset, make_df


def corpus(spark, rows: list[tuple]):
    df = make_df(spark, rows, "lang STRING, text STRING").selectExpr(
        "*", "1 AS phrase", "2 AS a", "3 AS rank"
    )
    return with_conflicting_columns(df).coalesce(3)


def brute_force_collocations(rows: list[tuple], top: int, min_count: int) -> Counter:
    counts_by_lang = defaultdict(Counter)
    result = Counter()
    for lang, text in rows:
        for words in (
            words_in(segment, lower=True)
            for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or "")
        ):
            phrases = (
                tuple(words[n : n + size])
                for size in (1, 2, 3)
                for n in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(phrases)
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for subphrase in (candidate[:-1], candidate[1:])
            if 2 * counts[candidate] >= counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, k = min(
                (10**6 * counts[phrase] ** 2 // (left * right), k)
                for k, (left, right) in enumerate(split_counts)
            )
            scored.append(
                (-score, -counts[phrase], " ".join(phrase).encode(), *split_counts[k])
            )
        size = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            result[lang, rank, phrase.decode(), -count, left, right, size, -score] += 1
    return result


def generate_random_text(seed: int, length: int) -> str:
    fragments = [
        "the",
        "of",
        "A",
        "é",
        "É",
        "😀",
        "￮",
        "x\xa0y",
        ".",
        ";",
        "\r",
        "\t",
        "New York",
        "the new",
        "new deal",
    ]
    phrases = [prose(n, 2 + n % 3) for n in range(60)]
    weights = [1 / rank for rank in range(1, len(fragments) + len(phrases) + 1)]
    return " ".join(random.Random(seed).choices(fragments + phrases, weights, k=length))


@pytest.mark.parametrize(
    ("top", "waves"),
    [
        (2000, ExpansionSchedule()),
        (12, ExpansionSchedule(first_width=1, growth=3)),
        (12, ExpansionSchedule(first_width=2, max_filter_words=1)),
    ],
    ids=["all candidates", "narrow waves", "full filters"],
)
def test_matches_brute_force(spark, top, waves):
    rows = [
        *(
            (lang, generate_random_text(n, 300))
            for n, lang in enumerate(["en", "en", None, "und", "", "a\nb"] * 4)
        ),
        *[("en", generate_random_text(99, 200))] * 3,
        ("long", generate_random_text(100, 150_000)),
        *[
            (
                "tied",
                ". ".join(
                    f"{prefix}{n} z{prefix}{n}" for n in range(9) for prefix in "a😀￮"
                ),
            )
        ]
        * 4,
        *[("inside", "the, " * 50 + "the odd couple, go go go go go go")] * 5,
        *(("none", text) for text in (None, "", " .\n", "just once")),
    ]
    result_df = mine_collocations(
        corpus(spark, rows), top=top, min_count=3, waves=waves
    )
    assert collect_multiset(result_df) == brute_force_collocations(
        rows, top, min_count=3
    )


def test_bigrams_that_cannot_reach_score_threshold_are_not_expanded(spark, monkeypatch):
    noise = " ".join(random.Random(0).choices([f"w{n}" for n in range(20)], k=40_000))
    rows = [
        ("en", noise),
        *[("en", ". ".join(f"left{n} right{n}" for n in range(50)))] * 10,
    ]
    row_counts = []

    def count_and_record(texts, length, **filters):
        counts_df = count_phrases(texts, length, **filters)
        row_counts.append(counts_df.count())
        return counts_df

    monkeypatch.setattr(collocations, "count_phrases", count_and_record)
    assert collect_multiset(
        mine_collocations(corpus(spark, rows), top=5)
    ) == brute_force_collocations(rows, 5, min_count=10)
    unigram_count, bigram_count, trigram_count = row_counts
    assert (unigram_count, bigram_count) == (120, 450) and trigram_count < 20**3 / 20


def test_scores_are_exact_beyond_64_bits(spark):
    large = 10**15 + 37
    counts = [
        (large, large, large),
        (large, large, large + 1),
        (large - 1, 2 * large, 3 * large),
        (10, large, large),
    ]
    scores_df = make_df(spark, counts, "a BIGINT, l BIGINT, r BIGINT").selectExpr(
        cohesion_score("a", "l", "r")
    )
    assert [score for (score,) in scores_df.collect()] == [
        10**6 * a * a // (left * right) for a, left, right in counts
    ]


def test_empty_input(spark):
    assert mine_collocations(corpus(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    result_df = language_collocations(spark, str(samples / "sf0.1"))
    assert (result_df.columns, collect_multiset(result_df)) == run_reference_sql(
        "language_collocations", samples / "sf0.1"
    )
