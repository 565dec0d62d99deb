from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feedloom.llm.jobs import document_duplicates
from feedloom.llm.minhash_dedup import TaskLimits, find_near_duplicates
from feedloom.llm.shingles import ShingleSimilarity, compute_minhashes
from tests.llm.support import (
    run_reference_sql,
    documents,
    replace_random_words,
    lowest_reachable,
    prose,
    words_in,
)
from tests.meter import metered
from tests.support import collect_multiset


def shingles(text: str | None, width: int) -> set[tuple]:
    words = words_in(text, lower=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    shingled_docs = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(eligible_docs, 2)
        if 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    component_ids = lowest_reachable({doc_id for doc_id, _ in shingled_docs}, edges)
    return Counter(
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingled_docs
    )


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (2, TaskLimits()),
        (5, TaskLimits(bucket_documents=4, block_documents=16)),
        (2, TaskLimits(bucket_documents=1, fringe_documents=0)),
    ],
)
def test_matches_brute_force(spark, width, limits):
    base_text = prose(1, 120)
    long_text = prose(2, 150_000)
    chain_words = prose(3, 500).split()
    texts = [
        *(replace_random_words(base_text, n, n % 12) for n in range(200)),
        *(
            replace_random_words(replace_random_words(base_text, n, 9), 1000 + n, 1)
            for n in range(9, 200, 12)
        ),
        *[base_text] * 100,
        *(" ".join(chain_words[n : n + 100]) for n in range(0, 400, 8)),
        *(f"{prose(4, 70)} {prose(100 + n, 20 + n)}" for n in range(60)),
        *(
            long_text,
            replace_random_words(long_text, 5, 500),
            long_text[:400_000] + prose(6, 90_000),
        ),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "one",
            "ONE\n",
            "one one",
            "É",
            "é",
            "a b",
            "a\xa0b",
        ),
    ]
    ids = np.random.default_rng(0).permutation(len(texts)) - 50
    rows = [
        *zip(ids.tolist(), texts, strict=True),
        (None, base_text),
        (7000, "said twice"),
        (7000, "said twice"),
    ]
    assert collect_multiset(
        find_near_duplicates(documents(spark, rows), ShingleSimilarity(width), limits)
    ) == brute_force_dedup(rows, width)


def test_shuffle_scales_linearly_for_templated_pages(spark):
    template, shuffle_bytes = prose(1, 200), []
    for page_count in (600, 1800):
        texts = [f"{template} {prose(100 + n, 40)}" for n in range(page_count)]
        texts.append(replace_random_words(texts[7], 0, 2))
        limits = TaskLimits(block_documents=32, fringe_documents=64)
        with metered(spark) as metrics:
            result_df = find_near_duplicates(
                documents(spark, enumerate(texts)).coalesce(2),
                ShingleSimilarity(2),
                limits,
            )
        assert result_df.where("NOT kept").select(
            "doc_id", "component_id"
        ).collect() == [(page_count, 7)]
        shuffle_bytes.append(metrics.totals["bytes_shuffled"])
    # An all-pairs comparison would shuffle nine times as much data.
    assert shuffle_bytes[1] < 4 * shuffle_bytes[0]


def test_threshold_is_inclusive_and_exact(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 1))

    rows = [
        (1, make_text("a", 1000)),
        (2, make_text("a", 800)),
        (3, make_text("b", 1000)),
        (4, make_text("b", 799)),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), ShingleSimilarity(shingle_words=2)
    )
    assert collect_multiset(result_df) == Counter(
        [(1, 1000, 1, True), (2, 800, 1, False), (3, 1000, 3, True), (4, 799, 4, True)]
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_signature_filter():
    similarity = ShingleSimilarity(shingle_words=1)
    texts = [
        " ".join(f"{pair}.{n}" for n in range(size)).encode()
        for pair in range(3000)
        for size in (8, 10)
    ]
    shingle_sets = similarity.shingle_sets(texts)
    minhashes, (buckets, signatures) = compute_minhashes(
        shingle_sets
    ), similarity.sketch(shingle_sets)
    assert (minhashes[::2] == minhashes[1::2]).mean() == pytest.approx(0.8, abs=0.005)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    hamming_distances = np.bitwise_count(
        (signatures[:-1] ^ signatures[1:]).view(np.uint64)
    ).sum(axis=1)
    assert (
        hamming_distances[::2].max()
        <= similarity.max_differing_bits
        < hamming_distances[1::2].min()
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    result_df = document_duplicates(spark, str(samples / "sf0.01"))
    assert (result_df.columns, collect_multiset(result_df)) == run_reference_sql(
        "document_duplicates", samples / "sf0.01"
    )
