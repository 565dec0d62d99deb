import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import golomb
from feedloom.llm.exact_dedup import Exchange, mark_exact_duplicates
from feedloom.llm.jobs import exact_duplicates
from tests.llm.support import run_reference_sql, documents, prose
from tests.meter import metered
from tests.support import collect_multiset

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups, result = defaultdict(list), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    for normalized_text, group in groups.items():
        digest = sha256(normalized_text.encode()).hexdigest()
        result.update(
            (*row, group[0][0], len(group), index == 0, digest)
            for index, row in enumerate(group)
        )
    return result


@settings(database=None, deadline=None)
@given(st.integers(1, 2**62), st.data())
def test_golomb_encoding_round_trips(universe_size, data):
    values = sorted(data.draw(st.sets(st.integers(0, universe_size - 1), min_size=1)))
    assert (
        golomb.decode(
            golomb.encode(np.array(values), universe_size), len(values), universe_size
        ).tolist()
        == values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    universe_size = 1 << 26
    values = np.unique(np.random.default_rng(0).integers(universe_size, size=100_000))
    assert (
        8 * len(golomb.encode(values, universe_size)) / len(values)
        < math.log2(math.e * universe_size / len(values)) + 0.15
    )


@pytest.mark.parametrize(
    "exchange",
    [
        Exchange(),
        Exchange(sender_rows=7, owner_fingerprints=20),
        Exchange(false_alarms=1000),
    ],
    ids=["default", "many senders and owners", "all fingerprints collide"],
)
def test_matches_brute_force(spark, exchange):
    long_text = prose(1, 200_000)
    texts = [
        *(prose(n % 170, 12) for n in range(200)),
        *["a third of all rows"] * 110,
        *(long_text, long_text.replace(" ", "\t \n"), long_text + "."),
        *(
            None,
            "",
            " ",
            "\r\n",
            "a b",
            "a  b",
            "a\v\fb",
            " a b",
            "a b ",
            "A b",
            "a\xa0b",
            "é",
            "é",
        ),
    ]
    ids = np.random.default_rng(0).permutation(len(texts)) - 50
    rows = [
        *zip(ids.tolist(), texts, strict=True),
        (None, "a b"),
        *[(None, "no id"), (9000, "said twice")] * 2,
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows).repartition(5), exchange)
    assert collect_multiset(marked_df.select(*RESULT_COLUMNS)) == brute_force_dedup(
        rows
    )
    assert marked_df.select(
        "row", "digest", "content", "`odd.name`"
    ).distinct().collect() == [("untouched",) * 4]


def test_unique_texts_and_redundant_duplicates_are_not_shuffled(spark):
    text_expr = "IF(id % 3 = 0, 'copied', sha2(string(id), 512)) AS text"
    with metered(spark) as metrics:
        marked_df = mark_exact_duplicates(
            spark.range(0, 60_000, 1, 4).selectExpr("id AS doc_id", text_expr)
        )
        assert marked_df.where("kept").count() == 40_001
    assert metrics.totals["bytes_shuffled"] < 8 * 60_000


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    result_df = exact_duplicates(spark, str(samples / "sf0.1"))
    assert (result_df.columns, collect_multiset(result_df)) == run_reference_sql(
        "exact_duplicates", samples / "sf0.1"
    )
