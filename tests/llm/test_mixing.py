import random
from collections import Counter
from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from feedloom.llm.jobs import mixture_allocation, training_mixture
from feedloom.llm.mixing import mix_sources
from tests.llm.support import with_conflicting_columns, words_in
from tests.support import collect_multiset, make_df


def corpus(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, source STRING, text STRING")
    )


def compute_rebalanced_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights, capped = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped, weights = capped | over_cap, {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def test_job_meets_source_targets_with_exponentially_tilted_rates(spark, samples):
    docs_pdf = pd.read_parquet(samples / "sf0.01" / "documents.parquet")
    mixed_pdf = docs_pdf.merge(
        mixture_allocation(spark, str(samples / "sf0.01")).toPandas()
    )
    assert mixed_pdf["size"].tolist() == [len(words_in(text)) for text in docs_pdf.text]
    assert ((mixed_pdf.copies - mixed_pdf.rate).abs() < 1).all()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    targets = compute_rebalanced_targets(
        mixed_pdf.groupby("source")["size"].sum().to_dict()
    )
    for name, source_pdf in mixed_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        np.testing.assert_allclose(source_pdf.target, targets[name], rtol=1e-12)
        assert source_pdf.rate @ source_pdf["size"] == pytest.approx(
            targets[name], rel=1.1e-4
        )
        assert source_pdf.taken.sum() == pytest.approx(
            targets[name], abs=source_pdf["size"].max() / 2
        )
        uncapped_pdf = source_pdf[source_pdf.rate < 2]
        assert (
            uncapped_pdf.empty
            or np.ptp(np.log(uncapped_pdf.rate) / uncapped_pdf["size"]) < 1e-12
        )


def test_allocation_respects_named_weights_under_skew_and_repartitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "small", "unwanted", None], [12, 3, 1, 4], k=6000)
    docs_df = corpus(
        spark,
        [
            (n, source, "w " * int(rng.lognormvariate(3, 1)))
            for n, source in enumerate(sources)
        ],
    )
    weights = {"hot": 1, "small": 3, None: 2}
    first, second = (
        mix_sources(df, weights, budget=0.8, max_copies=3)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_multiset(first.allocation()) == collect_multiset(second.allocation())

    mixed_pdf = (
        first.allocation()
        .toPandas()
        .sort_values("doc_id")
        .assign(source=[str(name) for name in sources])
    )
    shares = (
        mixed_pdf.groupby("source").taken.sum() / mixed_pdf["size"].sum() / 0.8
    ).to_dict()
    assert shares == pytest.approx(
        {"hot": 1 / 6, "small": 3 / 6, "None": 2 / 6, "unwanted": 0}, abs=1e-3
    )
    assert mixed_pdf.copies.sum() == pytest.approx(mixed_pdf.rate.sum(), rel=0.02)
    assert Counter(row.doc_id for row in first.rows().collect()) == +Counter(
        dict(zip(mixed_pdf.doc_id, mixed_pdf.copies))
    )


def test_allocation_handles_edge_case_rows(spark):
    # In code point order, the source weights are 5 (""), 2 ("Z"), 1 ("a"), 5 ("é") and 2 (null).
    rows = [
        (1, "", None),
        (2, "Z", "a b"),
        (2, "Z", "a b"),
        (3, "a", "w " * 100_000),
        (4, "é", " "),
        (None, None, "c"),
    ]
    allocation_df = (
        training_mixture(corpus(spark, rows))
        .allocation()
        .select("doc_id", "size", "source_size", "target")
    )
    assert collect_multiset(allocation_df) == Counter(
        [
            (1, 0, 0, 0),
            (2, 2, 4, 8),
            (2, 2, 4, 8),
            (3, 100_000, 100_000, 149_997.5),
            (4, 0, 0, 0),
            (None, 1, 1, 2),
        ]
    )


def test_rounding_matches_reference_pareto_order_sampling(spark):
    rng = random.Random(2)
    mixture = mix_sources(
        corpus(spark, [(n, "a", "w " * rng.randint(1, 99)) for n in range(400)]),
        [1],
        budget=1.3,
    )
    rows = (
        mixture.allocation()
        .join(mixture.sizes.select("doc_id", "draw"), "doc_id")
        .collect()
    )
    expected_copies = {row.doc_id: int(row.rate) for row in rows}
    remaining_budget = rows[0].target - sum(int(row.rate) * row["size"] for row in rows)
    for row in sorted(
        rows,
        key=lambda row: row.draw / (1 - row.draw) * (1 - row.rate % 1) / (row.rate % 1),
    ):
        expected_copies[row.doc_id] += 2 * remaining_budget > row["size"]
        remaining_budget -= row["size"]
    assert expected_copies == {row.doc_id: row.copies for row in rows}


def test_duplicate_rows_are_rounded_individually(spark):
    mixture = training_mixture(corpus(spark, [(1, "a", "w " * 100)] * 200))
    assert sum(row.taken for row in mixture.allocation().collect()) == 30_000
    assert mixture.rows().count() == 300


def test_oversized_budget_is_capped_at_max_copies(spark):
    docs_df = corpus(spark, [(1, "a", "x y"), (2, "b", "z")])
    assert collect_multiset(
        mix_sources(docs_df, [1], budget=5).rows()
    ) == collect_multiset(docs_df.union(docs_df))


def test_empty_input(spark):
    assert training_mixture(corpus(spark, [])).allocation().collect() == []
