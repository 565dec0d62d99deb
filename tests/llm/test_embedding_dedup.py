import math
from collections import Counter

import numpy as np
import pytest

from feedloom.llm.embedding_dedup import (
    find_candidate_block_pairs,
    near_duplicate_vectors,
)
from feedloom.llm.jobs import embedding_duplicates
from tests.llm.support import (
    run_reference_sql,
    lowest_reachable,
    with_conflicting_columns,
)
from tests.meter import metered
from tests.support import collect_multiset, make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> Counter:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & np.equal.outer(
        labels, labels
    )
    component_ids = lowest_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in component_ids.items()
    )


@pytest.mark.parametrize(
    ("block_vectors", "by_address"), [(40, True), (4096, True), (40, False)]
)
def test_matches_brute_force_with_duplicates_chains_and_dense_cell(
    spark, monkeypatch, block_vectors, by_address
):
    if not by_address:
        monkeypatch.setattr(
            "feedloom.llm.addresses.opens_in_arrow", lambda folder: False
        )
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(2400, 6)) * [3, 2, 1, 1, 0.5, 0.2]
    clustered = scattered[0] + rng.normal(0, 0.15, (700, 6))
    vectors = rng.permutation(
        np.vstack(
            [scattered, clustered, np.tile(clustered[0], (300, 1)), 7 * scattered[:50]]
        )
    )
    labels = rng.choice(3, len(vectors), p=[0.8, 0.15, 0.05])
    df = make_df(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)),
        SCHEMA,
    )
    assert collect_multiset(
        near_duplicate_vectors(df, block_vectors=block_vectors)
    ) == brute_force_dedup(vectors, labels)


def test_shuffle_scales_linearly_when_grid_cannot_prune(spark):
    def measure_shuffle_bytes_per_vector(vector_count):
        components = ", ".join(f"randn({1000 * seed})" for seed in range(64))
        df = spark.range(vector_count).selectExpr(
            "id AS vec_id", f"array({components}) AS embedding", "1 AS label"
        )
        with metered(spark) as metrics:
            assert (
                near_duplicate_vectors(df, block_vectors=128).where("kept").count()
                == vector_count
            )
        return metrics.totals["bytes_shuffled"] / vector_count

    small_input_cost = measure_shuffle_bytes_per_vector(2000)
    large_input_cost = measure_shuffle_bytes_per_vector(8000)
    assert large_input_cost <= 1.1 * small_input_cost
    assert large_input_cost < 3 * 64 * 8


def test_mixed_dimension_vectors_share_a_stripe(spark):
    rows = [
        (10 * dimension + n, [1.0 + n] * dimension, 1)
        for dimension in range(1, 41)
        for n in range(3)
    ]
    expected = Counter(
        (vec_id, 2, vec_id // 10 * 10, vec_id % 10 == 0) for vec_id, _, _ in rows
    )
    assert (
        collect_multiset(
            near_duplicate_vectors(make_df(spark, rows, SCHEMA), block_vectors=2)
        )
        == expected
    )


def test_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *(
            (1, [1.0, 0.0], 1),
            (2, make_unit_vector(0.98 + 1e-12), 1),
            (3, [1e300, 0.0], 1),
        ),
        *(
            (4, [1.0, 0.0], 2),
            (5, make_unit_vector(0.98 - 1e-12), 2),
            (6, [1.0, 0.0, 0.0], 2),
            (None, [1.0, 0.0], 2),
        ),
        *(
            (7, [1.0, 0.0], None),
            (8, [1.0, 0.0], None),
            (9, [1e-300], 3),
            (9, [1e-300], 3),
        ),
        *((10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
    ]
    expected_duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (9, 1, 9, True),
        (9, 1, 9, True),
    ]
    expected_singletons = [
        (n, 0, n, True) for n in (4, 5, 6, None, 7, 8, *range(10, 22))
    ]
    assert collect_multiset(
        near_duplicate_vectors(with_conflicting_columns(make_df(spark, rows, SCHEMA)))
    ) == Counter(expected_duplicates + expected_singletons)


def test_distant_blocks_are_never_paired(spark):
    collinear_blocks = [
        (n, n // 50, n // 50, [n / 10], [(n + 1) / 10]) for n in range(100)
    ]
    schema = "node BIGINT, first_kind BIGINT, last_kind BIGINT, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
    pairs_df = find_candidate_block_pairs(
        make_df(spark, collinear_blocks, schema), 100, axis_count=1, epsilon=0.15
    )
    assert collect_multiset(pairs_df) == Counter(
        (a, b) for a in range(100) for b in range(a, a + 3) if a // 50 == b // 50
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(make_df(spark, [], SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, samples):
    result_df = embedding_duplicates(spark, str(samples / "sf0.001"))
    assert (result_df.columns, collect_multiset(result_df)) == run_reference_sql(
        "embedding_duplicates", samples / "sf0.001"
    )
