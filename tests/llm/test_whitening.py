import math

import numpy as np
import pandas as pd
import pytest

from feedloom.llm.eigen import leading_eigenpairs, tridiagonalise
from feedloom.llm.jobs import whitened_embeddings
from feedloom.llm.whitening import fit_whitening, identity_error
from tests.llm.support import with_conflicting_columns
from tests.support import make_df


def make_matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


# The largest eigenvalues of this Wilkinson matrix come in pairs that agree to 14 digits.
WILKINSON = np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
MATRICES = {
    "random": np.cov(np.random.default_rng(1).normal(size=(64, 500))),
    "equal eigenvalues": make_matrix_with_eigenvalues([5.0] * 6 + [2.0] * 10),
    "nearly equal eigenvalues": make_matrix_with_eigenvalues(1 + 1e-14 * np.arange(30)),
    "sixteen orders of magnitude": make_matrix_with_eigenvalues(
        10.0 ** -np.arange(0, 17, 2)
    ),
    "rank one": np.ones((40, 40)),
    "wilkinson": WILKINSON,
    "equal blocks": np.kron(np.eye(3), WILKINSON),
    "diagonal": np.diag([3.0, 0, 3, -7, 1]),
    "identity": np.eye(9),
    "huge": make_matrix_with_eigenvalues([3e200, 2e200, 1e200]),
    "tiny": make_matrix_with_eigenvalues([3e-200, 2e-200]),
    "one entry": np.array([[4.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 8)
    tolerance = 1e-13 * np.linalg.norm(matrix, 2)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=tolerance,
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvectors)), atol=1e-12
    )


def test_sturm_counts_match_number_of_smaller_eigenvalues():
    tridiagonal, _ = tridiagonalise(make_matrix_with_eigenvalues(np.arange(10.0)))
    assert tridiagonal.count_below(np.arange(11) - 0.5).tolist() == list(range(11))


def test_invalid_rows_are_kept_but_not_fitted_and_large_offset_preserves_precision(
    spark,
):
    valid = np.random.default_rng(2).integers(-99, 99, (60, 4)) * [5.0, 3, 2, 1]
    valid = np.vstack([valid, valid[:5]])
    invalid = [
        None,
        [],
        [1.0, None, 1, 1],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
        [1e300] * 4,
        [1.0],
        [1.0] * 100_000,
    ]
    input_df = make_embeddings_df(
        spark,
        [*enumerate((valid + 1e9).tolist()), *((None, vector) for vector in invalid)],
    )
    whitening = fit_whitening(input_df.repartition(7), components=3)
    eigenvalues, eigenvectors = (
        part[..., :0:-1] for part in np.linalg.eigh(np.cov(valid.T, bias=True))
    )
    assert whitening.moments.count == len(valid)
    np.testing.assert_allclose(whitening.variances, eigenvalues, rtol=1e-12)

    result_df = whitening.apply(input_df)
    assert result_df.columns == [*input_df.columns, "whitened"]
    whitened = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert whitened[: len(invalid)] == [None] * len(invalid)
    expected = (valid - valid.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        whitened[len(invalid) :],
        expected * np.sign(expected[-1] * whitened[-1]),
        atol=1e-8,
    )
    assert identity_error(result_df) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[n, 2.0 * n, 0.1] for n in range(9)], 1),
    ],
    ids=["no rows", "no vectors", "one point", "one line"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    make_embeddings_df(spark, list(enumerate(vectors))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == components * len(vectors)
    assert all(
        row.explained == pytest.approx(1) and row.identity_error < 1e-12 for row in rows
    )


def test_wide_deviation_is_exact_on_int64_overflow(spark, tmp_path):
    make_embeddings_df(spark, [(1, [0.0]), (2, [1e9]), (3, [1e30])]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "wide_deviation"
    )
    assert sorted(result_df.collect()) == [
        (vec_id, None, (1024 * 10**9) ** 2) for vec_id in (1, 2)
    ]


@pytest.mark.parametrize(
    ("middle", "spread"),
    [(0, 1), (-8e15, 1e3), (0, 3e14)],
    ids=["small", "far out", "wide"],
)
def test_deviations_match_exact_integer_arithmetic(spark, tmp_path, middle, spread):
    valid = (
        middle + spread * np.random.default_rng(3).uniform(-1, 1, (37, 3))
    ).tolist()
    invalid = [
        None,
        [],
        [None, 1.0, 1.0],
        [1.0, 1.0, math.nan],
        [1.0, -9.1e15, 1.0],
        [1.0, 1.0],
    ]
    make_embeddings_df(spark, list(enumerate(valid + invalid))).repartition(
        3
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    quantized = [
        [math.floor(1024 * entry) + 100_000 for entry in vector] for vector in valid
    ]
    sums = [sum(entries) for entries in zip(*quantized, strict=True)]
    exact = [
        sum(
            (len(quantized) * entry - total) ** 2
            for entry, total in zip(x, sums, strict=True)
        )
        for x in quantized
    ]

    result_df = whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "wide_deviation"
    )
    assert dict(result_df.collect()) == {
        vec_id: value if value < 10**38 else None for vec_id, value in enumerate(exact)
    }


def test_job_matches_full_eigendecomposition(spark, samples):
    input_pdf = pd.read_parquet(samples / "sf0.1" / "embeddings.parquet").sort_values(
        "vec_id"
    )
    x = (
        np.floor(1024 * np.stack(input_pdf.embedding).astype(np.float64)).astype(
            np.int64
        )
        + 100_000
    )
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ eigenvectors[:, :8] / np.sqrt(eigenvalues[:8])

    result_pdf = (
        whitened_embeddings(spark, str(samples / "sf0.1"))
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )
    assert (
        result_pdf.index.tolist() == input_pdf.vec_id.tolist()
        and result_pdf.whitened.columns.tolist() == list(range(1, 9))
    )
    assert (result_pdf.n.to_numpy() == len(x)).all() and (
        result_pdf.identity_error.to_numpy() < 1e-10
    ).all()
    assert (
        result_pdf.deviation.to_numpy().T
        == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        result_pdf.explained.iloc[0], eigenvalues[:8] / eigenvalues.sum(), rtol=1e-11
    )
    signs = np.sign((expected * result_pdf.whitened.to_numpy()).sum(axis=0))
    np.testing.assert_allclose(result_pdf.whitened, expected * signs, atol=1e-9)
