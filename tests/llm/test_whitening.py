"""Tests for eigenvector refinement and whitening against a double-precision NumPy reference."""

from dataclasses import astuple

import numpy as np
import pytest

from partdemand.llm import whitening
from partdemand.llm.eigen import refined_eigensystem
from tests.llm.support import table, with_conflicting_columns

SPECTRA = {
    "separate": np.arange(1.0, 41),
    "one": np.array([3.0]),
    "graded": 10.0 ** np.linspace(0, -15, 60),
    "close pairs": np.concatenate([np.arange(1.0, 21), np.arange(1.0, 21) + 1e-9]),
    "all close": 1 + 1e-10 * np.arange(64),
    "clusters in clusters": 1 + np.cumsum(np.tile([1e-3, 1e-6, 1e-9, 1e-12, 0], 10)),
    "equal": np.repeat([0.0, 1.0, 2.0], 12),
    "huge": 1e200 * np.arange(1.0, 9),
    "crowded": np.linspace(1, 1.01, 300),
}
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 3.0],
    [float("nan")] * 3,
    [0.0, float("-inf"), 0.0],
]


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def embeddings(spark, vectors, num_partitions=5):
    df = table(
        spark,
        enumerate(vectors),
        "vec_id bigint, embedding array<double>",
        num_partitions,
    )
    return with_conflicting_columns(
        df.selectExpr("*", "'mine' AS vector", "'old' AS whitened")
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_refinement_reaches_double_precision(name, seed):
    matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
    max_eigenvalue = SPECTRA[name].max()
    values, vectors, steps, _ = refined_eigensystem(matrix)
    assert np.abs(values - np.sort(SPECTRA[name])[::-1]).max() < 1e-12 * max_eigenvalue
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max_eigenvalue
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert steps <= 5


def test_clustered_eigenvalues_require_subproblem_solves():
    matrix = make_matrix_with_spectrum(SPECTRA["close pairs"])
    expected_vectors = np.linalg.eigh(matrix).eigenvectors[:, ::-1]
    float32_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors[:, ::-1]
    refined = refined_eigensystem(matrix)
    assert np.abs((float32_vectors * expected_vectors).sum(axis=0)).min() < 0.9
    assert np.abs((refined.vectors * expected_vectors).sum(axis=0)).min() > 1 - 1e-6
    assert refined.sub_solves >= 20
    assert refined_eigensystem(make_matrix_with_spectrum(SPECTRA["separate"]))[2:] == (
        2,
        0,
    )


def test_whitening_matches_numpy_with_large_mean_offset(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)) + 1e7
    vectors = np.concatenate([vectors, vectors[:1].repeat(200, axis=0)])
    df = embeddings(spark, [*vectors.tolist(), *INVALID_EMBEDDINGS])
    whitener = whitening.fit_whitener(df, components=2)
    result_df = whitening.whiten(df, whitener)
    actual = [row.whitened for row in result_df.sort("vec_id").collect()]

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :0:-1
    ]
    assert whitener.count == 600 and actual[600:] == [None] * len(INVALID_EMBEDDINGS)
    assert np.allclose(
        actual[:600] * np.sign(actual[0] * expected[0]), expected, atol=1e-6
    )
    assert np.allclose(
        whitener.explained, eigenvalues[:0:-1] / eigenvalues.sum(), rtol=1e-9
    )
    assert whitening.identity_error(result_df) < 1e-9
    assert result_df.columns == df.columns and result_df.first().vector == "mine"


def test_whitening_handles_equal_variances(spark):
    df = embeddings(spark, np.concatenate([np.eye(4), -np.eye(4)]).tolist())
    whitener = whitening.fit_whitener(df)
    assert np.allclose(whitener.explained, [0.25] * 4)
    assert whitening.identity_error(whitening.whiten(df, whitener)) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        (INVALID_EMBEDDINGS, [None] * len(INVALID_EMBEDDINGS)),
        ([[0.1, 0.7, 1e5]] * 7, [[]] * 7),
        ([[0.1] * 600, [0.3] * 600], [[-1.0], [1.0]]),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, expected):
    df = embeddings(spark, vectors)
    result_df = whitening.whiten(df, whitening.fit_whitener(df))
    actual = [row.whitened for row in result_df.sort("vec_id").collect()]
    assert actual == [pytest.approx(vector) for vector in expected]
    assert whitening.identity_error(result_df) < 1e-12


@pytest.mark.parametrize("count", [0, 1, 50])
def test_saved_whitener_round_trips_exactly(spark, tmp_path, count):
    df = embeddings(spark, np.random.default_rng(1).normal(size=(count, 5)).tolist())
    whitener = whitening.fit_whitener(df, components=3)
    path = str(tmp_path / "fit")
    whitening.save_whitener(spark, whitener, path)
    loaded = whitening.load_whitener(spark, path)
    assert all(map(np.array_equal, astuple(loaded), astuple(whitener)))


def test_dimension_mismatch_raises_in_fit_and_returns_null_in_whiten(spark):
    mixed_df = embeddings(spark, [[0.0], [2.0], [1.0, 2.0]])
    with pytest.raises(ValueError, match="Only 1 of 3"):
        whitening.fit_whitener(mixed_df)
    result_df = whitening.whiten(
        mixed_df, whitening.fit_whitener(mixed_df.filter("vec_id < 2"))
    )
    assert [row.whitened for row in result_df.sort("vec_id").collect()] == [
        [-1.0],
        [1.0],
        None,
    ]
