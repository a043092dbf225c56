"""Test the eigensolver against NumPy, and whitening against exact arithmetic on small tables."""

import math

import numpy as np
import pytest

from tests.llm.support import make_conflicting_columns, get_executed_plan
from tests.support import collect_dicts, create_df, save, stored
from wardcast.llm.eigen import (
    count_eigenvalues_below,
    leading_eigenpairs,
    tridiagonalize,
)
from wardcast.llm.queries import whitened_embeddings
from wardcast.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)

VECTORS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
COLLINEAR_POINTS = [[0.1 * n, 0.3 * n, 5.0] for n in range(9)]
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [0.0, 0.0, -math.inf],
]


def matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def wilkinson_matrix(n: int) -> np.ndarray:
    return np.diag(np.abs(np.arange(n) - n // 2)) + np.eye(n, k=1) + np.eye(n, k=-1)


MATRICES = {
    "spread": matrix_with_eigenvalues(np.arange(64.0)),
    "repeated": matrix_with_eigenvalues([5.0] * 6 + [2.0] * 30),
    "all equal": matrix_with_eigenvalues([3.0] * 20),
    "clustered": matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "nearly clustered": matrix_with_eigenvalues(1 + 1e-7 * np.arange(30)),
    "graded": matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "rank two": matrix_with_eigenvalues([7.0, 3.0] + [0.0] * 20),
    "indefinite": matrix_with_eigenvalues(np.arange(-20.0, 4)),
    "huge": matrix_with_eigenvalues(1e200 * np.arange(12)),
    "close pairs": wilkinson_matrix(21),
    "glued": np.kron(np.eye(4), wilkinson_matrix(11))
    + 1e-12 * (np.eye(44, k=1) + np.eye(44, k=-1)),
    "diagonal": np.diag([1.0, 4, 4, 0, 2]),
    "identity": np.eye(10),
    "single": np.array([[2.0]]),
    "zero": np.zeros((3, 3)),
}


def table(spark, vectors: list, **extra_columns: str):
    rows = [
        {"vec_id": n, "embedding": vector} | dict.fromkeys(extra_columns, "mine")
        for n, vector in enumerate(vectors)
    ]
    return create_df(spark, rows, VECTORS_SCHEMA | extra_columns)


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("k", [8, 64])
def test_leading_eigenpairs_are_accurate_to_double_precision(name, k):
    matrix = MATRICES[name]
    scale = np.abs(MATRICES[name]).max()
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-13 * scale
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=1e-12 * scale
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-12
    )


def test_sturm_count_equals_number_of_smaller_eigenvalues():
    tridiagonal, _ = tridiagonalize(MATRICES["spread"])
    assert count_eigenvalues_below(tridiagonal, np.arange(65) - 0.5).tolist() == list(
        range(65)
    )


def test_preserves_precision_with_large_offset_and_ignores_invalid_embeddings(spark):
    points = (
        np.random.default_rng(0).normal(size=(300, 3))
        @ [[1, 0.5, 0], [0, 2, 0], [0.3, 0, 0.01]]
        + 1e9
    )
    points[-100:] = points[0]
    embeddings_df = table(
        spark,
        [*points.tolist(), *INVALID_EMBEDDINGS],
        **make_conflicting_columns("whitened", "i", "value"),
    ).repartition(5)
    model = fit_whitening(embeddings_df, 2)
    assert model.moments.n == 300
    np.testing.assert_allclose(
        model.moments.covariance, np.cov((points - 1e9).T, bias=True), atol=1e-12
    )
    result_df = whiten(embeddings_df, model)
    actual = sorted(collect_dicts(result_df), key=lambda row: row["vec_id"])
    assert [row["whitened"] for row in actual[300:]] == [None] * len(
        INVALID_EMBEDDINGS
    ) and actual[0]["row"] == "mine"
    np.testing.assert_allclose(
        np.cov([row["whitened"] for row in actual[:300]], rowvar=False, bias=True),
        np.eye(2),
        atol=1e-9,
    )
    assert (
        identity_error(result_df) < 1e-9
        and identity_error(embeddings_df.selectExpr("embedding AS whitened")) > 0.5
    )
    assert "Exchange" not in get_executed_plan(
        whiten(table(spark, INVALID_EMBEDDINGS), model)
    )


@pytest.mark.parametrize(
    ("vectors", "n", "rank"),
    [
        ([], 0, 0),
        (INVALID_EMBEDDINGS, 0, 0),
        ([[], []], 2, 0),
        ([[0.1, 0.7]] * 7, 7, 0),
        (COLLINEAR_POINTS, 9, 1),
    ],
    ids=["no rows", "none fit", "no dimensions", "copies", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, n, rank):
    model = fit_whitening(table(spark, vectors), 8)
    result_df = whiten(table(spark, vectors), model)
    assert (model.moments.n, len(model.variances)) == (n, rank)
    assert (
        result_df.filter(f"size(whitened) = {rank}").count() == n
        and identity_error(result_df) < 1e-12
    )


def test_imputes_missing_dimensions_with_the_mean(spark):
    moments = compute_moments(
        table(spark, [[1.0, 2.0], [3.0, 6.0], [8.0], []]).repartition(3)
    )
    np.testing.assert_allclose(
        moments.covariance, np.cov([[1, 3, 8, 4], [2, 6, 4, 4]], bias=True)
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 4, 500])
def test_query_matches_exact_arithmetic(spark, medium_tables, tmp_path, n_vectors):
    valid_embeddings = [
        row["embedding"] for row in stored(medium_tables, "embeddings")[:n_vectors]
    ]
    rows = [
        {"vec_id": n, "embedding": vector}
        for n, vector in enumerate([*valid_embeddings, *INVALID_EMBEDDINGS])
    ]
    save(tmp_path / "embeddings.parquet", rows, VECTORS_SCHEMA)
    result_df = whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = collect_dicts(result_df.orderBy("vec_id", "component"))
    n = len(valid_embeddings)
    rank = min(len(valid_embeddings) - 1, 8)
    assert [(row["vec_id"], row["component"]) for row in actual] == [
        (i, c + 1) for i in range(n) for c in range(rank)
    ]
    if actual:
        quantized = np.array(
            [
                [math.floor(1024 * c) + 100_000 for c in vector]
                for vector in valid_embeddings
            ]
        )
        scaled_deviations = n * quantized - quantized.sum(axis=0)
        covariance = scaled_deviations.T @ scaled_deviations / n**3
        eigenvalues, eigenvectors = (
            array[..., : -rank - 1 : -1] for array in np.linalg.eigh(covariance)
        )
        expected = scaled_deviations / n @ eigenvectors / np.sqrt(eigenvalues)
        whitened = np.reshape([row["whitened"] for row in actual], (n, rank))
        np.testing.assert_allclose(
            whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8
        )
        for row in actual:
            assert (row["n"], row["deviation"]) == (
                n,
                (scaled_deviations[row["vec_id"]] ** 2).sum(),
            )
            assert row["identity_error"] < 1e-10
            assert row["explained"] == pytest.approx(
                eigenvalues[row["component"] - 1] / covariance.trace()
            )
