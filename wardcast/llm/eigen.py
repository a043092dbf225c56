"""Compute the leading eigenpairs of a symmetric matrix without a full decomposition (Golub and Van Loan, chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Sturm counts give the number of eigenvalues below any
shift, so bisection can isolate the largest ones. Inverse iteration then finds the eigenvectors. Close eigenvalues would
yield nearly parallel vectors, so each vector is reorthogonalized against the previous ones in its cluster.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues belong to the same cluster if their gap is below this fraction of the spectral radius bound.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 4


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and off-diagonal (`beside`) entries."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def radius(self) -> float:
        """Return the Gershgorin upper bound on the spectral radius."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to k of the largest eigenvalues in descending order, and their orthonormal eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not k or not scale:
        return np.zeros(k), np.eye(len(matrix), k)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    values = largest_eigenvalues(tridiagonal, k)
    vectors = eigenvectors(tridiagonal, values)
    for reflector in reversed(reflectors):
        tail = vectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(k)]
    )


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors in the order applied.

    Each Householder vector is shorter than the matrix dimension and acts on the trailing coordinates.
    """
    reduced, reflectors = matrix.astype(float), []
    for column in range(len(reduced) - 2):
        subcolumn = reduced[column + 1 :, column]
        submatrix = reduced[column + 1 :, column + 1 :]
        if not subcolumn[1:].any():
            continue
        # Scale to avoid underflow when squaring, and choose the sign that avoids catastrophic cancellation.
        scale = np.abs(subcolumn).max()
        reflector = subcolumn / scale
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update_vectors = np.array(
            [reflector, 2 * (product - (reflector @ product) * reflector)]
        )
        submatrix -= update_vectors.T @ update_vectors[::-1].copy()
        subcolumn[0] = -signed_norm * scale
        reflectors.append(reflector)
    return (
        Tridiagonal(reduced.diagonal().copy(), reduced.diagonal(-1).copy()),
        reflectors,
    )


def count_eigenvalues_below(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    counts = np.zeros(len(shifts), int)
    pivot = np.ones(len(shifts))
    min_pivot = _EPSILON**2 * matrix.radius
    for diag, off_diag in zip(matrix.diagonal, np.append(0, matrix.beside)):
        pivot = diag - shifts - off_diag**2 / pivot
        pivot[np.abs(pivot) < min_pivot] = min_pivot
        counts += pivot < 0
    return counts


def largest_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Find the k largest eigenvalues by vectorized bisection, until each reaches machine precision or is negligible."""
    n_smaller = len(matrix.diagonal) - 1 - np.arange(k)
    low = np.full(k, -2 * matrix.radius)
    high = np.full(k, 2 * matrix.radius)
    while (
        high - low > _EPSILON * (np.abs(low) + np.abs(high) + _EPSILON * matrix.radius)
    ).any():
        mid = (low + high) / 2
        is_above = count_eigenvalues_below(matrix, mid) > n_smaller
        low = np.where(is_above, low, mid)
        high = np.where(is_above, mid, high)
    return (low + high) / 2


def eigenvectors(matrix: Tridiagonal, values: np.ndarray) -> np.ndarray:
    """Return unit eigenvectors as columns for descending eigenvalues, by inverse iteration from seeded random starts."""
    vectors = np.random.default_rng(0).normal(size=(len(values), len(matrix.diagonal)))
    cluster_start = 0
    for i, (value, vector) in enumerate(zip(values, vectors)):
        if i and values[i - 1] - value > _CLUSTER_GAP * matrix.radius:
            cluster_start = i
        cluster_basis = vectors[cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            # Perturb the shift so that all directions of a repeated eigenvalue are amplified about equally.
            vector[:] = _solve_shifted(
                matrix, value + 16 * _EPSILON * matrix.radius, vector
            )
            # Orthogonalize twice: a single pass loses accuracy when most of the vector is projected out.
            for _ in range(2):
                vector -= cluster_basis @ vector @ cluster_basis
            vector /= np.linalg.norm(vector)
    return vectors.T.copy()


def _solve_shifted(matrix: Tridiagonal, shift: float, rhs: np.ndarray) -> list[float]:
    """Solve the shifted system by Gaussian elimination with partial pivoting.

    The system is nearly singular, so near-zero pivots are clamped to a small positive value.
    """
    diag = (matrix.diagonal - shift).tolist()
    off_diag = [*matrix.beside, 0.0]
    min_pivot = _EPSILON * matrix.radius

    def clamp_pivot(row: tuple) -> tuple:
        return row if abs(row[0]) >= min_pivot else (min_pivot, *row[1:])

    # Each row holds three coefficients starting at the current column, followed by its right-hand side.
    upper, row = [], (diag[0], off_diag[0], 0.0, rhs[0])
    for next_row in zip(off_diag, diag[1:], off_diag[1:], rhs[1:]):
        row, next_row = (
            (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
        )
        upper.append(row := clamp_pivot(row))
        factor = next_row[0] / row[0]
        row = (
            next_row[1] - factor * row[1],
            next_row[2] - factor * row[2],
            0.0,
            next_row[3] - factor * row[3],
        )
    solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, rhs_value in reversed(
        [*upper, clamp_pivot(row)]
    ):
        solution.append(
            (rhs_value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / pivot
        )
    return solution[:1:-1]
