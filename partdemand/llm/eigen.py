"""Symmetric eigendecomposition, computed in single precision and refined to double precision.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition" I and II (2018, 2019). Each iteration takes four matrix multiplications, and
convergence is quadratic. The update divides by eigenvalue gaps, so eigenvalues closer together than
the current error are clustered. Each cluster is shifted to zero to widen its relative gaps, then
solved separately.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# A single-precision estimate converges to double precision in two or three iterations.
_MAX_STEPS = 20


class Eigensystem(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and refinement statistics."""

    values: np.ndarray
    vectors: np.ndarray
    steps: int
    sub_solves: int


def refined_eigensystem(matrix: np.ndarray) -> Eigensystem:
    """Decompose a symmetric matrix. Each eigenvector's largest-magnitude entry is positive.

    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0.0)
    if not np.isfinite(scale):
        raise ValueError("The matrix has entries that are not finite.")
    if scale == 0:
        return Eigensystem(np.zeros(len(matrix)), np.eye(len(matrix)), 0, 0)
    # Scale the matrix to fit the float32 range.
    scaled = matrix / scale
    initial_vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors
    refined = refine(scaled, initial_vectors.astype(np.float64))
    return refined._replace(values=refined.values * scale)


def refine(matrix: np.ndarray, vectors: np.ndarray) -> Eigensystem:
    """Refine approximate eigenvectors until they converge to within rounding error."""
    size, norm = len(matrix), np.linalg.norm(matrix)
    tolerance = 8 * _EPSILON * np.sqrt(size)
    sub_solves = 0
    for step in range(_MAX_STEPS):
        ortho_error = np.eye(size) - vectors.T @ vectors
        rotated = _symmetrize(vectors.T @ matrix @ vectors)
        values = np.diag(rotated) / (1 - np.diag(ortho_error))
        residual = rotated - np.diag(values)
        if (
            np.abs(ortho_error).max() <= tolerance
            and np.abs(residual).max() <= tolerance * norm
        ):
            order = np.argsort(-values, kind="stable")
            return Eigensystem(
                values[order], _normalize_signs(vectors[:, order]), step, sub_solves
            )

        # A small gap produces a large correction, whose square is the next iteration's error.
        error = 2 * (np.linalg.norm(residual) + norm * np.linalg.norm(ortho_error))
        gap_threshold = max(error, np.sqrt(_EPSILON) * norm)
        gaps = values[None, :] - values[:, None]
        is_separated = np.abs(gaps) > gap_threshold
        correction = np.divide(
            rotated + values * ortho_error,
            gaps,
            out=ortho_error / 2,
            where=is_separated,
        )
        vectors = vectors + vectors @ correction

        for cluster in _cluster_eigenvalues(values, gap_threshold):
            basis = vectors[:, cluster]
            shift = values[cluster].mean()
            block = _symmetrize(basis.T @ (matrix @ basis - shift * basis))
            if np.abs(block - np.diag(np.diag(block))).max() > tolerance * norm / 4:
                vectors[:, cluster] = basis @ refined_eigensystem(block).vectors
                sub_solves += 1
    raise ArithmeticError(f"The eigenvectors did not settle in {_MAX_STEPS} steps.")


def _cluster_eigenvalues(values: np.ndarray, gap_threshold: float) -> list[np.ndarray]:
    """Return the indices of each cluster of two or more eigenvalues.

    Within a cluster, consecutive sorted values differ by at most `gap_threshold`.
    """
    order = np.argsort(values)
    clusters = np.split(
        order, np.flatnonzero(np.diff(values[order]) > gap_threshold) + 1
    )
    return [cluster for cluster in clusters if len(cluster) > 1]


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
    )
    return vectors * np.sign(largest)
