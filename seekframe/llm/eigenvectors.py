"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselic and Hari, 1989).

Rotating the columns of a factor ``L`` leaves ``L @ L.T`` unchanged. Once the columns are orthogonal, their directions
are the eigenvectors of that product and their squared norms are its eigenvalues. Small eigenvalues keep their relative
accuracy even when others are very large, which matters when they are used as divisors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray, noise_floor: np.ndarray) -> np.ndarray:
    """Return ``L`` such that ``L @ L.T == matrix``, with as many columns as the matrix's rank.

    ``L`` is triangular in pivot order. Each pivot is the largest remaining diagonal entry. Entries at or below their
    ``noise_floor`` are treated as zero.
    """
    factor = np.zeros(matrix.shape)
    residual = matrix.diagonal().copy()
    for rank in range(len(matrix)):
        is_candidate = residual > noise_floor
        if not is_candidate.any():
            return factor[:, :rank]
        pivot = np.where(is_candidate, residual, 0).argmax()
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual[pivot]
        )
        factor[:, rank] = column * (residual > 0)
        residual -= factor[:, rank] ** 2
        residual[pivot] = 0
    return factor


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield all pairs of ``count`` indices in round-robin order, one batch of disjoint pairs per round."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        pairs = np.array([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < count]
        indices[1:] = np.roll(indices[1:], 1)


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all columns are orthogonal to within double precision."""
    columns = factor.T.copy()
    tolerance = 4 * np.sqrt(len(factor)) * np.finfo(np.float64).eps
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the rotations have not settled after {MAX_SWEEPS} sweeps")


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise disjoint column pairs in place using the smallest angle, and return the number of pairs rotated."""
    a, b = columns[left], columns[right]
    aa, bb, ab = (np.einsum("ij,ij->i", *pair) for pair in ((a, a), (b, b), (a, b)))
    to_rotate = np.flatnonzero(abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb))
    cot_2theta = ((bb - aa)[to_rotate] / (2 * ab[to_rotate]))[:, None]
    tan_theta = np.copysign(1, cot_2theta) / (abs(cot_2theta) + np.hypot(1, cot_2theta))
    cos_theta = 1 / np.hypot(1, tan_theta)
    columns[left[to_rotate]] = cos_theta * (a[to_rotate] - tan_theta * b[to_rotate])
    columns[right[to_rotate]] = cos_theta * (b[to_rotate] + tan_theta * a[to_rotate])
    return len(to_rotate)


def compute_eigenpairs(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter, noise_floor))
    eigenvalues = np.square(columns).sum(axis=0)
    signs = np.where(
        columns.max(axis=0, initial=0) >= -columns.min(axis=0, initial=0), 1, -1
    )
    order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[order], (signs * columns / np.sqrt(eigenvalues))[:, order]
