"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

The contour integral of ``(z - matrix) ** -1`` around an interval projects onto the eigenvectors whose eigenvalues
lie in it. Quadrature reduces the integral to a few complex shifted solves, and Rayleigh-Ritz extracts the eigenpairs
from the projected block. By Sylvester's law of inertia, the pivot signs of a shifted matrix give the number of
eigenvalues above the shift. These counts are used to choose the intervals and to verify that every eigenpair in an
interval has been found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error and are treated as zero.
MIN_SHARE = 1e-12
_PAIRS_PER_INTERVAL = 8
_N_NODES = 12
_PROJECTIONS_PER_WIDTH = 4
# Eigenvalues closer than this fraction of the trace stay in one interval so that their eigenvectors are orthogonal.
_MIN_WIDTH = 1e-5
_TINY_PIVOT = 1e-150


@dataclass(frozen=True)
class InertiaCounter:
    """Counts a symmetric matrix's eigenvalues using its tridiagonal form, in linear time per shift."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> InertiaCounter:
        """Tridiagonalize the matrix using Householder reflections."""
        work = matrix.copy()
        off_diagonal = np.zeros(len(matrix))
        for i in range(1, len(work)):
            reflector = work[i:, i - 1].copy()
            submatrix = work[i:, i:]
            off_diagonal[i] = np.linalg.norm(reflector)
            if off_diagonal[i] > _TINY_PIVOT:
                reflector[0] += np.copysign(off_diagonal[i], reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix -= update + update.T
        return cls(work.diagonal(), off_diagonal)

    def n_above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues above each shift, which equals the number of positive pivots."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diag, off_diag in zip(self.diagonal, self.beside):
            pivots = diag - shifts - off_diag**2 / pivots
            pivots[np.abs(pivots) < _TINY_PIVOT] = -_TINY_PIVOT
            counts += pivots > 0
        return counts

    def intervals(self, low: float, high: float) -> Iterator[tuple[float, float, int]]:
        """Yield ``(low, high, count)`` intervals in descending order, each with a few eigenvalues or one cluster."""
        (count,) = -np.diff(self.n_above(np.array([low, high])))
        # A contour that passes close to zero would also pick up zero-variance directions.
        if (
            count > _PAIRS_PER_INTERVAL or (count and high > 4 * low)
        ) and high - low > _MIN_WIDTH:
            split_point = self._clear_cut(low, high, count)
            yield from self.intervals(split_point, high)
            yield from self.intervals(low, split_point)
        elif count:
            yield low, high, int(count)

    def _clear_cut(self, low: float, high: float, count: int) -> float:
        """Return the midpoint of the widest eigenvalue gap found by a grid search over the interval's middle half."""
        grid = low + (high - low) * np.linspace(0.25, 0.75, 8 * count + 2)
        counts = self.n_above(grid)
        return float(grid[counts == np.bincount(counts).argmax()].mean())


def project_onto_eigenspace(
    matrix: np.ndarray, low: float, high: float, block: np.ndarray
) -> np.ndarray:
    """Approximately project ``block`` onto the interval's eigenspace (Gauss-Legendre on the upper semicircle)."""
    nodes, weights = np.polynomial.legendre.leggauss(_N_NODES)
    offsets = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    identity = np.eye(len(matrix))
    solutions = (
        np.linalg.solve(((low + high) / 2 + offset) * identity - matrix, block)
        for offset in offsets
    )
    return sum(
        (weight / 2 * offset * solution).real
        for weight, offset, solution in zip(weights, offsets, solutions)
    )


def _eigenpairs_in_interval(
    matrix: np.ndarray, low: float, high: float, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``count`` eigenpairs in an interval, reprojecting and enlarging the subspace until all converge."""
    size, rng = len(matrix), np.random.default_rng(0)
    tolerance = 16 * np.sqrt(size) * np.finfo(float).eps * np.linalg.norm(matrix)
    vectors = np.empty((size, 0))
    while (width := vectors.shape[1]) < size:
        vectors = np.hstack(
            [
                vectors,
                rng.normal(size=(size, min(max(width, 2 * count + 2), size - width))),
            ]
        )
        for _ in range(_PROJECTIONS_PER_WIDTH):
            basis = np.linalg.qr(project_onto_eigenspace(matrix, low, high, vectors))[0]
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ rotation
            has_converged = (
                np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
            )
            indices = np.flatnonzero(
                has_converged & (values > low - tolerance) & (values <= high)
            )
            if len(indices) >= count:
                return values[indices[::-1][:count]], vectors[:, indices[::-1][:count]]
    raise ArithmeticError(
        f"found fewer than the {count} eigenvalues that lie between {low} and {high}"
    )


def leading_eigenpairs(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Fewer pairs are returned if the rank is below ``n``.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    values = np.empty(0)
    vectors = np.empty((len(covariance), 0))
    trace = covariance.trace()
    if not trace > 0:
        return values, vectors
    matrix = covariance / trace
    for interval in InertiaCounter.of(matrix).intervals(MIN_SHARE, 1.5):
        new_values, new_vectors = _eigenpairs_in_interval(matrix, *interval)
        values = np.append(values, new_values)[:n]
        vectors = np.hstack([vectors, new_vectors])[:, :n]
        if len(values) == n:
            break
    return trace * values, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )
