"""Compute the leading eigenvalues and eigenvectors of a symmetric matrix without computing its full spectrum.

Householder reflections reduce the matrix to tridiagonal form. Eigenvalues are then found by bisection on Sturm counts,
and eigenvectors by inverse iteration. See Golub and Van Loan, "Matrix Computations", sections 8.3 and 8.4.
"""

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Inverse iteration needs explicit reorthogonalisation when eigenvalues are closer than this fraction of the norm.
_CLUSTER_GAP = 1e-3
_ITERATIONS = 5


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix. ``beside`` is the off-diagonal, one element shorter than ``diagonal``."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def radius(self) -> float:
        """An upper bound on the spectral radius."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
        min_pivot = (EPSILON**2) * self.radius
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for entry, off_diagonal in zip(
            self.diagonal, np.append(0, self.beside), strict=True
        ):
            pivots = entry - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the top ``count`` eigenvalues, descending. Bisects all intervals together to machine precision."""
        indices = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.radius)
        high = np.full(count, 2 * self.radius)
        while (
            high - low > 2 * EPSILON * np.maximum(np.abs(high), EPSILON * self.radius)
        ).any():
            midpoint = (low + high) / 2
            is_too_high = self.count_below(midpoint) > indices
            low = np.where(is_too_high, low, midpoint)
            high = np.where(is_too_high, midpoint, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows for the descending ``eigenvalues``, orthogonalised within each cluster."""
        vectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        cluster_start = 0
        for i, (eigenvalue, vector) in enumerate(
            zip(eigenvalues, vectors, strict=True)
        ):
            if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * self.radius:
                cluster_start = i
            cluster = vectors[cluster_start:i]
            for _ in range(_ITERATIONS):
                vector[:] = self.solve_shifted(eigenvalue, vector)
                # Run Gram-Schmidt twice to remove the cancellation error left by the first pass.
                vector -= cluster @ vector @ cluster
                vector -= cluster @ vector @ cluster
                vector /= np.linalg.norm(vector)
        return vectors

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting. It is singular by design, so near-zero pivots are clamped."""
        size = len(self.diagonal)
        min_pivot = EPSILON * self.radius
        diagonal = self.diagonal - shift
        off_diagonal = np.append(self.beside, 0)
        # Each row holds three coefficients, starting at the pivot column, followed by its right-hand side.
        upper_rows = []
        row = np.array([diagonal[0], off_diagonal[0], 0, rhs[0]])
        for i in range(1, size + 1):
            next_row = (
                np.array([off_diagonal[i - 1], diagonal[i], off_diagonal[i], rhs[i]])
                if i < size
                else np.zeros(4)
            )
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            row[0] = np.copysign(max(abs(row[0]), min_pivot), row[0])
            upper_rows.append(row)
            reduced_row = next_row - next_row[0] / row[0] * row
            row = np.array([reduced_row[1], reduced_row[2], 0, reduced_row[3]])

        solution = np.zeros(size + 2)
        for i, (pivot, upper1, upper2, value) in reversed(list(enumerate(upper_rows))):
            solution[i] = (
                value - upper1 * solution[i + 1] - upper2 * solution[i + 2]
            ) / pivot
        return solution[:size]


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors, each over the coordinates it affects."""
    reduced = matrix.astype(np.float64)
    reflectors = []
    for column in range(len(matrix) - 2):
        reflector = reduced[column + 1 :, column].copy()
        submatrix = reduced[column + 1 :, column + 1 :]
        off_diagonal = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= off_diagonal
        if max_abs := np.abs(reflector).max():
            reflector /= max_abs
            reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        product -= (reflector @ product) * reflector
        submatrix -= (
            2 * np.column_stack([reflector, product]) @ np.vstack([product, reflector])
        )
        reduced[column + 1, column] = off_diagonal
        reflectors.append(reflector)
    return Tridiagonal(np.diag(reduced), np.diag(reduced, -1)), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, len(matrix))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reversed(reflectors):
        submatrix = vectors[:, -len(reflector) :]
        submatrix -= 2 * np.outer(submatrix @ reflector, reflector)
    signs = np.sign(vectors[np.arange(count), np.abs(vectors).argmax(axis=1)])
    return eigenvalues * scale, vectors * signs[:, None]
