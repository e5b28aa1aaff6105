"""Compute the leading eigenvalues of a covariance matrix by spectrum slicing.

See Parlett, "The symmetric eigenvalue problem" (1980). By Sylvester's law of inertia, the LDL^T factors of a
matrix shifted by s have as many positive pivots as the matrix has eigenvalues above s.
"""

import math
from collections.abc import Callable

import numpy as np

EPSILON = np.finfo(float).eps
# An eigenvalue is treated as zero unless it exceeds the rounding error by this factor.
NOISE_MARGIN = 100
MAX_ITERATIONS = 300


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` of the largest positive eigenvalues, and their unit eigenvectors as rows.

    Repeated eigenvalues get orthogonal eigenvectors. Each vector's largest-magnitude entry is positive.
    """
    dim = len(covariance)
    scale = np.linalg.norm(covariance)
    values, vectors = [], np.zeros((0, dim))
    if scale > 0:
        matrix = covariance / scale
        tolerance = 4 * EPSILON * max(dim, 4)
        count_above = make_inertia_counter(matrix)
        for _ in range(min(count, count_above(NOISE_MARGIN * tolerance))):
            value, vector = _find_next_eigenpair(
                matrix, count_above, vectors, tolerance
            )
            values.append(scale * value)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(values), vectors


def make_inertia_counter(matrix: np.ndarray) -> Callable[[float], int]:
    """Return a function that counts the eigenvalues above a shift, for a symmetric matrix of roughly unit norm.

    The matrix is first tridiagonalized with Householder reflections. This preserves its eigenvalues, and the
    shifted LDL^T factorization then needs no pivoting and only one step per row.
    """
    diagonal = []
    off_diagonal_sq = [0.0]
    submatrix = matrix
    while len(submatrix):
        diagonal.append(float(submatrix[0, 0]))
        reflector = submatrix[1:, 0].copy()
        submatrix = submatrix[1:, 1:]
        off_diagonal_sq.append(float(reflector @ reflector))
        if off_diagonal_sq[-1] > EPSILON**4:
            reflector[0] += math.copysign(math.sqrt(off_diagonal_sq[-1]), reflector[0])
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = 2 * np.outer(
                reflector, product - (reflector @ product) * reflector
            )
            submatrix = submatrix - update - update.T

    def count_above(shift: float) -> int:
        pivot, num_positive = 1.0, 0
        for diag, off_diag_sq in zip(diagonal, off_diagonal_sq):
            pivot = diag - shift - off_diag_sq / (pivot or -(EPSILON**2))
            num_positive += pivot > 0
        return int(num_positive)

    return count_above


def _find_next_eigenpair(
    matrix: np.ndarray,
    count_above: Callable[[float], int],
    prev_vectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Isolate the next largest eigenvalue by bisection, then refine it by Rayleigh quotient iteration."""
    rank, low, high = len(prev_vectors) + 1, 0.0, 2.0

    def narrow_bracket(shift: float) -> tuple[float, float]:
        return (shift, high) if count_above(shift) >= rank else (low, shift)

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        return vector - prev_vectors @ vector @ prev_vectors

    while count_above(low) - count_above(high) > 1 and high - low > tolerance:
        low, high = narrow_bracket((low + high) / 2)

    vector, value, margin = (
        np.random.default_rng(rank).standard_normal(len(matrix)),
        math.inf,
        4 * rank * tolerance,
    )
    for iteration in range(1, MAX_ITERATIONS):
        # A Rayleigh quotient outside the bracket is converging to another eigenvalue, so fall back to bisection.
        shift = value if low < value < high else (low + high) / 2
        low, high = narrow_bracket(shift)
        vector = orthogonalize(
            orthogonalize(
                _solve_shifted(matrix, shift, vector, iteration * tolerance / 4)
            )
        )
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        has_converged = (
            np.linalg.norm(orthogonalize(matrix @ vector - value * vector)) <= tolerance
        )
        if has_converged and count_above(value + margin) < rank <= count_above(
            value - margin
        ):
            return value, vector
    raise ArithmeticError(f"Eigenvalue {rank} could not be certified.")


def _solve_shifted(
    matrix: np.ndarray, shift: float, vector: np.ndarray, perturbation: float
) -> np.ndarray:
    """Solve the shifted system, perturbing the shift to avoid singularity and treat repeated eigenvalues equally."""
    while True:
        shift += perturbation
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            continue
