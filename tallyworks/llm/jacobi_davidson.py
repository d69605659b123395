"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product
requires a full table scan, so products are batched across all active (unconverged) pairs:

1. Rayleigh-Ritz extracts the best approximations (value t, vector u) from the search subspace.
2. Leading pairs whose residual r = A u - t u is within rounding error are *locked* and removed
   from the subspace.
3. For the others, a few MINRES steps solve the correction equation P (A - t I) P z = -r, where P
   projects out the locked vectors and the current approximations.
4. The corrections z expand the subspace, which restarts from its leading Ritz vectors when full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyworks.errors import JobError

LinearOperator = Callable[[np.ndarray], np.ndarray]

INNER_STEPS = 2
MAX_BLOCKS = 16
MAX_ROUNDS = 500

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Extra pairs prevent the last requested pair from stagnating when eigenvalues are clustered.
# They reduce the number of table scans, which cost far more than multiplying extra columns.
_GUARD_PAIRS = 16
_INDEPENDENCE_TOLERANCE = 1e-10


def residual_tolerance(dimensions: int) -> float:
    """Return the residual attributable to rounding error, relative to the largest eigenvalue."""
    return 8 * _MACHINE_EPSILON * max(dimensions, 16) ** 0.5


def leading_eigenpairs(
    matmat: LinearOperator,
    dimensions: int,
    num_pairs: int,
    inner_steps: int = INNER_STEPS,
    max_blocks: int = MAX_BLOCKS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a positive semi-definite matrix and their eigenvectors.

    Eigenvectors are returned as unit-norm columns. ``matmat`` multiplies the matrix by a block of
    columns, and the search subspace holds at most ``max_blocks`` such blocks. Raises ``JobError``
    if the residuals do not converge to ``residual_tolerance``.
    """
    num_pairs, block_size = min(num_pairs, dimensions), num_pairs + _GUARD_PAIRS
    rng = np.random.default_rng(0)
    locked_values = np.empty(0)
    locked_vectors = np.empty((dimensions, 0))
    basis = products = locked_vectors
    corrections = rng.standard_normal((dimensions, block_size))
    for _ in range(MAX_ROUNDS):
        new_vectors = _orthonormalize_against(
            np.hstack([locked_vectors, basis]), corrections
        )
        if not new_vectors.size:
            # Only accumulated rounding error causes stagnation; restart with recomputed products.
            new_vectors = _orthonormalize_against(
                locked_vectors, np.hstack([basis, corrections])[:, :block_size]
            )
            basis = products = locked_vectors[:, :0]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmat(new_vectors)])
        ritz_values, basis, products = _rayleigh_ritz(basis, products)
        residuals = _project_out(locked_vectors, products - basis * ritz_values)
        tolerance = residual_tolerance(dimensions) * max(
            [abs(ritz_values[0]), *locked_values]
        )
        num_converged = int(
            np.cumprod(np.linalg.norm(residuals, axis=0) <= tolerance).sum()
        )
        locked_values = np.append(locked_values, ritz_values[:num_converged])
        locked_vectors = np.hstack([locked_vectors, basis[:, :num_converged]])
        retained = slice(num_converged, num_converged + (max_blocks - 1) * block_size)
        ritz_values = ritz_values[retained]
        basis = basis[:, retained]
        products = products[:, retained]

        top_idx = np.argsort(-locked_values, kind="stable")[:num_pairs]
        if (
            len(top_idx) == num_pairs
            and ritz_values.max(initial=-np.inf)
            <= locked_values[top_idx[-1]] + tolerance
        ):
            return locked_values[top_idx], locked_vectors[:, top_idx]
        corrections = rng.standard_normal((dimensions, block_size))
        if num_active := min(block_size, len(ritz_values)):
            deflation_basis = np.hstack([locked_vectors, basis[:, :num_active]])
            correction_op = _build_correction_operator(
                matmat, deflation_basis, ritz_values[:num_active]
            )
            rhs = -_project_out(
                deflation_basis,
                residuals[:, num_converged : num_converged + num_active],
            )
            corrections[:, :num_active] = minres(correction_op, rhs, inner_steps)
    raise JobError(
        f"only {len(locked_values)} of {num_pairs} eigenpairs reached double precision"
    )


def minres(matmat: LinearOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Solve one symmetric system per column, minimizing the residual in ``steps`` iterations.

    Implements MINRES (Paige and Saunders, 1975): Lanczos iteration with an incremental QR
    factorization of the tridiagonal matrix by Givens rotations.
    """
    signed_residual_norm = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, signed_residual_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(signed_residual_norm)
    cosine = prev_cosine = np.ones_like(signed_residual_norm)
    for _ in range(steps):
        next_lanczos = matmat(lanczos) - beta * prev_lanczos
        alpha = np.sum(lanczos * next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)
        next_beta *= next_beta > _INDEPENDENCE_TOLERANCE * np.hypot(alpha, beta)

        second_superdiag = prev_sine * beta
        superdiag = cosine * prev_cosine * beta + sine * alpha
        unrotated_diag = cosine * alpha - sine * prev_cosine * beta
        diag = np.hypot(unrotated_diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(unrotated_diag, diag)
        sine = _safe_divide(next_beta, diag)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, diag
        )
        solution = solution + cosine * signed_residual_norm * next_direction
        signed_residual_norm = -sine * signed_residual_norm
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _build_correction_operator(
    matmat: LinearOperator, deflation_basis: np.ndarray, shifts: np.ndarray
) -> LinearOperator:
    return lambda vectors: _project_out(
        deflation_basis, matmat(vectors) - shifts * vectors
    )


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors, and their matrix products."""
    projected = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormalize against ``basis`` with two Gram-Schmidt passes, dropping dependent vectors."""
    initial_rank = basis.shape[1]
    for vector in vectors.T:
        orthogonal = _project_out(basis, _project_out(basis, vector))
        if np.linalg.norm(orthogonal) > _INDEPENDENCE_TOLERANCE * np.linalg.norm(
            vector
        ):
            basis = np.column_stack([basis, orthogonal / np.linalg.norm(orthogonal)])
    return basis[:, initial_rank:]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is 0 (an already solved system)."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
