"""Gradient descent on squared error, with 1/sqrt(t) step size decay."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from yearling.models import RidgeSettings
from yearling.solvers import may_overflow

DIVERGENCE_THRESHOLD = 1e12
PLAIN_ITERATIONS = 50

# `descend_by_products` stops when the displacement along the newest basis vector is at most this
# fraction of the norm of theta.
_RELATIVE_TOLERANCE = 1e-10

VectorMap = Callable[[np.ndarray], np.ndarray]


class DescentResult(NamedTuple):
    """Final solver state. `diverged` means the norm of theta exceeded `DIVERGENCE_THRESHOLD`."""

    theta: np.ndarray
    iterations: int
    diverged: bool


def init_ridge_coefficients(n_terms: int) -> np.ndarray:
    """Return the initial ridge coefficients: zero weights and an intercept of one."""
    return np.append(np.zeros(n_terms), 1.0)


@may_overflow
def descend(
    gradient: VectorMap, start: np.ndarray, settings: RidgeSettings
) -> DescentResult:
    """Iterate until convergence, divergence or `max_iter`. `gradient` must include the penalty."""
    theta = start
    for t in range(1, settings.max_iter + 1):
        update = gradient(theta) * (settings.step / math.sqrt(t))
        theta = theta - update
        norm = math.sqrt(theta @ theta)
        if not norm <= DIVERGENCE_THRESHOLD:
            return DescentResult(theta, t, True)
        if t >= 2 and math.sqrt(update @ update) < settings.tol * max(norm, 1.0):
            return DescentResult(theta, t, False)
    return DescentResult(theta, settings.max_iter, False)


def run_ridge_descent(
    gram: np.ndarray, target: np.ndarray, settings: RidgeSettings
) -> DescentResult:
    """Run ridge descent given mean(a a^T) and mean(y a), penalising the intercept like a weight."""
    penalised_gram = gram + settings.reg * np.eye(len(gram))
    return descend(
        lambda theta: penalised_gram @ theta - target,
        init_ridge_coefficients(len(gram) - 1),
        settings,
    )


@may_overflow
def fixed_descent(
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    start: np.ndarray,
    reg: float = 0.0,
) -> list[np.ndarray]:
    """Take one 1/sqrt(t) step per (gram, target) batch; return all iterates, including `start`."""
    iterates = [start]
    for t, (gram, target) in enumerate(batches, 1):
        theta = iterates[-1]
        iterates.append(theta - (gram @ theta - target + reg * theta) / math.sqrt(t))
    return iterates


@may_overflow
def descend_by_products(
    gram_times: VectorMap,
    first_gradient: np.ndarray,
    start: np.ndarray,
    settings: RidgeSettings,
) -> DescentResult:
    """Run matrix-free ridge descent, for Gram matrices too large to materialise.

    All iterates lie in `start` plus the Krylov subspace of the first gradient. Each matrix-vector
    product costs one scan and adds one vector to an orthonormal basis of that subspace (Arnoldi
    iteration). The full descent is then rerun in basis coordinates. This stops once the newest
    basis vector no longer contributes: typically after a dozen scans, and never after more than
    plain descent would take. `first_gradient` and `gram_times` exclude the penalty.
    """
    gradient = first_gradient + settings.reg * start
    grad_norm = np.linalg.norm(gradient)
    basis = (gradient / grad_norm if grad_norm else gradient)[np.newaxis]
    hessenberg = np.zeros((1, 1))
    while True:
        displacement, result = _run_subspace_descent(
            basis, hessenberg, grad_norm, start, settings
        )
        is_exact = result.iterations <= len(basis)
        if is_exact or abs(displacement[-1]) <= _RELATIVE_TOLERANCE * np.linalg.norm(
            result.theta
        ):
            return result._replace(theta=start + displacement @ basis)
        next_vector = gram_times(basis[-1]) + settings.reg * basis[-1]
        hessenberg = np.pad(hessenberg, (0, 1))
        # A second Gram-Schmidt pass restores the orthogonality lost to rounding error.
        for _ in range(2):
            projections = basis @ next_vector
            next_vector = next_vector - projections @ basis
            hessenberg[:-1, -2] += projections
        norm = hessenberg[-1, -2] = np.linalg.norm(next_vector)
        basis = np.vstack([basis, next_vector / norm if norm else next_vector])


def _run_subspace_descent(
    basis: np.ndarray,
    hessenberg: np.ndarray,
    grad_norm: float,
    start: np.ndarray,
    settings: RidgeSettings,
) -> tuple[np.ndarray, DescentResult]:
    """Run descent in basis coordinates. An extra fixed coordinate preserves the norm of theta."""
    start_coords = basis @ start
    initial_theta = np.append(
        start_coords, np.linalg.norm(start - start_coords @ basis)
    )
    hessian = np.pad(hessenberg, (0, 1))
    initial_grad = grad_norm * np.eye(len(initial_theta))[0]
    result = descend(
        lambda theta: initial_grad + hessian @ (theta - initial_theta),
        initial_theta,
        settings,
    )
    return (result.theta - initial_theta)[:-1], result
