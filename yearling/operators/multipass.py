"""Multi-pass training for models with too many terms to fit from moments, or a non-squared loss.

`theta` holds the weights followed by the intercept. Labels are shifted by the blocks' label offset.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from yearling.models import RidgeSettings, count_terms
from yearling.operators.blocks import PointBlocks
from yearling.solvers import may_overflow
from yearling.solvers.descent import (
    DescentResult,
    descend_by_products,
    init_ridge_coefficients,
)
from yearling.solvers.optimum import FitResult

# Newton's method stops once the predicted decrease falls below this fraction of the loss.
_NEWTON_TOLERANCE = 1e-12
_MAX_NEWTON_SCANS = 500
_MIN_DAMPING = 1e-9


def _predict(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Predict each row, evaluating interactions as x^T W x to avoid materializing them."""
    n_features = x.shape[1]
    predictions = x @ theta[:n_features] + theta[-1]
    if len(theta) > n_features + 1:
        predictions += np.einsum(
            "ij,ij->i", x @ theta[n_features:-1].reshape(n_features, n_features), x
        )
    return predictions


@may_overflow
def _gradient(
    theta: np.ndarray, label_share: float, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute A^T (A theta - label_share * y), where A is the design matrix.

    This is the gradient when `label_share` is 1, and the Gram matrix times `theta` when it is 0.
    """
    residuals = _predict(theta, x) - label_share * y
    interaction_gradient = (
        ((x.T * residuals) @ x).ravel() if len(theta) > x.shape[1] + 1 else []
    )
    return np.concatenate([residuals @ x, interaction_gradient, [residuals.sum()]])


def _sum_squared_errors(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.square(_predict(theta, x) - y).sum(keepdims=True)


def fit_ridge_multipass(
    blocks: PointBlocks, settings: RidgeSettings, interactions: bool
) -> DescentResult:
    """Run ridge gradient descent on the training blocks, with network I/O linear in term count."""
    initial_theta = init_ridge_coefficients(count_terms(blocks.width, interactions))

    def multiply_by_gram(vector: np.ndarray) -> np.ndarray:
        return blocks.mean("train", partial(_gradient, vector, 0.0))

    initial_gradient = blocks.mean("train", partial(_gradient, initial_theta, 1.0))
    return descend_by_products(
        multiply_by_gram, initial_gradient, initial_theta, settings
    )


def compute_block_rmse(
    blocks: PointBlocks, split: str, theta: np.ndarray
) -> float | None:
    if split not in blocks.n_rows:
        return None
    return math.sqrt(blocks.mean(split, partial(_sum_squared_errors, theta))[0])


class _HuberState(NamedTuple):
    """The mean Huber loss at `theta`, its gradient, and the inlier and outlier curvatures."""

    theta: np.ndarray
    loss: float
    gradient: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray


def _huber_sums(
    theta: np.ndarray,
    whitening: np.ndarray,
    threshold: float,
    x: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    residuals = _predict(theta, x) - y
    whitened = x @ whitening[:-1] + whitening[-1]
    clipped = np.clip(residuals, -threshold, threshold)
    is_outlier = clipped != residuals
    inliers = whitened[~is_outlier]
    outliers = (
        whitened[is_outlier]
        * np.sqrt(clipped[is_outlier] / residuals[is_outlier])[:, np.newaxis]
    )
    curvatures = (inliers.T @ inliers).ravel(), (outliers.T @ outliers).ravel()
    return np.concatenate(
        [[clipped @ (residuals - clipped / 2)], clipped @ whitened, *curvatures]
    )


def fit_huber_multipass(
    blocks: PointBlocks, least_squares_fit: FitResult, threshold: float
) -> tuple[np.ndarray, float]:
    """Minimize the mean Huber loss on the training blocks and return `theta` and the loss.

    Runs Newton's method from the least-squares fit, one scan per step, in that fit's whitened
    coordinates so that no row has extreme values. Outliers contribute nothing to the Hessian, so
    their iteratively reweighted least squares (IRLS) curvature is used as a damping term. Damping
    increases after a rejected step; at 1, the step is a full IRLS step and guarantees descent.
    """
    whitening = least_squares_fit.whitening
    rank = least_squares_fit.rank

    def evaluate(theta: np.ndarray) -> _HuberState:
        stats = blocks.mean("train", partial(_huber_sums, theta, whitening, threshold))
        curvatures = stats[rank + 1 :].reshape(2, rank, rank)
        return _HuberState(theta, float(stats[0]), stats[1 : rank + 1], *curvatures)

    loss_floor = _NEWTON_TOLERANCE * threshold**2
    best = evaluate(least_squares_fit.model.theta)
    damping = 1e-3
    for _ in range(_MAX_NEWTON_SCANS):
        step = np.linalg.lstsq(best.inliers + damping * best.outliers, best.gradient)[0]
        if best.gradient @ step <= _NEWTON_TOLERANCE * max(best.loss, loss_floor):
            return best.theta, best.loss
        candidate = evaluate(best.theta - whitening @ step)
        if candidate.loss < best.loss:
            best = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 4, 1.0)
        else:
            return best.theta, best.loss
    raise RuntimeError(f"the robust fit did not converge in {_MAX_NEWTON_SCANS} scans")
