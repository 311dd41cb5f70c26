"""Exact least-squares, ridge and lasso solvers that operate on a `Factor` of the training data."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from yearling.models import LinearModel
from yearling.solvers import may_overflow
from yearling.solvers.factor import Factor

# Lasso converges when no inactive feature's gradient exceeds the penalty by this relative margin.
_LASSO_TOLERANCE = 1e-9


class FitResult(NamedTuple):
    """A fitted model and the training RMSE of the exact, unrounded optimum.

    `whitening` has one column per identifiable direction of the fit. `whitening @ whitening.T`
    is the inverse of the penalised Gram matrix of (terms, 1).
    """

    model: LinearModel
    rmse: float
    whitening: np.ndarray

    @property
    def rank(self) -> int:
        return self.whitening.shape[1]

    @property
    def is_unique(self) -> bool:
        return self.rank == len(self.whitening)


class _PivotedQR:
    """Rank-revealing Householder QR decomposition of the selected columns.

    Each step pivots on the largest remaining entry, which preserves accuracy when row scales
    differ widely (Powell and Reid, 1969).
    """

    def __init__(self, rows: np.ndarray, columns: Sequence[int], tolerance: float):
        self.rows = rows.copy()
        self.pivots = []
        self.flat = list(columns)
        while self.flat and len(block := self.rows[len(self.pivots) :]):
            row, free_index = divmod(
                int(np.abs(block[:, self.flat]).argmax()), len(self.flat)
            )
            column = self.flat[free_index]
            if not abs(block[row, column]) > tolerance:
                break
            block[[0, row]] = block[[row, 0]]
            reflector = block[:, column] / block[0, column]
            reflector[0] += (norm := math.sqrt(reflector @ reflector))
            block -= np.outer(
                reflector / (norm * reflector[0]),
                np.einsum("i,ij->j", reflector, block),
            )
            block[1:, column] = 0.0
            self.pivots.append(self.flat.pop(free_index))
        self.rank = len(self.pivots)
        self.inverse = np.zeros((rows.shape[1] - 1, self.rank))
        self.inverse[self.pivots] = np.linalg.inv(self.rows[: self.rank, self.pivots])

    def flat_directions(self) -> np.ndarray:
        """Return a null-space basis: moving theta along any column changes no prediction."""
        basis = -self.inverse @ self.rows[: self.rank, self.flat]
        basis[self.flat, range(len(self.flat))] = 1.0
        return basis

    def minimum(self, linear_term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Minimise RSS / 2 + linear_term @ theta.

        Return theta and the residuals (label minus prediction) of the transformed rows.
        """
        residuals = self.rows[:, -1].copy()
        residuals[: self.rank] = linear_term @ self.inverse
        return self.inverse @ (self.rows[:, -1] - residuals)[: self.rank], residuals


def _shift_labels(train: Factor, label_offset: float) -> np.ndarray:
    """Return the rows with `label_offset` subtracted from the labels, or all NaN on overflow."""
    rows = train.rows * (1.0 if np.isfinite(train.rows).all() else np.nan)
    rows[:, -1] -= label_offset * rows[:, -2]
    return rows


@may_overflow
def _solve_penalised(
    train: Factor, penalties: np.ndarray, label_offset: float
) -> FitResult:
    """Minimise RSS + sum(penalties * theta^2), taking the minimum-norm solution if not unique."""
    n_params = len(penalties)
    penalty_rows = np.eye(n_params, n_params + 1) * np.sqrt(penalties)[:, np.newaxis]
    rows = np.vstack([_shift_labels(train, label_offset), penalty_rows[penalties > 0]])
    qr = _PivotedQR(
        rows, range(n_params), 0.0 if penalties[:-1].all() else train.negligible
    )
    theta, residuals = qr.minimum(np.zeros(n_params))
    if qr.flat:
        null_basis, _ = np.linalg.qr(qr.flat_directions())
        theta -= null_basis @ (null_basis.T @ theta)
    rss = np.maximum(residuals @ residuals - penalties @ theta**2, 0.0)
    if np.isnan(residuals).any():
        theta[:] = np.nan
    model = LinearModel.from_theta(theta, label_offset)
    return FitResult(model, math.sqrt(rss / train.n), qr.inverse)


def solve_ridge(train: Factor, reg: float, label_offset: float) -> FitResult:
    """Minimise the ridge descent objective, MSE + reg * ||theta||^2, with a penalised intercept."""
    return _solve_penalised(
        train, np.full(train.n_terms + 1, reg * train.n), label_offset
    )


def solve_centred_ridge(train: Factor, penalty: float) -> FitResult:
    """Minimise RSS + penalty * ||weights||^2, with an unpenalised intercept."""
    return _solve_penalised(train, np.append(np.full(train.n_terms, penalty), 0.0), 0.0)


def solve_least_squares(train: Factor, label_offset: float = 0.0) -> FitResult:
    """Solve ordinary least squares, taking the minimum-norm solution if not unique."""
    return _solve_penalised(train, np.zeros(train.n_terms + 1), label_offset)


def compute_standard_errors(train: Factor, fit: FitResult) -> np.ndarray | None:
    """Return the standard errors of the least-squares coefficients.

    Return None if the solution is not unique or has no residual degrees of freedom.
    """
    dof = train.n - fit.rank
    if not fit.is_unique or dof <= 0:
        return None
    return fit.rmse * math.sqrt(train.n / dof) * np.linalg.norm(fit.whitening, axis=1)


@may_overflow
def lasso(train: Factor, penalty: float, label_offset: float) -> FitResult:
    """Minimise MSE / 2 + penalty * sum(|weights|) with an active-set method.

    With the weight signs fixed, the problem is quadratic. Theta moves towards its minimum, and any
    weight that reaches zero leaves the active set. At the minimum, the inactive feature with the
    largest absolute gradient is added. This repeats until no such gradient exceeds the penalty.
    """
    rows = _shift_labels(train, label_offset)
    threshold = penalty * train.n
    (theta, signs), seen_signs = np.zeros((2, train.n_terms + 1)), set()
    while True:
        qr = _PivotedQR(rows, [*np.flatnonzero(signs), train.n_terms], train.negligible)
        target, residuals = qr.minimum(threshold * signs)
        direction, max_step = target - theta, 1.0
        if qr.flat:
            direction = qr.flat_directions()[:, 0]
            max_step = math.inf
            direction *= -np.sign(signs @ direction)
        shrinking = np.flatnonzero(signs * direction < 0)
        steps_to_zero = -theta[shrinking] / direction[shrinking]
        if steps_to_zero.min(initial=math.inf) < max_step:
            theta = theta + steps_to_zero.min() * direction
            theta[shrinking[steps_to_zero.argmin()]] = signs[
                shrinking[steps_to_zero.argmin()]
            ] = 0.0
            continue
        theta = target
        neg_gradient = np.where(signs == 0, residuals @ qr.rows[:, :-1], 0.0)[:-1]
        candidate = np.abs(neg_gradient).argmax()
        # Each iteration lowers the objective, so a sign pattern can only repeat due to round-off.
        if (
            not abs(neg_gradient[candidate]) > threshold * (1 + _LASSO_TOLERANCE)
            or signs.tobytes() in seen_signs
        ):
            rmse = math.sqrt(residuals @ residuals / train.n)
            return FitResult(
                LinearModel.from_theta(theta, label_offset), rmse, qr.inverse
            )
        seen_signs.add(signs.tobytes())
        signs[candidate] = np.sign(neg_gradient[candidate])
