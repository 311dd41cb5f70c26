"""Least squares in 150-digit arithmetic to avoid precision loss when squaring large values."""

from decimal import Decimal, localcontext

import numpy as np


def high_precision_context():
    return localcontext(prec=150)


def to_decimals(values) -> np.ndarray:
    return np.vectorize(Decimal, otypes=[object])(np.asarray(values, float))


def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite linear system by Gauss-Jordan elimination."""
    augmented = np.column_stack([matrix, rhs])
    for pivot in range(len(augmented)):
        row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], row)
        augmented[pivot] = row
    return augmented[:, len(augmented) :].reshape(rhs.shape)


def solve_ridge(a: np.ndarray, y: np.ndarray, penalties=0.0) -> np.ndarray:
    """Return the θ that minimises Σ(θ·a − y)² + Σ penalty·θ²."""
    return solve(a.T @ a + to_decimals(np.eye(a.shape[1]) * penalties), y @ a)


def rmse(errors: np.ndarray) -> float:
    return float((errors @ errors / len(errors)).sqrt())
