"""Sufficient statistics for linear regression with squared-error loss."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from yearling.models import LinearModel
from yearling.solvers import may_overflow

# A sum of squares this small relative to its terms is treated as round-off error.
_ROUNDOFF_TOLERANCE = 1e-15


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means and centred scatter matrix of the terms, with the label last.

    These determine the exact gradient and error of any linear model on the rows, and their size
    is independent of the row count. Moments of disjoint row sets can be merged with `+`. Centring
    avoids precision loss from large means and gives constant columns exactly zero scatter.

    This is the cheapest summary and is sufficient for gradient descent. Use a `Factor` when
    coefficients cancel on an extreme row, as they do at an exact optimum.
    """

    n: float
    mean: np.ndarray
    scatter: np.ndarray
    min_label: float

    @classmethod
    @may_overflow
    def of(cls, columns: np.ndarray, weights: np.ndarray | None = None) -> "Moments":
        """Compute moments from a matrix with one row per term, label last. Overwrites `columns`."""
        min_label = float(columns[-1].min())
        origin = columns[:, 0].copy()
        columns -= origin[:, np.newaxis]
        n = columns.shape[1] if weights is None else weights.sum()
        shifted_mean = (
            columns.sum(axis=1) if weights is None else columns @ weights
        ) / n
        columns -= shifted_mean[:, np.newaxis]
        if weights is not None:
            columns *= np.sqrt(weights)
        return cls(n, origin + shifted_mean, columns @ columns.T, min_label)

    @classmethod
    def empty(cls) -> "Moments":
        return cls(0, np.zeros(1), np.zeros((1, 1)), math.inf)

    @classmethod
    def from_vector(cls, vector: Sequence[float]) -> "Moments":
        values = np.asarray(vector, float)
        size = math.isqrt(len(values) - 2)
        scatter = values[2 + size :].reshape(size, size)
        return cls(float(values[0]), values[2 : 2 + size], scatter, float(values[1]))

    def to_vector(self) -> np.ndarray:
        """Serialize to a flat array of doubles for shuffling and storage."""
        return np.concatenate(
            [[self.n, self.min_label], self.mean, self.scatter.ravel()]
        )

    def __bool__(self) -> bool:
        return bool(self.n)

    @may_overflow
    def __add__(self, other: "Moments") -> "Moments":
        if not (self and other):
            return self or other
        n = self.n + other.n
        if not n:
            return EMPTY_MOMENTS
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        mean = self.mean + delta * (other.n / n)
        return Moments(n, mean, scatter, min(self.min_label, other.min_label))

    def __sub__(self, other: "Moments") -> "Moments":
        """Remove a subset of the rows. The resulting `min_label` is only a lower bound."""
        return self + replace(other, n=-other.n, scatter=-other.scatter)

    @property
    def n_rows(self) -> int:
        return round(self.n)

    @property
    def n_terms(self) -> int:
        return len(self.mean) - 1

    @property
    def mean_label(self) -> float:
        return float(self.mean[-1])

    def select(self, terms: Sequence[int]) -> "Moments":
        """Return the moments restricted to the given terms, in the given order."""
        if not self:
            return self
        indices = [*terms, self.n_terms]
        return replace(
            self,
            mean=self.mean[indices],
            scatter=self.scatter[np.ix_(indices, indices)],
        )

    @may_overflow
    def normal_equations(
        self, label_offset: float, intercept: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return mean(a @ a.T) and mean(y * a), for a = (terms, 1) and y = label - label_offset."""
        if not self:
            raise ValueError("cannot train on a table without rows")
        means = np.append(self.mean[:-1], 1.0)
        gram = np.pad(self.scatter[:-1, :-1] / self.n, (0, 1)) + np.outer(means, means)
        rhs = np.append(self.scatter[:-1, -1] / self.n, 0.0)
        rhs += means * (self.mean_label - label_offset)
        return (gram, rhs) if intercept else (gram[:-1, :-1], rhs[:-1])

    @may_overflow
    def rmse(self, model: LinearModel | None) -> float | None:
        """Return the RMSE of a model of the leading terms, or None if there is no model or data."""
        if model is None or not self:
            return None
        active_terms = np.flatnonzero(model.weights)
        moments = (
            self if len(active_terms) == self.n_terms else self.select(active_terms)
        )
        contrast = np.append(model.weights[active_terms], -1.0)
        bias = contrast @ moments.mean + model.intercept + model.label_offset
        scale = np.abs(contrast).max()
        contrast /= scale
        sum_squares = contrast @ moments.scatter @ contrast
        if (
            sum_squares
            < _ROUNDOFF_TOLERANCE
            * (np.abs(contrast) @ np.sqrt(np.abs(np.diag(moments.scatter)))) ** 2
        ):
            sum_squares = 0.0
        error = math.hypot(bias, scale * np.sqrt(sum_squares / self.n))
        # With finite weights, NaN can only come from overflow in the sum of squares.
        return math.inf if math.isnan(error) and math.isfinite(scale) else error

    def mean_model(self, label_offset: float = 0.0) -> LinearModel | None:
        """Return a baseline model that always predicts the mean label, or None if empty."""
        if not self:
            return None
        return LinearModel(
            np.zeros(self.n_terms), self.mean_label - label_offset, label_offset
        )


EMPTY_MOMENTS = Moments.empty()
