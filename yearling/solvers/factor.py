"""Compact QR factors that summarise any number of rows in a least-squares problem.

Forming cross products squares the ratio between extreme and typical values, so a single song with
features in the millions would cause all others to be lost to rounding error. Orthogonal
transformations avoid this loss of precision.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from yearling.models import LinearModel
from yearling.solvers import may_overflow

# Width of a magnitude bucket, in powers of two. Rows are only combined within a bucket.
_SIZE_CLASS_BITS = 10
# Values below this fraction of a typical column norm are treated as zero.
_RANK_TOLERANCE = 1e-11
_HEADER_SIZE = 5


@dataclass(frozen=True, eq=False)
class Factor:
    """A compressed form of the n-row matrix (terms, 1, label) with the same cross products.

    `rows` holds the R of a QR factorisation for each magnitude bucket, so it does not grow with n.
    Factors of disjoint rows can be merged with `+`. A row's magnitude is the largest absolute value
    among its terms and 1; `log_sizes` sums the log magnitudes and `largest` is the maximum magnitude.
    """

    n: float
    rows: np.ndarray
    min_label: float = math.inf
    log_sizes: float = 0.0
    largest: float = 1.0

    @classmethod
    @may_overflow
    def of(cls, columns: np.ndarray, weights: np.ndarray | None = None) -> "Factor":
        """Build a factor from an array with one row per term and a final row of labels."""
        sample_weights = np.ones(columns.shape[1]) if weights is None else weights
        rows = np.insert(columns, -1, 1.0, axis=0).T
        magnitudes = np.abs(rows[:, :-1]).max(axis=1)
        if weights is not None:
            rows *= np.sqrt(weights)[:, np.newaxis]
        log_sizes = sample_weights @ np.log(magnitudes)
        return cls(
            sample_weights.sum(),
            compress_rows(rows),
            float(columns[-1].min()),
            log_sizes,
            magnitudes.max(),
        )

    @classmethod
    def empty(cls) -> "Factor":
        return cls(0, np.zeros((0, 2)))

    @classmethod
    def from_vector(cls, vector: Sequence[float]) -> "Factor":
        n, width, *stats = map(float, vector[:_HEADER_SIZE])
        return cls(n, np.asarray(vector[_HEADER_SIZE:]).reshape(-1, int(width)), *stats)

    def to_vector(self) -> np.ndarray:
        header = (
            self.n,
            self.rows.shape[1],
            self.min_label,
            self.log_sizes,
            self.largest,
        )
        return np.concatenate([header, self.rows.ravel()])

    def __bool__(self) -> bool:
        return bool(self.n)

    def __add__(self, other: "Factor") -> "Factor":
        if not (self and other):
            return self or other
        return Factor(
            self.n + other.n,
            compress_rows(np.vstack([self.rows, other.rows])),
            min(self.min_label, other.min_label),
            self.log_sizes + other.log_sizes,
            max(self.largest, other.largest),
        )

    @property
    def n_rows(self) -> int:
        return round(self.n)

    @property
    def n_terms(self) -> int:
        return self.rows.shape[1] - 2

    @property
    def negligible(self) -> float:
        """The threshold for treating entries as rounding error, robust to a few outlier rows."""
        return _RANK_TOLERANCE * math.sqrt(self.n) * math.exp(self.log_sizes / self.n)

    def weighted(self, weight: float) -> "Factor":
        """Return the factor with every sample weight multiplied by `weight`."""
        rows = self.rows * math.sqrt(weight)
        return replace(
            self, n=self.n * weight, rows=rows, log_sizes=self.log_sizes * weight
        )

    def select(self, terms: Sequence[int]) -> "Factor":
        """Return the factor restricted to `terms`, in the given order."""
        return replace(self, rows=self.rows[:, [*terms, -2, -1]]) if self else self

    def along(self, axes: np.ndarray) -> "Factor":
        """Return the factor with its terms projected onto the columns of `axes`."""
        return replace(
            self, rows=np.hstack([self.rows[:, :-2] @ axes, self.rows[:, -2:]])
        )

    def centred_terms(self) -> np.ndarray:
        """Return rows with the same cross products as the mean-centred terms."""
        terms = self.rows[:, :-2]
        intercept_col = self.rows[:, -2]
        return terms - np.outer(intercept_col, intercept_col @ terms / self.n)

    @may_overflow
    def residuals(self, model: LinearModel) -> np.ndarray:
        """Return values with the same sum of squares as the errors of a model of the leading terms."""
        active_terms = np.flatnonzero(model.weights)
        coefficients = np.append(
            model.weights[active_terms], [model.intercept + model.label_offset, -1.0]
        )
        return self.rows[:, [*active_terms, -2, -1]] @ coefficients

    def rmse(self, model: LinearModel | None) -> float | None:
        """Return the RMSE of a model of the leading terms, or None if there is no model or data."""
        if model is None or not self:
            return None
        error = math.hypot(*self.residuals(model)) / math.sqrt(self.n)
        # With finite weights, NaN can only come from terms that overflowed.
        return (
            math.inf if math.isnan(error) and np.isfinite(model.theta).all() else error
        )


def compress_rows(rows: np.ndarray) -> np.ndarray:
    """Compress each magnitude bucket to at most one row per column, preserving cross products.

    Overflowed terms are flagged in a final sentinel row so they do not corrupt the other terms.
    """
    if len(rows) <= rows.shape[1]:
        return rows
    magnitudes = np.abs(rows[:, :-1]).max(axis=1)
    if not np.isfinite(magnitudes).all():
        non_finite = ~np.isfinite(rows)
        return np.vstack(
            [
                compress_rows(np.where(non_finite, 0, rows)),
                np.where(non_finite.any(axis=0), np.inf, 0),
            ]
        )
    buckets = np.maximum(np.frexp(magnitudes)[1], 0) // _SIZE_CLASS_BITS
    blocks = (
        [rows[buckets == bucket] for bucket in np.unique(buckets)]
        if np.ptp(buckets)
        else [rows]
    )
    return np.vstack([np.linalg.qr(block, "r") for block in blocks])
