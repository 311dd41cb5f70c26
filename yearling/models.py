"""Linear model and gradient descent settings."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Each song has 12 timbre features, or 90 in the wide feature set.
NUM_FEATURES = 12
WIDE_FEATURE_COUNT = 90
# Earliest release year, used as the label offset until the data's minimum is known.
FIRST_YEAR = 1922.0
TOLERANCE = 0.001

MODEL_COLUMNS = "weights array<double>, intercept double, label_offset double"
NULL_MODEL = (None, None, None)
SETTINGS_COLUMNS = "step double, max_iter int, reg double"


class LinearModel(NamedTuple):
    """Linear model that predicts the year as `weights·terms + intercept + label_offset`.

    The terms are a song's d features, followed by their d² ordered products if the model has
    d + d² weights. `label_offset` is the year corresponding to a raw model output of 0.
    """

    weights: np.ndarray
    intercept: float = 0.0
    label_offset: float = 0.0

    @classmethod
    def from_theta(cls, theta: np.ndarray, label_offset: float = 0.0) -> "LinearModel":
        """Create a model from `theta`, which holds the weights followed by the intercept."""
        return cls(theta[:-1], float(theta[-1]), label_offset)

    @classmethod
    def from_row(cls, row: Mapping) -> "LinearModel":
        """Create a model from a row with the `MODEL_COLUMNS` schema."""
        return cls(
            np.asarray(row["weights"], float), row["intercept"], row["label_offset"]
        )

    @property
    def theta(self) -> np.ndarray:
        return np.append(self.weights, self.intercept)


class RidgeSettings(NamedTuple):
    """Ridge hyperparameters: initial step size, max iterations, L2 penalty and tolerance.

    Gradient descent stops early once a step changes the coefficients by less than `tol` times
    their norm; `tol=0` disables early stopping.
    """

    step: float = 1.0
    max_iter: int = 500
    reg: float = 0.1
    tol: float = TOLERANCE


INITIAL_RIDGE_SETTINGS = RidgeSettings(reg=0.1)
LOW_REG_SETTINGS = RidgeSettings(reg=1e-10)


def count_terms(width: int, interactions: bool) -> int:
    """Return the number of weights in a model with `width` features."""
    return width + width * width if interactions else width
