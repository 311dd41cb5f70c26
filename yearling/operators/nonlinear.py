"""A nonlinear challenger model: a network with one hidden layer of fixed random weights.

Each hidden unit combines all features, so the network captures interactions implicitly. Only the
output layer is trained, using ridge regression. Training therefore takes two scans, one to
standardise and one to fit, regardless of how many penalties are evaluated.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from yearling.functions.splits import SEED
from yearling.models import LinearModel
from yearling.operators.batches import to_feature_matrix
from yearling.operators.grouping import hash_sample
from yearling.operators.summaries import moments_by_groupings
from yearling.solvers.moments import Moments
from yearling.sources.frames import create_small_df

HIDDEN_UNITS = 192
OUTPUT_REGS = (1e-8, 1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1)

# Standard deviation of a hidden unit's input. Small values keep the nonlinearity mild, which
# favours two- and three-way interactions over higher orders.
_INPUT_SCALE = 0.3
# Ridge penalty, relative to the sum of squared errors, used when there are no validation rows.
_DEFAULT_PENALTY = 0.1
# Number of songs sampled to estimate the quartiles for feature scaling.
_SCALING_SAMPLE_SIZE = 5_000
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


class YearNetwork(NamedTuple):
    """A fitted network. `hidden` has one row per unit: its raw feature weights, then its bias."""

    hidden: np.ndarray
    output: LinearModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the predicted calendar year to scorable rows as `prediction`."""
        hidden, (weights, intercept, _) = self

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(
                weights @ _activations(hidden, to_feature_matrix(features).T)
                + intercept
            )

        return df.withColumn("prediction", predict("features"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the network to a single-row DataFrame."""
        row = self.hidden.tolist(), self.output.weights, self.output.intercept
        schema = "hidden array<array<double>>, weights array<double>, intercept double"
        return create_small_df(spark, [row], schema)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "YearNetwork":
        row = model_df.first()
        return cls(
            np.array(row.hidden), LinearModel(np.array(row.weights), row.intercept)
        )


def _activations(hidden: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Apply the sigmoid z / sqrt(1 + z^2), which is cheaper than tanh, to each unit's input."""
    inputs = hidden[:, :-1] @ features
    inputs += hidden[:, -1:]
    with np.errstate(over="ignore"):
        denominator = np.square(inputs)
    denominator += 1.0
    inputs /= np.sqrt(denominator, out=denominator)
    return inputs


def _compute_robust_scaling(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each feature's centre and scale from the quartiles of its distinct values."""
    quartiles = [
        np.percentile(np.unique(values), [25, 50, 75]) for values in features.T
    ]
    q1, median, q3 = np.transpose(quartiles)
    return median, np.where(q3 > q1, (q3 - q1) / _NORMAL_IQR, np.inf)


def _fit_output_layer(moments: Moments, penalty: float) -> LinearModel:
    """Fit ridge regression with an unpenalised intercept.

    Activations are bounded, so solving from moments is accurate enough.
    """
    penalised_scatter = moments.scatter[:-1, :-1] + penalty * np.eye(moments.n_terms)
    weights = np.linalg.solve(penalised_scatter, moments.scatter[:-1, -1])
    return LinearModel(weights, float(moments.mean_label - moments.mean[:-1] @ weights))


def fit_year_network(
    df: DataFrame, n_units: int = HIDDEN_UNITS, seed: int = SEED
) -> YearNetwork | None:
    """Fit on the training split and tune the penalty on the validation split.

    Returns None if there are no training rows.
    """
    train_df = df.filter(col("split") == "train").select("features")
    sample = hash_sample(train_df, "features", _SCALING_SAMPLE_SIZE)
    if not len(sample):
        return None
    centre, scale = _compute_robust_scaling(to_feature_matrix(sample["features"]))
    rng = np.random.default_rng(seed)
    weights = rng.normal(
        scale=_INPUT_SCALE / np.sqrt(len(centre)), size=(n_units, len(centre))
    )
    weights /= scale
    hidden = np.column_stack([weights, rng.uniform(-1, 1, n_units) - weights @ centre])

    train_val_df = df.filter(col("split") != "test")
    (moments_by_split,) = moments_by_groupings(
        train_val_df, ["split"], lambda features: _activations(hidden, features)
    )
    train_moments = moments_by_split["train"]
    val_moments = moments_by_split["val"]
    if not val_moments:
        return YearNetwork(hidden, _fit_output_layer(train_moments, _DEFAULT_PENALTY))
    candidates = (
        _fit_output_layer(train_moments, reg * train_moments.n) for reg in OUTPUT_REGS
    )
    return YearNetwork(hidden, min(candidates, key=val_moments.rmse))
