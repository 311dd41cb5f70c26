"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, sqrt

from yearling.functions import ColumnOrName, as_column

# Compare errors at this many decimal places so that floating-point noise never breaks a tie.
TIE_DECIMALS = 9


def residual(
    label: ColumnOrName = "label", prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the signed error in years: prediction minus label."""
    return as_column(prediction) - as_column(label)


def square(value: ColumnOrName) -> Column:
    column = as_column(value)
    return column * column


def root_mean_square(value: ColumnOrName) -> Column:
    """Aggregate to the root mean square (divisor n). Returns null for empty input."""
    return sqrt(avg(square(value)))
