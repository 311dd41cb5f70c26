"""Solvers that operate on fixed-size aggregates computed by Spark, never on individual rows."""

from collections.abc import Callable
from functools import wraps

import numpy as np


def may_overflow(function: Callable) -> Callable:
    """Suppress NumPy overflow and invalid-value warnings, since divergence is a valid result.

    NumPy's own `errstate` decorator cannot be serialised for Spark tasks.
    """

    @wraps(function)
    def wrapper(*args, **kwargs):
        with np.errstate(over="ignore", invalid="ignore"):
            return function(*args, **kwargs)

    return wrapper
