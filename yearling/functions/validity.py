"""Validation predicates for numeric values and arrays. They never return null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    coalesce,
    isnotnull,
    lit,
)

from yearling.functions import ColumnOrName


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def all_finite(values: ColumnOrName) -> Column:
    """Check that the array is non-empty and contains only finite values.

    Arrays with null elements are rejected because `array_contains` returns null for them when it
    finds no match. Unlike `forall`, these functions support whole-stage code generation.
    """
    is_bounded = (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    return coalesce(is_bounded, lit(False))


def is_vector(values: ColumnOrName, *allowed_lengths: int) -> Column:
    """Check that the array has one of the allowed lengths and contains only finite values."""
    return (
        isnotnull(values)
        & array_size(values).isin(*allowed_lengths)
        & all_finite(values)
    )
