"""Deterministic, hash-based splitting and sampling by row key.

Each key maps to a normalised hash: the first eight hex digits of MD5('<seed>:<key>') divided by
2**32. The value is independent of file layout, partitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    isnotnull,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from yearling.functions import ColumnOrName, as_column

SPLITS = ("train", "val", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SEED = 42

_HASH_RANGE = 2**32


def key_digest(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return the seeded MD5 hex digest of the key."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))


def digest_to_int(digest: ColumnOrName) -> Column:
    """Parse the first eight hex digits of the digest as an integer in [0, 2**32)."""
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def digest_below_fraction(digest: ColumnOrName, fraction: float) -> Column:
    """Check whether the normalised hash is below `fraction`.

    Hex digits sort in numeric order, so the digest is compared as a string without parsing it.
    """
    threshold = math.ceil(fraction * _HASH_RANGE)
    return (
        as_column(digest) < f"{threshold:08x}"
        if threshold < _HASH_RANGE
        else isnotnull(digest)
    )


def assign_split(
    digest: ColumnOrName, weights: Sequence[float] = SPLIT_WEIGHTS
) -> Column:
    """Assign 'train', 'val' or 'test' in proportion to `weights`, or null for a null digest.

    Pass `digest` as a column name: an expression would recompute the hash for each comparison.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"need three non-negative weights with a positive sum, got {weights}"
        )
    return (
        when(digest_below_fraction(digest, weights[0] / sum(weights)), "train")
        .when(digest_below_fraction(digest, sum(weights[:2]) / sum(weights)), "val")
        .when(isnotnull(digest), "test")
    )


def hash_bucket(num_buckets: int | Column, *keys: ColumnOrName) -> Column:
    """Return a fast, deterministic bucket id in [0, num_buckets) for distributing rows evenly."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def hash_fraction(*keys: ColumnOrName) -> Column:
    """Return a fast, deterministic hash that is uniform on [0, 1], for sampling."""
    return xxhash64(*keys) / 2.0**64 + 0.5
