"""Exact k-nearest-neighbour search between two blocks of vectors within a single task."""

import math

import numpy as np

from yearling.solvers import may_overflow

# Coordinates are clipped to this magnitude during candidate selection so squares cannot overflow.
SENTINEL_DISTANCE = 1e100

_DISTANCES_PER_BLOCK = 2**17


def smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the unordered indices of up to `count` smallest values in each row."""
    if count >= values.shape[1]:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    if count == 1:
        return values.argmin(axis=1, keepdims=True)
    group_size = math.isqrt(values.shape[1] // (2 * count))
    if group_size < 3:
        return values.argpartition(count - 1, axis=1)[:, :count].copy()
    # `min` is far cheaper than `argpartition`, so prune by group first. Only the `count`
    # groups with the lowest minima can contain the smallest values.
    n_groups, remainder = divmod(values.shape[1], group_size)
    minima = (
        values[:, remainder:].reshape(len(values), group_size, n_groups).min(axis=1)
    )
    member_indices = smallest_k_indices(minima, count)[:, :, np.newaxis] + np.arange(
        remainder, values.shape[1], n_groups
    )
    candidates = np.hstack(
        [
            member_indices.reshape(len(values), -1),
            np.tile(np.arange(remainder), (len(values), 1)),
        ]
    )
    selected = np.take_along_axis(values, candidates, axis=1).argpartition(
        count - 1, axis=1
    )[:, :count]
    return np.take_along_axis(candidates, selected, axis=1)


def nearest_k_indices(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the unordered indices of up to `count` vectors nearest to each query."""
    origin = np.sort(vectors[:15], axis=0)[min(len(vectors), 15) // 2].clip(
        -SENTINEL_DISTANCE, SENTINEL_DISTANCE
    )
    q = queries.clip(-SENTINEL_DISTANCE, SENTINEL_DISTANCE) - origin
    v = vectors.clip(-SENTINEL_DISTANCE, SENTINEL_DISTANCE) - origin
    # ||q - v||^2 - ||q||^2 = (q, 1) @ (-2v, ||v||^2), which is a single matrix product.
    left = np.column_stack([q, np.ones(len(q))])
    right = np.column_stack([-2 * v, np.einsum("ij,ij->i", v, v)]).T
    block_size = max(16, _DISTANCES_PER_BLOCK // len(vectors))
    blocks = (
        left[start : start + block_size] @ right
        for start in range(0, len(left), block_size)
    )
    return np.vstack([smallest_k_indices(block, count) for block in blocks])


@may_overflow
def ranked_nearest(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `nearest_k_indices` and the matching distances, sorted by distance and then index."""
    indices = nearest_k_indices(queries, vectors, count)
    distances = np.column_stack(
        [np.linalg.norm(vectors[idx] - queries, axis=1) for idx in indices.T]
    )
    order = np.lexsort([indices, distances])
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )
