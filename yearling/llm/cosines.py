"""Executor-side NN-descent kernels: double-precision cosine similarity in small vector groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from yearling.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    batch_slices,
    to_list_array,
)
from yearling.llm.components import local_connected_components
from yearling.llm.frames import Columns

_MAX_BATCH_CELLS = 2**20


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors along the last axis without overflow. Zero vectors are unchanged."""
    eps = np.finfo(float).smallest_subnormal
    scaled = vectors.astype(float)
    scaled /= np.maximum(np.abs(scaled).max(axis=-1, keepdims=True), eps)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), eps)


def to_unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with L2-normalised rows."""
    return unit(from_list_array(column)[0].reshape(len(column), -1))


def group_indices(*keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct combination of keys."""
    _, group_ids = np.unique(np.column_stack(keys), axis=0, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(group_ids))
    return (order[start:stop] for start, stop in zip(offsets, offsets[1:]))


def pairwise_row_cosines(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the row-wise cosine similarity of `left` and `right`."""
    cosines = np.empty(len(left))
    for rows in group_indices(left.value_lengths().to_numpy()):
        cosines[rows] = np.vecdot(
            to_unit_vectors(left.take(rows)), to_unit_vectors(right.take(rows))
        )
    return cosines


def hyperplane_hashes(
    vectors: pa.ListArray, num_trees: int, depth: int, seed: int
) -> pa.ListArray:
    """Return an LSH code per vector and tree, with one sign bit per `depth` random hyperplane."""
    codes = np.zeros((len(vectors), num_trees), np.int64)
    for rows in group_indices(vectors.value_lengths().to_numpy()):
        matrix = to_unit_vectors(vectors.take(rows))
        for tree in range(num_trees):
            planes = np.random.default_rng([seed, tree]).normal(
                size=(matrix.shape[1], depth)
            )
            codes[rows, tree] = (matrix @ planes > 0) @ (1 << np.arange(depth))
    return to_list_array(codes.ravel(), np.arange(len(vectors) + 1) * num_trees)


def local_join(
    groups: pa.ListArray, threshold: float, min_neighbours: int, max_neighbours: int
) -> Iterator[Columns]:
    """Compare all pairs of members (`node`, `embedding`; in ascending order) within each group.

    Yields `node`, `other` and `cosine` for each member's `min_neighbours` nearest neighbours, and
    for up to `max_neighbours` that meet the threshold. Rows with a null cosine link a member to the
    minimum node of its local connected component, so the neighbour limit never breaks connectivity.
    """
    members = groups.flatten()
    sizes = groups.value_lengths().to_numpy()
    nodes = members.field("node").to_numpy()
    vectors = members.field("embedding")
    starts = lengths_to_offsets(sizes)[:-1]
    dims = vectors.value_lengths().to_numpy()[starts]
    for same_shape_groups in group_indices(sizes, dims):
        group_size = int(sizes[same_shape_groups[0]])
        dim = int(dims[same_shape_groups[0]])
        for batch in batch_slices(
            np.full(len(same_shape_groups), group_size * max(group_size, dim)),
            _MAX_BATCH_CELLS,
        ):
            member_idx = (
                starts[same_shape_groups[batch], None] + np.arange(group_size)
            ).ravel()
            matrix = to_unit_vectors(vectors.take(member_idx)).reshape(
                -1, group_size, dim
            )
            cosines = (matrix @ matrix.mT).reshape(-1, group_size)
            yield from _select_neighbours(
                nodes[member_idx], cosines, threshold, min_neighbours, max_neighbours
            )


def _select_neighbours(
    nodes: np.ndarray,
    cosines: np.ndarray,
    threshold: float,
    min_neighbours: int,
    max_neighbours: int,
) -> Iterator[Columns]:
    """Yield nearest-neighbour edges and component edges for a batch of equal-sized groups.

    `cosines` has one row per member, holding its similarity to each member of its own group.
    """
    member_idx = np.arange(len(nodes))
    group_size = cosines.shape[1]
    group_starts = member_idx - member_idx % group_size
    cosines[member_idx, member_idx % group_size] = -np.inf
    nearest_idx = np.argsort(-cosines, axis=1)[:, : min(max_neighbours, group_size - 1)]
    top_cosines = np.take_along_axis(cosines, nearest_idx, axis=1)
    rows, ranks = np.nonzero(
        (top_cosines >= threshold) | (np.arange(top_cosines.shape[1]) < min_neighbours)
    )
    yield nodes[rows], nodes[
        group_starts[rows] + nearest_idx[rows, ranks]
    ], top_cosines[rows, ranks]

    rows, cols = np.nonzero(cosines >= threshold)
    roots = local_connected_components(len(nodes), rows, group_starts[rows] + cols)
    non_root_idx = np.flatnonzero(roots != member_idx)
    yield nodes[non_root_idx], nodes[roots[non_root_idx]], pa.nulls(len(non_root_idx))


def sum_neighbour_weights(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each `node` in `left` and the total `weight` of its neighbours in `right`.

    Neighbours are other nodes whose cosine similarity is at least `threshold`.
    """
    nodes = left.field("node").to_numpy()
    matrix = to_unit_vectors(left.field("embedding"))
    totals = np.zeros(len(left), np.int64)
    block_size = max(1, _MAX_BATCH_CELLS // len(left))
    for block in (
        right[start : start + block_size] for start in range(0, len(right), block_size)
    ):
        is_neighbour = matrix @ to_unit_vectors(block.field("embedding")).T >= threshold
        is_neighbour &= nodes[:, None] != block.field("node").to_numpy()
        totals += is_neighbour @ block.field("weight").to_numpy()
    return nodes, totals
