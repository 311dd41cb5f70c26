"""NumPy views of the Arrow record batches that Spark passes to a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def to_numeric_vector(column: pa.Array, name: str = "label") -> np.ndarray:
    """Convert a column to doubles, raising on null or non-finite values that would corrupt sums."""
    values = column.to_numpy(zero_copy_only=False).astype(float, copy=False)
    if not np.isfinite(values).all():
        raise ValueError(
            f"a {name} is null, NaN or infinite; filter with usable_points first"
        )
    return values


def to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    widths = np.diff(column.offsets.to_numpy())
    if column.null_count or widths.min() != widths.max():
        raise ValueError(
            "feature lists are null or ragged; filter with usable_points first"
        )
    return to_numeric_vector(column.flatten(), "feature").reshape(
        len(column), widths[0]
    )


def labelled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return a matrix with one row per point: its features followed by its label."""
    return np.column_stack(
        [to_feature_matrix(batch["features"]), to_numeric_vector(batch["label"])]
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_indices_by_code(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative code with its row indices."""
    # NumPy sorts narrow integers in linear time.
    narrow_dtype = np.min_scalar_type(-1 - int(codes.max(initial=0)))
    order = np.argsort(codes.astype(narrow_dtype), kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    for indices in np.split(order, starts)[1:]:
        yield int(codes[indices[0]]), indices


def group_indices_by_key(keys: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct non-null key with its row indices."""
    encoded = keys.dictionary_encode()
    unique_keys = encoded.dictionary.to_pylist()
    for code, indices in group_indices_by_code(
        encoded.indices.fill_null(-1).to_numpy()
    ):
        yield unique_keys[code], indices


def random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of `count` uniform 16-bit values from each 64-bit seed, deterministically."""
    # SplitMix64 increment and multipliers; each 64-bit output provides four values.
    steps = np.arange(-(-count // 4), dtype=np.uint64) * 0x9E3779B97F4A7C15
    bits = seeds.view(np.uint64)[:, np.newaxis] + steps
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :count]
