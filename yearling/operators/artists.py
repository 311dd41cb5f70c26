"""Artist-aware models.

The number of artists grows with the catalogue, and the data can be heavily skewed towards one
artist (compilations). Per-artist data is therefore never collected or broadcast, and artists with
many songs are pre-aggregated before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from yearling.functions.labels import restore_calendar_years
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    NUM_FEATURES,
    LinearModel,
    RidgeSettings,
)
from yearling.operators.batches import (
    to_feature_matrix,
    slice_batches,
    labelled_matrix,
    to_list_array,
    group_indices_by_code,
)
from yearling.operators.grouping import salted_join
from yearling.operators.prepare import random_split, expand_feature_columns
from yearling.operators.scoring import output_sql
from yearling.operators.summaries import SplitMoments, moments_by_groupings
from yearling.operators.training import run_trial_on_splits
from yearling.solvers.factor import Factor, compress_rows
from yearling.solvers.optimum import solve_centred_ridge
from yearling.sources.folders import materialize
from yearling.sources.frames import (
    ddl_to_arrow_schema,
    create_record_batch,
    create_small_df,
)

ARTIST_ERROR_SCHEMA = "split string, n_rows bigint, n_known bigint, rmse double"

# A partial aggregate is either one song's (features, 1, label) row or one row of a factor that
# summarises several songs. Summing `n_rows` over an artist's partials gives the song count.
_PARTIAL_AGG_SCHEMA = "artist_id bigint, n_rows double, row array<double>"
_ARTIST_MODEL_SCHEMA = "artist_id bigint, n_rows bigint, weights array<double>, intercept double, rmse double"
_AGG_BUFFER_ROWS = 250_000
_COPY_CHUNK_ROWS = 10_000
_PARTIAL_AGG_THRESHOLD = 30


def evaluate_artist_holdout(
    points: DataFrame, settings: RidgeSettings = INITIAL_RIDGE_SETTINGS
) -> DataFrame:
    """Compute baseline and ridge RMSE per split, keeping each artist's songs in a single split."""
    split_df = random_split(points.filter(isnotnull("artist_id")), key="artist_id")
    splits, rows = SplitMoments.of(split_df), []
    if splits.train:
        artists = random_split(split_df.select("artist_id").distinct(), key="artist_id")
        n_artists = dict(artists.groupBy("split").count().collect())
        baseline = splits.train.mean_model()
        model = run_trial_on_splits(splits, settings).model
        rows = [
            (
                split,
                moments.n_rows,
                n_artists[split],
                moments.rmse(baseline),
                moments.rmse(model),
            )
            for split, moments in splits.by_name().items()
            if moments
        ]
    schema = "split string, n_rows bigint, n_artists bigint, baseline_rmse double, rmse double"
    return create_small_df(points.sparkSession, rows, schema)


def fit_per_artist(
    points: DataFrame, min_songs: int = 20, penalty: float = 0.1
) -> DataFrame:
    """Fit a model per artist with at least `min_songs` songs, minimising Σr² + penalty·‖weights‖²."""
    partial_schema = ddl_to_arrow_schema(_PARTIAL_AGG_SCHEMA)
    model_schema = ddl_to_arrow_schema(_ARTIST_MODEL_SCHEMA)

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _preaggregate_large_artists(batches, partial_schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for artist_factors in _merge_sorted_partials(batches, min_songs):
            rows = []
            for artist_id, factor in artist_factors:
                model, rmse, _ = solve_centred_ridge(factor, penalty)
                rows.append(
                    (artist_id, factor.n_rows, model.weights, model.intercept, rmse)
                )
            yield create_record_batch(rows, model_schema)

    return (
        restore_calendar_years(points)
        .filter(isnotnull("artist_id"))
        .select(col("artist_id").cast("bigint"), "label", "features")
        .mapInArrow(preaggregate, _PARTIAL_AGG_SCHEMA)
        .repartition("artist_id")
        .sortWithinPartitions("artist_id")
        .mapInArrow(fit_partition, _ARTIST_MODEL_SCHEMA)
    )


def _preaggregate_large_artists(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate within a task, replacing the rows of artists with many songs by a factor."""
    for artist_ids, rows in _iter_song_buffers(batches):
        _, codes, group_sizes = np.unique(
            artist_ids, return_inverse=True, return_counts=True
        )
        emit_mask = (group_sizes < _PARTIAL_AGG_THRESHOLD)[codes]
        counts = np.ones(len(artist_ids))
        for _, indices in group_indices_by_code(np.where(emit_mask, -1, codes)):
            factor_rows = rows[:0]
            for chunk in _chunk_indices(indices):
                factor_rows = compress_rows(np.vstack([factor_rows, rows[chunk]]))
            # Overwrite the artist's first rows with the factor, if that reduces the row count.
            if len(factor_rows) < len(indices):
                counts[indices[0]] += len(indices) - len(factor_rows)
                indices = indices[: len(factor_rows)]
                rows[indices] = factor_rows
            emit_mask[indices] = True
        for chunk in _chunk_indices(np.flatnonzero(emit_mask)):
            yield pa.record_batch(
                [artist_ids[chunk], counts[chunk], to_list_array(rows[chunk])],
                schema=schema,
            )


def _iter_song_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield artist ids and (features, 1, label) rows in buffers that each iteration overwrites."""
    artist_ids = np.empty(_AGG_BUFFER_ROWS, np.int64)
    rows = None
    n_buffered = 0
    for batch in slice_batches(batches, _COPY_CHUNK_ROWS):
        batch_rows = np.insert(labelled_matrix(batch), -1, 1.0, axis=1)
        if rows is None:
            rows = np.empty((_AGG_BUFFER_ROWS, batch_rows.shape[1]))
        if n_buffered + len(batch) > _AGG_BUFFER_ROWS:
            yield artist_ids[:n_buffered], rows[:n_buffered]
            n_buffered = 0
        dest = slice(n_buffered, n_buffered + len(batch))
        artist_ids[dest], rows[dest], n_buffered = (
            batch["artist_id"].to_numpy(),
            batch_rows,
            dest.stop,
        )
    if n_buffered:
        yield artist_ids[:n_buffered], rows[:n_buffered]


def _chunk_indices(indices: np.ndarray) -> list[np.ndarray]:
    return np.split(indices, range(_COPY_CHUNK_ROWS, len(indices), _COPY_CHUNK_ROWS))


def _merge_sorted_partials(
    batches: Iterator[pa.RecordBatch], min_songs: int
) -> Iterator[list[tuple[int, Factor]]]:
    """Merge partial aggregates sorted by artist, yielding the completed factors after each batch.

    Artists with fewer than `min_songs` songs are dropped.
    """
    factors = {}
    for batch in batches:
        rows = to_feature_matrix(batch["row"])
        counts = batch["n_rows"].to_numpy()
        artist_ids, starts = np.unique(batch["artist_id"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(batch))
        # The first and last artist may have more songs in the neighbouring batches.
        keep_mask = np.add.reduceat(counts, starts) >= min_songs
        keep_mask[[0, -1]] = True
        for artist_id, start, end in zip(
            artist_ids[keep_mask].tolist(), starts[keep_mask], ends[keep_mask]
        ):
            factor = Factor(counts[start:end].sum(), compress_rows(rows[start:end]))
            factors[artist_id] = factors.get(artist_id, Factor.empty()) + factor
        pending = factors.popitem()
        yield [item for item in factors.items() if item[1].n >= min_songs]
        factors = dict([pending])
    yield [item for item in factors.items() if item[1].n >= min_songs]


@dataclass(frozen=True)
class ArtistOffsetModel:
    """A linear model plus a table of `artist_id`, `n_songs` and `year_offset`.

    `errors` holds, per split, the song count, the count of songs whose artist was seen in
    training, and the RMSE over all songs.
    """

    linear: LinearModel
    offsets: DataFrame
    errors: DataFrame

    def transform(self, points: DataFrame) -> DataFrame:
        """Add a `prediction` column to scorable points. Unseen artists get a zero offset."""
        offsets = materialize(self.offsets, "artist-offsets")
        expanded_df, feature_cols = expand_feature_columns(
            points, len(self.linear.weights)
        )
        joined_df = salted_join(
            expanded_df, offsets, "artist_id", "n_songs", row_id="song_id", how="left"
        )
        prediction = _linear_prediction(self.linear, feature_cols) + zeroifnull(
            "year_offset"
        )
        return joined_df.select(*points.columns, prediction.alias("prediction"))


def _linear_prediction(model: LinearModel, feature_cols: list[str]) -> Column:
    return expr(output_sql(model.weights, feature_cols)) + model.intercept


def _fit_downdated_ridge(
    train: Factor, downdate: Factor, penalty: float
) -> LinearModel:
    """Fit a ridge model on the squared errors of `train` minus those of `downdate`.

    The subtraction is done in the whitened coordinates of the base fit, where no row has extreme
    values.
    """
    base_fit = solve_centred_ridge(train, penalty)
    if not downdate:
        return base_fit.model
    whitened_means = downdate.rows[:, :-1] @ base_fit.whitening
    gradient = downdate.residuals(base_fit.model) @ whitened_means
    update = np.linalg.solve(
        np.eye(base_fit.rank) - whitened_means.T @ whitened_means, gradient
    )
    return LinearModel.from_theta(base_fit.model.theta + base_fit.whitening @ update)


def fit_artist_offsets(
    points: DataFrame,
    penalty: float = 0.1,
    shrinkage: float = 5.0,
    width: int = NUM_FEATURES,
) -> ArtistOffsetModel | None:
    """Jointly fit a linear model and per-artist offsets. Return None without training rows.

    Minimises Σr² + penalty·‖weights‖² + shrinkage·Σoffset².
    For a fixed linear model, an artist's optimal offset is -sum(residuals) / (n_songs + shrinkage).
    Substituting it gives a ridge problem on the training moments minus those of the artist means,
    each weighted by n_songs²/(n_songs + shrinkage), so no iteration is needed.
    """
    points = restore_calendar_years(points)
    splits = SplitMoments.of(points, kind=Factor)
    if not splits.train:
        return None
    expanded_df, feature_cols = expand_feature_columns(
        points.filter(isnotnull("artist_id")), width
    )
    artist_means = expanded_df.groupBy("artist_id", "split").agg(
        count("*").alias("n_songs"),
        *(
            expr(f"sum({name}) / count(*) AS {name}")
            for name in ("label", *feature_cols)
        ),
    )
    artist_means = materialize(artist_means, "artist-means")
    n = col("n_songs")
    is_train = col("split") == "train"
    shrinkage_weight = n / (n + shrinkage)
    train_means = artist_means.filter(is_train).withColumn(
        "features", array(*feature_cols)
    )
    (downdates,) = moments_by_groupings(
        train_means, ["split"], weight=n * shrinkage_weight, kind=Factor
    )
    linear = _fit_downdated_ridge(splits.train, downdates["train"], penalty)

    bias_df = artist_means.withColumn(
        "bias", _linear_prediction(linear, feature_cols) - col("label")
    )
    offset = -shrinkage_weight * col("bias")
    offsets = bias_df.filter(is_train).select(
        "artist_id", "n_songs", offset.alias("year_offset")
    )
    # An offset c changes the squared errors of n songs with mean residual b by n·c·(2b + c).
    c = col("year_offset")
    sse_deltas = (
        bias_df.withColumn(
            "year_offset",
            F.max(when(is_train, offset)).over(Window.partitionBy("artist_id")),
        )
        .filter(c.isNotNull())
        .groupBy("split")
        .agg(
            F.sum(n).alias("n_known"),
            F.sum(n * c * (2 * col("bias") + c)).alias("change"),
        )
    )
    nonempty_splits = {
        split: factor for split, factor in splits.by_name().items() if factor
    }
    linear_errors = create_small_df(
        points.sparkSession,
        (
            (split, factor.n_rows, factor.rmse(linear) ** 2)
            for split, factor in nonempty_splits.items()
        ),
        "split string, n_rows bigint, mean_square double",
    )
    mse = col("mean_square") + zeroifnull("change") / col("n_rows")
    errors = linear_errors.join(sse_deltas, "split", "left").select(
        "split",
        "n_rows",
        zeroifnull("n_known").alias("n_known"),
        sqrt(greatest(mse, lit(0.0))).alias("rmse"),
    )
    return ArtistOffsetModel(linear, offsets, errors)
