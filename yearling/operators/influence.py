"""Leave-one-out regression diagnostics without refitting for every song.

A song with residual r and leverage h has the leave-one-out residual r / (1 - h). One scan computes
the matrix factor, and a second computes r and h for every song. The formula is numerically unstable
when h is close to 1, so the model is explicitly refitted without each such song. The leverages sum
to at most the number of coefficients, which bounds the number of refits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt, when

from yearling.functions.errors import square
from yearling.functions.labels import restore_calendar_years
from yearling.operators.batches import labelled_matrix
from yearling.operators.summaries import total_moments
from yearling.solvers.factor import Factor
from yearling.solvers.optimum import (
    FitResult,
    solve_centred_ridge,
    compute_standard_errors,
)
from yearling.sources.frames import create_small_df

PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)

_SONG_SCHEMA = "song_id bigint, label double, residual double, leverage double"
_HIGH_LEVERAGE_THRESHOLD = 0.999


class _RidgeDiagnostics:
    """Per-song regression diagnostics from one ridge fit per penalty."""

    def __init__(self, train: DataFrame, factor: Factor, penalties: Sequence[float]):
        self.fits = (
            [solve_centred_ridge(factor, penalty) for penalty in penalties]
            if factor
            else []
        )
        self._refitted = {}
        leverage_scales = (
            np.square(np.abs(fit.whitening).sum(axis=0)).sum() for fit in self.fits
        )
        if (
            factor.n > 1
            and max(leverage_scales) * factor.largest * factor.largest
            > _HIGH_LEVERAGE_THRESHOLD
        ):
            self._refitted = self._refit_dominant(train, penalties)

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return residuals, leverages and leave-one-out residuals, each (songs, penalties)."""
        residuals, leverages = _compute_residuals_and_leverages(
            self.fits, labelled_matrix(batch)
        )
        loo_residuals = residuals / np.where(leverages < 1, 1 - leverages, np.nan)
        metrics = np.stack([residuals, leverages, loo_residuals])
        song_ids = batch["song_id"].to_numpy()
        for song_id, exact_metrics in self._refitted.items():
            metrics[:, song_ids == song_id] = exact_metrics
        return metrics

    def _refit_dominant(
        self, train: DataFrame, penalties: Sequence[float]
    ) -> dict[int, np.ndarray]:
        def filter_high_leverage(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, leverages = _compute_residuals_and_leverages(
                    self.fits, labelled_matrix(batch)
                )
                yield batch.filter(leverages.max(axis=1) > _HIGH_LEVERAGE_THRESHOLD)

        high_leverage_rows = train.mapInArrow(
            filter_high_leverage, train.schema
        ).collect()
        if not high_leverage_rows:
            return {}
        high_leverage_songs = {
            song.song_id: np.array([[*song.features, song.label]])
            for song in high_leverage_rows
        }
        base_factor = total_moments(
            train.filter(~col("song_id").isin(*high_leverage_songs)), kind=Factor
        )
        refitted = {}
        for song_id, song in high_leverage_songs.items():
            loo_factor = sum(
                (
                    Factor.of(row.T)
                    for row in high_leverage_songs.values()
                    if row is not song
                ),
                base_factor,
            )
            loo_residuals, loo_leverages = _compute_residuals_and_leverages(
                [solve_centred_ridge(loo_factor, p) for p in penalties], song
            )
            refitted[song_id] = np.stack(
                [
                    loo_residuals / (1 + loo_leverages),
                    loo_leverages / (1 + loo_leverages),
                    loo_residuals,
                ]
            )
        return refitted


def _compute_residuals_and_leverages(
    fits: Sequence[FitResult], songs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    design_matrix = np.column_stack([songs[:, :-1], np.ones(len(songs))])
    residuals = [design_matrix @ fit.model.theta - songs[:, -1] for fit in fits]
    leverages = [np.square(design_matrix @ fit.whitening).sum(axis=1) for fit in fits]
    return np.column_stack(residuals), np.column_stack(leverages)


def leave_one_out_penalty(
    train: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Compute the exact leave-one-out RMSE of ridge regression for each penalty.

    The objective is sum(r^2) + penalty * ||weights||^2. The leave-one-out RMSE is null for a
    single song, since excluding it leaves no training data.
    """
    train = restore_calendar_years(train).select("song_id", "label", "features")
    diagnostics = _RidgeDiagnostics(train, total_moments(train, kind=Factor), penalties)
    penalty_grid = np.array(penalties, float)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for residuals, _, loo_residuals in map(diagnostics.of, batches):
            sums = (
                np.square(errors).sum(axis=0) for errors in (residuals, loo_residuals)
            )
            row_counts = np.full(len(penalty_grid), len(residuals))
            yield pa.record_batch(
                [penalty_grid, row_counts, *sums],
                ["penalty", "n", "fitted", "left_out"],
            )

    n = F.sum("n")
    return (
        train.mapInArrow(
            sum_squared_errors,
            "penalty double, n bigint, fitted double, left_out double",
        )
        .groupBy("penalty")
        .agg(
            n.alias("n_train"),
            sqrt(F.sum("fitted") / n).alias("train_rmse"),
            when(n > 1, sqrt(F.sum("left_out") / n)).alias("left_out_rmse"),
        )
    )


def influential_songs(train: DataFrame, k: int = 100) -> DataFrame:
    """Return the k songs with the largest Cook's distance in the least-squares fit.

    These songs have unusual features and large residuals, so their labels are worth checking first.
    The result is empty if the fit is not unique or is perfect.
    """
    train = restore_calendar_years(train).select("song_id", "label", "features")
    factor = total_moments(train, kind=Factor)
    fit = solve_centred_ridge(factor, 0.0) if factor else None
    if (
        not fit
        or compute_standard_errors(factor, fit) is None
        or fit.rmse <= factor.negligible
    ):
        return create_small_df(
            train.sparkSession, [], f"{_SONG_SCHEMA}, cooks_distance double"
        )
    diagnostics = _RidgeDiagnostics(train, factor, [0.0])
    variance = fit.rmse**2 * factor.n / (factor.n - fit.rank)

    def compute_diagnostics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch["song_id"],
                batch["label"],
                *map(np.ravel, diagnostics.of(batch)),
            ]
            yield pa.record_batch(
                columns, ["song_id", "label", "residual", "leverage", "left_out"]
            )

    cooks_distance = square("left_out") * col("leverage") / (fit.rank * variance)
    return (
        train.mapInArrow(compute_diagnostics, f"{_SONG_SCHEMA}, left_out double")
        .withColumn("cooks_distance", cooks_distance)
        .drop("left_out")
        .orderBy(desc("cooks_distance"), "song_id")
        .limit(k)
    )
