"""Incremental model training on a stream of labelled songs."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    FIRST_YEAR,
    MODEL_COLUMNS,
    NULL_MODEL,
    NUM_FEATURES,
    LinearModel,
    RidgeSettings,
)
from yearling.operators.feed import get_latest_messages
from yearling.operators.prepare import usable_points
from yearling.operators.summaries import moments_by, total_moments
from yearling.operators.training import run_ridge_trial
from yearling.solvers.moments import EMPTY_MOMENTS, Moments
from yearling.sources.frames import create_small_df
from yearling.streaming.job import StreamingJob
from yearling.streaming.latest import SIGNED_SCHEMA, build_latest_changelog

_REFIT_SCHEMA = f"model_id bigint, {MODEL_COLUMNS}, n_train bigint, n_earliest bigint, moments array<double>"
_UPDATE_SCHEMA = (
    "model_id bigint, n_songs bigint, n_seen bigint, rmse_before double, rmse_after double,"
    f" {MODEL_COLUMNS}"
)
# Retracting rows is considered accurate if at least this fraction of each column's scatter remains.
_MIN_REMAINING_FRACTION = 1e-4


class _TrainingSet(NamedTuple):
    """Moments of the current training set and the number of songs with the minimum label."""

    moments: Moments = EMPTY_MOMENTS
    n_earliest: int = 0

    def changed_by(self, changes: DataFrame) -> "_TrainingSet | None":
        """Return the training set after applying inserts (`sign` 1) and retractions (`sign` -1).

        Return None if a full recompute is needed: either all songs with the minimum label were
        removed, or subtracting extreme rows caused catastrophic cancellation.
        """
        min_label_row = (
            changes.groupBy("label").agg(F.sum("sign")).orderBy("label").first()
        )
        if min_label_row is None:
            return self
        moments_by_sign = moments_by(changes, "sign")
        merged = self.moments + moments_by_sign[1]
        remaining = replace(merged - moments_by_sign[-1], min_label=merged.min_label)
        label_counts = (self.moments.min_label, self.n_earliest), min_label_row
        n_earliest = sum(n for label, n in label_counts if label == merged.min_label)
        is_stable = np.all(
            np.diag(remaining.scatter)
            >= _MIN_REMAINING_FRACTION * np.diag(merged.scatter)
        )
        return (
            _TrainingSet(remaining, n_earliest)
            if not moments_by_sign[-1] or (n_earliest and is_stable)
            else None
        )


class RidgeRefit(StreamingJob):
    """Refits and publishes a ridge model per micro-batch on each song's latest labelled message.

    Keyed state identifies the messages that a batch adds and supersedes, and the training moments
    are updated incrementally from those. The full changelog is only reread when
    `_TrainingSet.changed_by` returns None.
    """

    def start(
        self,
        feed_df: DataFrame,
        settings: RidgeSettings = INITIAL_RIDGE_SETTINGS,
        width: int = NUM_FEATURES,
    ) -> StreamingQuery:
        def write_batch(changes: DataFrame, batch_id: int, staging_dir: str) -> None:
            changes.write.parquet(f"{staging_dir}/changes")
            staged_df = self.spark.read.schema(SIGNED_SCHEMA).parquet(
                f"{staging_dir}/changes"
            )
            train, n_earliest = self._training_set(staged_df)
            model = (
                run_ridge_trial(train, EMPTY_MOMENTS, settings, train.min_label).model
                if train
                else None
            )
            row = (
                batch_id,
                *(model or NULL_MODEL),
                train.n_rows,
                n_earliest,
                train.to_vector(),
            )
            create_small_df(self.spark, [row], _REFIT_SCHEMA).write.parquet(
                f"{staging_dir}/model"
            )

        return self._start_batches(
            build_latest_changelog(usable_points(feed_df, width), width), write_batch
        )

    def model(self) -> DataFrame:
        """Return the latest model and `n_train`; empty if there are no songs or descent diverged."""
        latest_df = self.output.read_latest("model", _REFIT_SCHEMA)
        return latest_df.filter(isnotnull("weights")).drop("n_earliest", "moments")

    def _training_set(self, changes: DataFrame) -> _TrainingSet:
        previous = _TrainingSet()
        if latest_row := self.output.read_latest("model", _REFIT_SCHEMA).first():
            previous = _TrainingSet(
                Moments.from_vector(latest_row.moments), latest_row.n_earliest
            )
        if updated := previous.changed_by(changes):
            return updated
        history_df = self.output.read_all("changes", SIGNED_SCHEMA)
        return _TrainingSet().changed_by(_get_latest_upserts(history_df.union(changes)))

    def _tidy(self) -> None:
        self._compact("changes", SIGNED_SCHEMA, _get_latest_upserts)


def _get_latest_upserts(changes: DataFrame) -> DataFrame:
    return get_latest_messages(changes.filter(col("sign") == 1))


class OnlineDescent(StreamingJob):
    """Evaluates on each micro-batch of new labelled messages, then trains on that batch only."""

    def start(
        self,
        feed_df: DataFrame,
        label_offset: float = FIRST_YEAR,
        width: int = NUM_FEATURES,
    ) -> StreamingQuery:
        initial_model = LinearModel(np.zeros(width), 0.0, label_offset)

        def write_batch(batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
            latest, updates = self.model().collect(), []
            if moments := total_moments(batch_df):
                model_id, n_seen = (
                    (latest[0].model_id, latest[0].n_seen) if latest else (0, 0)
                )
                old_model = LinearModel.from_row(latest[0]) if latest else initial_model
                new_model = update_model_from_batch(old_model, moments, n_seen)
                errors = moments.rmse(old_model), moments.rmse(new_model)
                updates.append(
                    (
                        model_id + 1,
                        moments.n_rows,
                        n_seen + moments.n_rows,
                        *errors,
                        *new_model,
                    )
                )
            for table, rows in ("updates", updates), ("model", updates or latest):
                create_small_df(self.spark, rows, _UPDATE_SCHEMA).write.parquet(
                    f"{staging_dir}/{table}"
                )

        labelled_df = usable_points(feed_df, width).select(
            "message_id", "label", "features"
        )
        return self._start_batches(
            self._first_deliveries(labelled_df, "message_id"), write_batch
        )

    def updates(self) -> DataFrame:
        """Return the model after each batch, with the batch RMSE before and after the update."""
        return self.output.read_all("updates", _UPDATE_SCHEMA)

    def model(self) -> DataFrame:
        """Return the latest row of `updates`."""
        return self.output.read_latest("model", _UPDATE_SCHEMA)

    def _tidy(self) -> None:
        self._compact("updates", _UPDATE_SCHEMA)


def update_model_from_batch(
    model: LinearModel, batch: Moments, n_seen: int
) -> LinearModel:
    """Take one implicit gradient step, minimising the batch error plus a proximal penalty.

    The penalty has the weight that the `n_seen` earlier songs would have at the batch's mean
    variance, so the step cannot overshoot at any feature scale and works for any batch size.
    """
    if not np.isfinite(batch.scatter).all():
        return model
    scatter = batch.scatter[:-1, :-1]
    width = batch.n_terms
    damping = (n_seen + width) * np.trace(scatter) / (batch.n * width) or 1.0
    gradient = scatter @ model.weights - batch.scatter[:-1, -1]
    step = -np.linalg.solve(scatter + damping * np.eye(width), gradient)
    feature_means = batch.mean[:-1]
    bias = (
        feature_means @ model.weights
        + model.intercept
        + model.label_offset
        - batch.mean_label
    )
    intercept = (
        model.intercept - feature_means @ step - bias * batch.n / (n_seen + batch.n)
    )
    return LinearModel(model.weights + step, float(intercept), model.label_offset)
