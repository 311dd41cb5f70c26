"""Resumable hyperparameter search over a user-supplied table of grid cells."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, struct

from yearling.functions.errors import TIE_DECIMALS
from yearling.functions.splits import hash_bucket
from yearling.functions.validity import is_finite
from yearling.models import MODEL_COLUMNS, NULL_MODEL, SETTINGS_COLUMNS, RidgeSettings
from yearling.operators.summaries import SplitMoments
from yearling.operators.training import run_trial_on_splits
from yearling.solvers.moments import Moments
from yearling.sources.frames import flat_map_rows, create_small_df
from yearling.sources.output import CommitStore

# Results are committed in batches. The batch size grows if a run would exceed MAX_COMMITS.
CELLS_PER_COMMIT = 40
MAX_COMMITS = 50

_CELL = ["cell_id", "interactions", "step", "max_iter", "reg"]
_FIT_SCHEMA = (
    f"cell_id bigint, interactions boolean, {SETTINGS_COLUMNS}, status string,"
    f" iterations_run int, val_rmse double, {MODEL_COLUMNS}"
)
_SUMMARY_SCHEMA = "split string, moments array<double>"
_CELLS_PER_TASK = 25


def _is_valid() -> Column:
    step, reg = col("step"), col("reg")
    in_range = (step > 0) & (col("max_iter") > 0) & (reg >= 0)
    return isnotnull("interactions") & is_finite(step) & is_finite(reg) & in_range


class ResumableSearch:
    """A hyperparameter search that checkpoints completed cells to an output directory.

    All cells are evaluated on the points from the first run. Their moments are stored too, so
    resuming or adding cells does not rescan the points. Use a new directory for new data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._summary = CommitStore(spark, f"{output}/summary")
        self._fits = CommitStore(spark, f"{output}/fits")

    def finished(self) -> DataFrame:
        """Return the hyperparameters, result and model of every completed cell."""
        return self._fits.read_all("cells", _FIT_SCHEMA)

    def run(
        self,
        points: DataFrame,
        cells: DataFrame,
        cells_per_commit: int = CELLS_PER_COMMIT,
    ) -> DataFrame:
        """Fit the pending cells, then return every cell's `status`, `val_rmse` and `is_best`.

        The status is 'ok', 'diverged' or 'invalid'. The best cell is selected per `search_name`,
        with ties broken by lowest `cell_id`. The result is empty if the training or validation
        split is empty.
        """
        splits = self._splits(points)
        if not splits.can_validate:
            return self._standings(cells.filter(lit(False)))
        pending = cells.filter(_is_valid()).join(self.finished(), _CELL, "left_anti")
        n_pending = pending.count()
        n_batches = min(math.ceil(n_pending / cells_per_commit), MAX_COMMITS)
        for batch_index in range(n_batches):
            batch = pending.filter(hash_bucket(n_batches, "cell_id") == batch_index)
            n_partitions = math.ceil(n_pending / n_batches / _CELLS_PER_TASK)
            fitted = fit_cells(batch.repartition(n_partitions, "cell_id"), splits)
            with self._fits.commit() as commit_dir:
                fitted.write.parquet(f"{commit_dir}/cells")
        return self._standings(cells)

    def _splits(self, points: DataFrame) -> SplitMoments:
        if self._summary.commits():
            stored_rows = self._summary.read_latest("splits", _SUMMARY_SCHEMA).collect()
            moments_by_split = {
                split: Moments.from_vector(vector) for split, vector in stored_rows
            }
            return SplitMoments.from_groups(moments_by_split, interactions=True)
        splits = SplitMoments.of(points, interactions=True)
        if splits.can_validate:
            rows = (
                (split, moments.to_vector())
                for split, moments in splits.by_name().items()
            )
            summary = create_small_df(points.sparkSession, rows, _SUMMARY_SCHEMA)
            with self._summary.commit() as commit_dir:
                summary.write.parquet(f"{commit_dir}/splits")
        return splits

    def _standings(self, cells: DataFrame) -> DataFrame:
        results = cells.join(self.finished(), _CELL, "left")
        sort_key = struct(F.round("val_rmse", TIE_DECIMALS), "cell_id")
        best_cells = (
            results.filter(isnotnull("val_rmse"))
            .groupBy("search_name")
            .agg(min_by("cell_id", sort_key).alias("cell_id"))
            .select("cell_id", lit(True).alias("won"))
        )
        return results.join(best_cells, "cell_id", "left").select(
            "cell_id",
            "search_name",
            coalesce("status", lit("invalid")).alias("status"),
            "val_rmse",
            isnotnull("won").alias("is_best"),
        )


def fit_cells(cells: DataFrame, splits: SplitMoments) -> DataFrame:
    """Fit valid cells on the executors. The moments in `splits` must include interaction terms."""
    splits_by_interactions = {True: splits, False: splits.without_products()}

    def fit_cell(cell: dict) -> list[tuple]:
        settings = RidgeSettings(cell["step"], cell["max_iter"], cell["reg"])
        trial = run_trial_on_splits(
            splits_by_interactions[cell["interactions"]], settings
        )
        result = (
            "ok" if trial.model else "diverged",
            trial.iterations_run,
            trial.val_rmse,
        )
        return [
            (*(cell[name] for name in _CELL), *result, *(trial.model or NULL_MODEL))
        ]

    return flat_map_rows(cells.select(*_CELL), fit_cell, _FIT_SCHEMA)
