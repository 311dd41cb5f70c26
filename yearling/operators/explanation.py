"""Per-feature attributions for predicted release years."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get

from yearling.models import NUM_FEATURES
from yearling.operators.batches import to_feature_matrix, to_list_array
from yearling.operators.scoring import (
    ModelChunk,
    iter_model_chunks,
    filter_valid_models,
)
from yearling.sources.frames import ddl_to_arrow_schema, create_small_df

_SCHEMA = (
    "model_id bigint, song_id bigint, prediction double, base_year double,"
    " contributions array<double>"
)


def explain_predictions(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Compute each feature's contribution, in years, for every scorable point and valid model.

    `base_year` is the prediction at the mean feature vector, and adding the `contributions` to it
    gives the song's `prediction`. The contributions are Shapley values. For a model with linear
    and pairwise terms, they equal the deviation from the mean times the gradient at the midpoint.
    """
    means = points.agg(*(avg(get("features", position)) for position in range(width)))
    mean_vector = np.array(means.first(), float)
    songs = points.select(col("song_id").cast("bigint"), "features")
    chunks = iter_model_chunks(filter_valid_models(models, width), width)
    chunk_dfs = (_compute_contributions(songs, chunk, mean_vector) for chunk in chunks)
    return reduce(
        DataFrame.union, chunk_dfs, create_small_df(points.sparkSession, [], _SCHEMA)
    )


def _compute_contributions(
    songs: DataFrame, models: ModelChunk, mean_vector: np.ndarray
) -> DataFrame:
    arrow_schema, (base_years,) = ddl_to_arrow_schema(_SCHEMA), models.years(
        mean_vector[np.newaxis]
    )
    hessians = np.zeros((len(models.ids), len(mean_vector), len(mean_vector)))
    hessians[models.interacts] = models.products + models.products.mT

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_feature_matrix(batch["features"])
            for i, predictions in enumerate(models.years(x).T):
                gradients = models.linear[i] + (x + mean_vector) / 2 @ hessians[i]
                ids = np.full(len(x), models.ids[i])
                base = np.full(len(x), base_years[i])
                columns = (
                    ids,
                    batch["song_id"],
                    predictions,
                    base,
                    to_list_array((x - mean_vector) * gradients),
                )
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return songs.mapInArrow(explain, _SCHEMA)
