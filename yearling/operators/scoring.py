"""Score songs with stored linear models."""

import itertools
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrays_zip, arrow_udf, col, expr, inline, lit

from yearling.functions.labels import restore_calendar_years
from yearling.functions.validity import is_finite, is_vector
from yearling.models import NUM_FEATURES
from yearling.operators.batches import to_feature_matrix, to_list_array
from yearling.operators.prepare import expand_feature_columns
from yearling.operators.summaries import product_term_index, total_moments
from yearling.operators.validation import OK, model_status, get_rejected_rows
from yearling.solvers import may_overflow
from yearling.sources.frames import flat_map_rows

log = logging.getLogger(__name__)

# Models within both limits are inlined into the query plan as literals.
MAX_INLINED_WEIGHTS = 2_048
MAX_INLINED_WIDTH = 128
# Otherwise they are sent to the executors as matrices of this many models, one scan per chunk.
MODELS_PER_CHUNK = 256

_OUTPUT_FIELDS = (
    "model_id bigint, output double, model_intercept double, model_offset double"
)


def filter_serving_models(models: DataFrame) -> DataFrame:
    return models.filter(col("serving"))


def filter_valid_models(models: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Return models with finite coefficients for `width` features, with or without interactions."""
    return models.filter(model_status(width) == OK)


def weight_vectors(models: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Return models that have one finite weight per feature, with the intercept set to zero."""
    linear_models = models.filter(
        is_vector("weights", width) & is_finite("label_offset")
    )
    return linear_models.withColumn("intercept", lit(0.0))


def report_invalid_models(models: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Log and return the `model_id` and `verdict` of each invalid model."""
    invalid_models = get_rejected_rows(models, model_status(width)).select(
        "model_id", "verdict"
    )
    for chunk in _iter_row_chunks(invalid_models, MODELS_PER_CHUNK):
        details = ", ".join(f"{model_id} ({verdict})" for model_id, verdict in chunk)
        log.warning("Models that cannot be used: %s", details)
    return invalid_models


def _iter_row_chunks(df: DataFrame, chunk_size: int) -> Iterator[list[Row]]:
    rows = df.toLocalIterator()
    while chunk := list(itertools.islice(rows, chunk_size)):
        yield chunk


class ModelChunk(NamedTuple):
    """A chunk of valid models as arrays. `products` has one weight matrix per interaction model."""

    ids: np.ndarray
    linear: np.ndarray
    interacts: np.ndarray
    products: np.ndarray
    intercepts: np.ndarray
    label_offsets: np.ndarray

    @may_overflow
    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return dot(weights, terms) with shape (n_songs, n_models).

        Identical songs scored by identical models produce identical values.
        """
        outputs = np.einsum("si,mi->sm", features, self.linear)
        if len(self.products):
            terms = np.einsum("si,sj->sij", features, features)
            outputs[:, self.interacts] += np.einsum("sij,mij->sm", terms, self.products)
        return outputs

    def years(self, features: np.ndarray) -> np.ndarray:
        return self.outputs(features) + self.intercepts + self.label_offsets


def iter_model_chunks(
    models: DataFrame, width: int, chunk_size: int = MODELS_PER_CHUNK
) -> Iterator[ModelChunk]:
    """Yield already validated models in chunks small enough to send to every task."""
    for rows in _iter_row_chunks(
        models.select("model_id", "weights", "intercept", "label_offset"), chunk_size
    ):
        ids, weights, intercepts, offsets = zip(*rows)
        interaction_weights = [
            vector[width:] for vector in weights if len(vector) > width
        ]
        yield ModelChunk(
            np.array(ids, np.int64),
            np.array([vector[:width] for vector in weights]),
            np.array([len(vector) > width for vector in weights]),
            np.reshape(interaction_weights, (-1, width, width)),
            np.array(intercepts),
            np.array(offsets),
        )


class Scorer:
    """Reusable scorer that applies a fixed set of valid models to DataFrames or micro-batches.

    The models are always sent to the executors, so the input rows are never shuffled.
    """

    def __init__(
        self,
        models: DataFrame,
        width: int = NUM_FEATURES,
        max_inlined: int = MAX_INLINED_WEIGHTS,
        chunk_models: int = MODELS_PER_CHUNK,
    ):
        self.width = width
        models = models.select("model_id", "weights", "intercept", "label_offset")
        head_rows = models.take(max_inlined // width + 1)
        can_inline = (
            width <= MAX_INLINED_WIDTH
            and sum(len(m.weights) for m in head_rows) <= max_inlined
        )
        self._inlined = head_rows if can_inline else []
        chunks = [] if can_inline else iter_model_chunks(models, width, chunk_models)
        self._chunks = [_chunk_outputs(chunk) for chunk in chunks]

    def apply_weights(self, points: DataFrame) -> DataFrame:
        """Return one row per point and model, with `output` = dot(weights, terms).

        Each row also includes the model's ID, intercept and label offset.
        """
        return self._scored(points, inline)

    def predict(self, points: DataFrame) -> DataFrame:
        """Return one row per point and model, with `model_id` and a calendar-year `prediction`."""
        return self.apply_weights(points).select(
            "model_id", *points.columns, predicted_year()
        )

    def with_outputs(self, points: DataFrame) -> DataFrame:
        """Add the `apply_weights` fields as an `outputs` array per point and model chunk."""
        return self._scored(points, lambda outputs: outputs.alias("outputs"))

    def _scored(
        self, points: DataFrame, project: Callable[[Column], Column]
    ) -> DataFrame:
        if self._chunks:
            return reduce(
                DataFrame.union, (points.select("*", project(c)) for c in self._chunks)
            )
        expanded_df, feature_cols = expand_feature_columns(points, self.width)
        model_structs = ", ".join(
            f"named_struct('model_id', {m.model_id}L, 'output', {output_sql(m.weights, feature_cols)},"
            f" 'model_intercept', {_sql_literal(m.intercept)},"
            f" 'model_offset', {_sql_literal(m.label_offset)})"
            for m in self._inlined
        )
        array_sql = (
            f"array({model_structs})"
            if model_structs
            else f"array()::array<struct<{_OUTPUT_FIELDS}>>"
        )
        return expanded_df.select(*points.columns, project(expr(array_sql)))


def predicted_year() -> Column:
    """Build the `prediction` column from the columns added by `Scorer.apply_weights`."""
    return (col("output") + col("model_intercept") + col("model_offset")).alias(
        "prediction"
    )


def _chunk_outputs(chunk: ModelChunk) -> Column:
    @arrow_udf("array<double>")
    def compute_outputs(features: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_feature_matrix(features), len(features) // MODELS_PER_CHUNK + 1
        )
        return to_list_array(np.vstack([chunk.outputs(batch) for batch in batches]))

    def build_literal_array(literals: Iterator[str]) -> Column:
        return expr(f"array({', '.join(literals)})")

    return arrays_zip(
        build_literal_array(f"{model_id}L" for model_id in chunk.ids),
        compute_outputs("features"),
        build_literal_array(map(_sql_literal, chunk.intercepts)),
        build_literal_array(map(_sql_literal, chunk.label_offsets)),
    ).cast(f"array<struct<{_OUTPUT_FIELDS}>>")


def output_sql(weights: Sequence[float], feature_cols: Sequence[str]) -> str:
    """Build the SQL expression for dot(weights, terms), combining symmetric interaction terms."""
    width = len(feature_cols)
    factors = [[_sql_literal(weight)] for weight in weights[:width]]
    if len(weights) > width:
        for i, j in itertools.combinations_with_replacement(range(width), 2):
            symmetric_terms = {
                product_term_index(width, i, j),
                product_term_index(width, j, i),
            }
            factors[i].append(
                f"{_sql_literal(sum(weights[term] for term in symmetric_terms))} * {feature_cols[j]}"
            )
    return " + ".join(
        f"{name} * ({' + '.join(factor)})"
        for name, factor in zip(feature_cols, factors)
    )


def _sql_literal(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def predict_model(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Predict the year of each scorable point with each valid model."""
    return Scorer(filter_valid_models(models, width), width).predict(points)


def predict_linear(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Add `prediction` = dot(weights, x), with no intercept, and shift `label` by the model's offset."""
    points = restore_calendar_years(points)
    scored_df = Scorer(weight_vectors(models, width), width).apply_weights(points)
    return (
        scored_df.withColumn("label", col("label") - col("model_offset"))
        .withColumnRenamed("output", "prediction")
        .select("model_id", *points.columns, "prediction")
    )


def gradient_terms(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Add the least-squares `gradient`, (dot(w, x) - y) * x, for each point and weight vector."""
    terms = ", ".join(
        f"(prediction - label) * features[{position}]" for position in range(width)
    )
    return predict_linear(points, models, width).withColumn(
        "gradient", expr(f"array({terms})")
    )


def gradient_sum(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Sum the gradients of all points by `model_id` and `pos`.

    The sum equals sum(outer(x, x)) @ w - sum(y * x), so all models share a single scan.
    """
    moments = total_moments(points)

    def compute_gradient_sum(model: dict) -> Iterator[tuple]:
        if moments:
            gram, rhs = moments.normal_equations(model["label_offset"], intercept=False)
            for position, mean_gradient in enumerate(gram @ model["weights"] - rhs):
                yield model["model_id"], position, mean_gradient * moments.n

    weights_df = weight_vectors(models, width).select(
        "model_id", "weights", "label_offset"
    )
    return flat_map_rows(
        weights_df, compute_gradient_sum, "model_id bigint, pos int, gradient double"
    )
