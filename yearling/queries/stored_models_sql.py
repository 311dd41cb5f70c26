"""DuckDB reference SQL for the queries in `stored_models`."""

from yearling.queries.shared_sql import (
    GRID_CELLS,
    MESSAGES,
    MODELS,
    POINTS,
    PREDICTION,
    RIDGE_DESCENT,
    is_finite_list,
    unnest_with_pos,
    split_examples,
    usable_points,
    with_products,
)

_WITH_OUTPUTS = f"""
WITH {POINTS},
vectors AS MATERIALIZED (
    SELECT * FROM linear_models WHERE isfinite(label_offset) AND {is_finite_list("weights")}
),
outputs AS (
    SELECT model_id, serving, song_id, features, label - m.label_offset AS shifted,
           list_dot_product(weights, features) AS prediction
    FROM vectors m, points
)"""

_WITH_SCORED = f"""
WITH {POINTS},{MODELS},
scored AS (
    SELECT model_id, serving, song_id, split, label, {PREDICTION} AS prediction,
           prediction - label AS error
    FROM models m, points
),
holdout AS (
    SELECT model_id, split, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse
    FROM scored WHERE split <> 'train' GROUP BY ALL
)"""

_SCORABLE_SONGS_CTE = f"""
listed AS MATERIALIZED (SELECT * FROM song_points WHERE {is_finite_list("features")})"""

PREDICT_LINEAR = f"""{_WITH_OUTPUTS}
SELECT model_id, song_id, shifted AS label, prediction FROM outputs WHERE serving"""

GRADIENT_TERMS = f"""{_WITH_OUTPUTS}
SELECT model_id, song_id, list_transform(features, lambda v: (prediction - shifted) * v) AS gradient
FROM outputs WHERE serving"""

GRADIENT_SUM = f"""{_WITH_OUTPUTS}
SELECT model_id, pos, sum(error * value) AS gradient
FROM (SELECT model_id, prediction - shifted AS error, {unnest_with_pos("features", "value")} FROM outputs)
GROUP BY ALL"""

PREDICT_MODEL = f"""
WITH {MODELS},{_SCORABLE_SONGS_CTE}
SELECT model_id, song_id, label, {PREDICTION} AS prediction
FROM models m, listed WHERE serving"""

UPSERT_PREDICTIONS = f"""
WITH {MODELS},{MESSAGES},{_SCORABLE_SONGS_CTE},
latest AS (
    SELECT * FROM messages WHERE song_id IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY sent_at DESC, message_id DESC) = 1
),
songs AS (
    SELECT song_id, message_id, coalesce(latest.features, listed.features) AS features,
           CASE WHEN message_id IS NULL THEN 'kept'
                WHEN listed.features IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM listed FULL JOIN latest USING (song_id)
)
SELECT model_id, song_id, {PREDICTION} AS prediction, message_id, action
FROM models m, songs WHERE serving"""

EXPLAIN_PREDICTIONS = f"""
WITH {MODELS},{_SCORABLE_SONGS_CTE},
average AS (
    SELECT list(mean ORDER BY pos) AS features
    FROM (
        SELECT pos, avg(v) AS mean FROM (SELECT {unnest_with_pos("features", "v")} FROM listed) GROUP BY 1
    )
),
based AS (SELECT m.*, features AS centre, {PREDICTION} AS base_year FROM models m, average)
SELECT model_id, song_id, {PREDICTION} AS prediction, base_year,
       list_transform(features, lambda x, i: (x - centre[i]) * (weights[i] + list_sum(
           list_transform(features, lambda z, j:
               coalesce(weights[12 * i + j] + weights[12 * j + i], 0) * (z + centre[j]) / 2)
       ))) AS contributions
FROM based m, listed WHERE serving"""

RETRAIN_AND_PROMOTE_JOB = f"""
WITH RECURSIVE {MODELS},
statements(source, song_id, made_at, id, label, features) AS MATERIALIZED (
    SELECT 0, song_id, NULL, NULL, label, features FROM song_points
    UNION ALL SELECT 1, song_id, sent_at, message_id, label, features FROM song_feed
    UNION ALL SELECT 2, song_id, reported_at, report_id, release_year, NULL FROM year_reports
),
songs AS (
    SELECT song_id, last(label ORDER BY source, made_at, id) FILTER (isfinite(label)) AS label,
           last(features ORDER BY source, made_at, id)
               FILTER ({is_finite_list("features")}) AS features
    FROM statements WHERE source = 0 OR made_at IS NOT NULL GROUP BY song_id
),{usable_points("songs")},
examples AS MATERIALIZED ({split_examples(with_products("features"), "1")}),
cells AS ({GRID_CELLS}),{RIDGE_DESCENT},
measured(model_id, split, rmse) AS (
    SELECT model_id, split, sqrt(avg(pow({PREDICTION} - label, 2)))
    FROM models m, points WHERE serving GROUP BY ALL
    UNION ALL
    SELECT NULL, split, rmse FROM errors WHERE cell = (
        SELECT cell FROM validated WHERE NOT diverged ORDER BY round(val_rmse, 9), cell LIMIT 1
    )
)
SELECT coalesce(model_id::VARCHAR, 'retrained') AS contender,
       (SELECT count(*) FROM points) AS n_songs,
       max(rmse) FILTER (split = 'val') AS val_rmse, max(rmse) FILTER (split = 'test') AS test_rmse,
       row_number() OVER (ORDER BY round(val_rmse, 9), model_id NULLS LAST) = 1 AS promoted
FROM measured GROUP BY model_id HAVING count(*) = 3"""

RMSE = f"""{_WITH_SCORED}
SELECT model_id, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse
FROM scored WHERE serving GROUP BY ALL"""

EVALUATE_HOLDOUT = f"{_WITH_SCORED} SELECT * FROM holdout"

SELECT_BEST = f"""{_WITH_SCORED}
SELECT len(weights)::INT AS n_weights, count(*) OVER (PARTITION BY n_weights) AS n_candidates,
       model_id, val.rmse AS val_rmse, test.rmse AS test_rmse
FROM models
JOIN (SELECT * FROM holdout WHERE split = 'val') val USING (model_id)
LEFT JOIN (SELECT * FROM holdout WHERE split = 'test') test USING (model_id)
QUALIFY row_number() OVER (PARTITION BY n_weights ORDER BY round(val_rmse, 9), model_id) = 1"""

MODEL_LEADERBOARD = f"""{_WITH_SCORED}
SELECT row_number() OVER (ORDER BY round(rmse, 9), model_id)::INT AS place,
       model_id, model_name, rmse AS val_rmse,
       (SELECT sqrt(avg(pow(label - (SELECT avg(label) FROM points WHERE split = 'train'), 2)))
        FROM points WHERE split = 'val') AS baseline_rmse
FROM holdout JOIN models USING (model_id) WHERE split = 'val' QUALIFY place <= 10"""

ERROR_BY_DECADE = f"""{_WITH_SCORED}
SELECT model_id, (floor(floor(label) / 10) * 10)::BIGINT AS decade, count(*) AS n_rows,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored WHERE serving AND split = 'test' GROUP BY ALL"""

WORST_MISSES_PER_YEAR = f"""{_WITH_SCORED}
SELECT model_id, floor(label)::BIGINT AS release_year,
       row_number() OVER (
           PARTITION BY model_id, floor(label) ORDER BY round(abs(error), 9) DESC, song_id
       )::INT AS place,
       song_id, prediction, abs(error) AS abs_error
FROM scored WHERE serving QUALIFY place <= 5"""

COMPARE_MODELS_PAIRED = f"""{_WITH_SCORED},
val AS MATERIALIZED (SELECT * FROM scored WHERE split = 'val')
SELECT serving_id, challenger_id, avg(d) AS mean_diff, count(*) FILTER (d < -1e-9) AS n_better,
       CASE WHEN stddev_samp(d) >= 1e-9 THEN avg(d) * sqrt(count(*)) / stddev_samp(d) END AS t_value
FROM (
    SELECT s.model_id AS serving_id, c.model_id AS challenger_id,
           c.error * c.error - s.error * s.error AS d
    FROM val s JOIN val c USING (song_id) WHERE s.serving AND s.model_id <> c.model_id
)
GROUP BY ALL"""

PREDICTION_INTERVALS = f"""{_WITH_SCORED},
margins AS (
    SELECT model_id, count(*) AS n_val,
           list(abs(error) ORDER BY abs(error))[(9 * (count(*) + 1) + 9) // 10] AS half_width
    FROM scored WHERE serving AND split = 'val' GROUP BY model_id
),
covered AS (
    SELECT model_id, count(*) AS n_test, avg((abs(error) <= half_width + 1e-9)::INT) AS coverage
    FROM scored LEFT JOIN margins USING (model_id)
    WHERE serving AND split = 'test' GROUP BY model_id
)
SELECT model_id, coalesce(n_val, 0) AS n_val, coalesce(n_test, 0) AS n_test, half_width, coverage
FROM models LEFT JOIN margins USING (model_id) LEFT JOIN covered USING (model_id) WHERE serving"""
