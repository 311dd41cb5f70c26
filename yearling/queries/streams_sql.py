"""DuckDB reference SQL for the queries in `streams`, after all input is processed."""

from yearling.queries.shared_sql import (
    MESSAGES,
    MODELS,
    PAIRS,
    PREDICTION,
    RIDGE_DESCENT,
    unnest_with_pos,
    split,
)
from yearling.queries.text_jobs_sql import LINES

STREAM_INGEST_LINES = f"""
WITH {LINES}
SELECT outcome, count(*) AS n_lines, min(label) AS min_label, max(label) AS max_label,
       avg(label) AS mean_label
FROM (
    SELECT if(is_good, {split("line_text")}, 'rejected') AS outcome,
           if(is_good, numbers[1], NULL) AS label
    FROM lines
)
GROUP BY outcome"""

STREAM_SCORE_FEED = f"""
WITH {MODELS},{MESSAGES}
SELECT model_id, message_id, song_id, sent_at, {PREDICTION} AS prediction
FROM models m, messages WHERE serving"""

STREAM_RMSE_WINDOWS = f"""
WITH {PAIRS}
SELECT run_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS window_start,
       count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs_error
FROM pairs WHERE scored_at IS NOT NULL GROUP BY ALL"""

STREAM_MATCH_REPORTS = f"""
WITH {MODELS},{MESSAGES}
SELECT model_id, message_id, report_id, song_id, release_year, {PREDICTION} AS prediction,
       pow(prediction - release_year, 2) AS squared_error
FROM messages JOIN (SELECT DISTINCT * FROM year_reports) USING (song_id), models m
WHERE serving AND release_year IS NOT NULL
  AND reported_at BETWEEN sent_at AND sent_at + INTERVAL 168 HOUR"""

STREAM_REFIT_RIDGE = f"""
WITH RECURSIVE {MESSAGES},
songs AS MATERIALIZED (
    SELECT * FROM messages WHERE song_id IS NOT NULL AND sent_at IS NOT NULL AND isfinite(label)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY sent_at DESC, message_id DESC) = 1
),
examples AS (
    SELECT 0 AS problem, 'train' AS split, list_append(features, 1) AS a,
           label - min(label) OVER () AS y
    FROM songs
),
cells(problem, cell, step, max_iter, reg) AS (VALUES (0, 0, 1, 500, 1e-1)),{RIDGE_DESCENT}
SELECT {unnest_with_pos("theta", "coefficient")}, (SELECT count(*) FROM songs) AS n_train,
       (SELECT min(label) FROM songs) AS label_offset
FROM fits"""
