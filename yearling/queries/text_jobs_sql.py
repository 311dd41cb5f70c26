"""DuckDB reference SQL for the queries in `text_jobs`."""

from yearling.queries import shared_sql as shared

_NUMBER_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"

# Parse each line's fields into `numbers`; fields that are not finite decimals become null.
LINES = f"""
lines AS MATERIALIZED (
    SELECT *, {shared.is_finite_list("numbers", "13")} AS is_good
    FROM (
        SELECT *, list_transform(string_split(line_text, ','), lambda field:
            CASE WHEN regexp_full_match(field, '{_NUMBER_PATTERN}') AND isfinite(try_cast(field AS DOUBLE))
                 THEN try_cast(field AS DOUBLE) END) AS numbers
        FROM song_lines
    )
)"""

_RECORDS = "(SELECT line_text, numbers[1] AS label, numbers[2:] AS features FROM lines)"
_WITH_POINTS = (
    f"WITH RECURSIVE {LINES},{shared.usable_points(_RECORDS, key='line_text')}"
)

SCAN_TEXT_RECORDS = "SELECT line_text FROM song_lines"

PARSE_LABELED_RECORDS = f"""
WITH {LINES}
SELECT line_id,
       CASE WHEN regexp_full_match(line_text, '[ \\t]*') THEN 'blank'
            WHEN numbers[1] IS NULL THEN 'bad_label'
            WHEN list_count(numbers) < len(numbers) THEN 'bad_feature'
            ELSE 'ok' END AS status,
       len(numbers)::INT AS n_fields,
       CASE WHEN status = 'ok' THEN numbers[1] END AS label,
       CASE WHEN status = 'ok' THEN numbers[2:] END AS features
FROM lines"""

VALIDATE_TEXT_FILES = f"""
WITH {LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_good) AS n_bad,
       min(place) FILTER (NOT is_good) AS first_bad_line, bool_and(is_good) AS accepted
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place FROM lines)
GROUP BY file_name"""

ACCEPTANCE_CHECKS_JOB = f"""
{_WITH_POINTS},
checks(check_name, observed, expected) AS (
    SELECT 'min_year', min(label), NULL::DOUBLE FROM points
    UNION ALL SELECT 'max_year', max(label), NULL FROM points
    UNION ALL SELECT 'min_shifted', min(y), 0 FROM points
    UNION ALL SELECT 'max_shifted', max(y), 89 FROM points
    UNION ALL SELECT 'mean_train', avg(y), NULL FROM points WHERE split = 'train'
    UNION ALL SELECT 'n_train', count(*), NULL FROM points WHERE split = 'train'
    UNION ALL SELECT 'n_val', count(*), NULL FROM points WHERE split = 'val'
    UNION ALL SELECT 'n_test', count(*), NULL FROM points WHERE split = 'test'
    UNION ALL SELECT 'n_total', count(*), (SELECT count(*) FROM lines) FROM points
    UNION ALL SELECT 'sum_f2_all', sum(features[3]), NULL FROM points
    UNION ALL SELECT 'sum_f2_train', sum(features[3]), NULL FROM points WHERE split = 'train'
    UNION ALL SELECT 'sum_f3_val', sum(features[4]), NULL FROM points WHERE split = 'val'
    UNION ALL SELECT 'sum_f4_test', sum(features[5]), NULL FROM points WHERE split = 'test'
)
SELECT *, CASE WHEN expected IS NOT NULL THEN coalesce(observed = expected, false) END AS passed
FROM checks"""

PREPARE_SPLITS_JOB = (
    f"{_WITH_POINTS} SELECT split, y AS label, label_offset, features FROM points"
)

BASELINE_RMSE_JOB_SQL = f"""
{_WITH_POINTS}
SELECT split, count(*) AS n_rows, mean_label, sqrt(avg(pow(y - mean_label, 2))) AS rmse
FROM points, (SELECT avg(y) AS mean_label FROM points WHERE split = 'train')
GROUP BY ALL"""

GRADIENT_DESCENT_JOB_SQL = f"{_WITH_POINTS},{shared.PLAIN_WEIGHTS}"

PENALTY_SEARCH_JOB_SQL = f"{_WITH_POINTS},{shared.PENALTY_SEARCH}"

STEP_SWEEP_JOB_SQL = f"{_WITH_POINTS},{shared.STEP_SWEEP}"

REFIT_AND_TEST_JOB_SQL = f"{_WITH_POINTS},{shared.FINAL_TEST}"

YEAR_PREDICTION_JOB_SQL = f"""
{_WITH_POINTS},
plain AS (WITH RECURSIVE {shared.PLAIN_WEIGHTS}),{shared.FINAL_SELECTION},
stages(stage, step, max_iter, reg, val_rmse, test_rmse) AS (
    SELECT 'final', step, max_iter, reg, val_rmse, test_rmse FROM chosen
    UNION ALL
    SELECT 'baseline', NULL, NULL, NULL,
           max(rmse) FILTER (split = 'val'), max(rmse) FILTER (split = 'test')
    FROM baseline
    UNION ALL
    SELECT 'plain', 1, 50, NULL, max(val_rmse), NULL FROM plain
    UNION ALL
    SELECT if(problem = 0, 'ridge', 'interaction'), step, max_iter, reg, val_rmse, NULL
    FROM validated WHERE (problem, cell) IN ((0, 0), (1, 46))
    UNION ALL (
        SELECT 'tuned', step, max_iter, reg, val_rmse, NULL
        FROM validated WHERE problem = 0 ORDER BY round(val_rmse, 9), cell LIMIT 1
    )
)
SELECT * FROM stages WHERE EXISTS (SELECT * FROM chosen)"""

_CUSTOM_POINTS = f"""
points AS MATERIALIZED (
    SELECT * REPLACE ({shared.split("line_text", "7", train=0.6, val=0.8)} AS split)
    FROM ({_WITH_POINTS} SELECT * FROM points)
)"""

_CUSTOM_PARAM_GRID = """
    SELECT 1, (n + 1)::INT,
           [5e-1, 2e0][n // 4 + 1], [50, 300][n // 2 % 2 + 1], [1e-8, 1e-3][n % 2 + 1]
    FROM range(8) numbers(n)"""

_YEAR_PREDICTIONS = f"""
listed AS MATERIALIZED (SELECT * FROM song_points WHERE {shared.is_finite_list("features")})
SELECT song_id,
       list_dot_product(theta, list_append({shared.with_products("features")}, 1))
           + (SELECT min(label) FROM points) AS prediction,
       test_rmse
FROM listed, chosen WHERE theta IS NOT NULL"""

STUDY_AND_PREDICT_JOB_SQL = f"""
SELECT 'standard' AS study, * FROM ({_WITH_POINTS},{shared.FINAL_SELECTION},{_YEAR_PREDICTIONS})
UNION ALL
SELECT 'custom', * FROM (
    WITH RECURSIVE {_CUSTOM_POINTS},{shared.final_selection(_CUSTOM_PARAM_GRID, "0e0")},{_YEAR_PREDICTIONS}
)"""

FIT_STORED_SPLITS_JOB_SQL = f"""
{_WITH_POINTS},
examples AS MATERIALIZED (
    SELECT 0 AS problem, split, features AS a, y FROM points
    UNION ALL {shared.split_examples("features", "1")}
),
runs AS MATERIALIZED (
    SELECT *, 0 AS cell, 1e0 AS step, 1e12 AS max_norm,
           list_transform(range(12 + problem), lambda i: (i = 12)::DOUBLE) AS start
    FROM (VALUES (0, 50, 0e0, 0e0), (1, 500, 1e-1, 1e-3)) settings(problem, max_iter, reg, tol)
),{shared.DESCENT}
SELECT if(problem = 0, 'plain', 'ridge') AS model, split, label_offset, count(*) AS n_rows,
       avg(list_dot_product(theta, a) + label_offset) AS mean_prediction,
       sqrt(avg(pow(list_dot_product(theta, a) - y, 2))) AS rmse
FROM fits JOIN examples USING (problem), (SELECT min(label) AS label_offset FROM points)
GROUP BY ALL"""
