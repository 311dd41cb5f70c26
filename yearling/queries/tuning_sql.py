"""DuckDB reference SQL for the gradient descent queries in `tuning`."""

from yearling.queries.shared_sql import (
    FINAL_SELECTION,
    FINAL_TEST,
    GRID_CELLS,
    MESSAGES,
    PENALTY_SEARCH,
    PLAIN_DESCENT,
    POINTS,
    RIDGE_DESCENT,
    STEP_SWEEP,
    draw,
    is_finite_list,
    split,
    split_examples,
    usable_points,
    with_products,
)


def _ridge_per_problem_sql(reg: str) -> str:
    return f"""
cells AS (
    SELECT DISTINCT problem, 0 AS cell, 1 AS step, 500 AS max_iter, {reg} AS reg FROM examples
),{RIDGE_DESCENT}"""


SEARCH_REG_SQL = f"WITH RECURSIVE {POINTS},{PENALTY_SEARCH}"

SWEEP_STEP_ITERS_SQL = f"WITH RECURSIVE {POINTS},{STEP_SWEEP}"

REFIT_AND_TEST_SQL = f"WITH RECURSIVE {POINTS},{FINAL_TEST}"

PREDICT_UNLABELLED_SONGS_SQL = f"""
WITH RECURSIVE {POINTS},{FINAL_SELECTION},
undated AS MATERIALIZED (
    SELECT * FROM song_points
    WHERE NOT coalesce(isfinite(label), false) AND {is_finite_list("features")}
)
SELECT song_id, artist_id,
       list_dot_product(theta, list_append({with_products("features")}, 1))
           + (SELECT min(label) FROM points) AS prediction
FROM undated, chosen WHERE theta IS NOT NULL"""

SEARCH_FULL_GRID_SQL = f"""
WITH RECURSIVE {POINTS},
examples AS MATERIALIZED ({split_examples(with_products("features"), "1")}),
cells AS ({GRID_CELLS}),{RIDGE_DESCENT}
SELECT cell, step, max_iter, reg, iterations_run, val_rmse, diverged FROM validated"""

SEARCH_CUSTOM_GRID_SQL = f"""
WITH RECURSIVE {POINTS},
examples AS MATERIALIZED (
    {split_examples("features")} UNION ALL {split_examples(with_products("features"), "1")}
),
cells AS (
    SELECT interactions::INT AS problem, cell_id AS cell, step, max_iter, reg FROM search_cells
    WHERE isfinite(step) AND step > 0 AND max_iter > 0 AND isfinite(reg) AND reg >= 0
),{RIDGE_DESCENT}
SELECT cell_id, search_name,
       CASE WHEN diverged THEN 'diverged' WHEN NOT diverged THEN 'ok' ELSE 'invalid' END AS status,
       val_rmse,
       val_rmse IS NOT NULL AND row_number() OVER (
           PARTITION BY search_name ORDER BY round(val_rmse, 9), cell_id
       ) = 1 AS is_best
FROM search_cells LEFT JOIN validated ON cell = cell_id
WHERE (SELECT count(DISTINCT split) FROM points WHERE split <> 'test') = 2"""

CROSS_VALIDATE_PENALTY_SQL = f"""
WITH RECURSIVE {POINTS},
folded AS (SELECT *, ({draw("song_id")} % 5)::INT AS fold FROM points WHERE split <> 'test'),
folds AS (SELECT fold AS problem, count(*) AS n_rows FROM folded GROUP BY fold),
examples AS MATERIALIZED (
    SELECT problem, if(fold = problem, 'val', 'train') AS split, list_append(features, 1) AS a, y
    FROM folded, folds
),
cells AS (
    SELECT problem, n_rows, cell::INT AS cell, 1 AS step, 500 AS max_iter,
           [1e-10, 1e-5, 1e-2, 1e-1, 1e0][cell] AS reg
    FROM folds, range(1, 6) numbers(cell)
),{RIDGE_DESCENT}
SELECT cell, problem AS fold, cells.reg, n_rows, val_rmse AS rmse,
       avg(val_rmse) OVER (PARTITION BY cell) AS mean_rmse
FROM cells LEFT JOIN validated USING (problem, cell)"""

SPLIT_SEED_STABILITY_SQL = f"""
WITH RECURSIVE {POINTS},
seeds AS (SELECT seed::INT AS problem FROM range(42, 52) numbers(seed)),
examples AS MATERIALIZED (
    SELECT problem, {split("song_id", "problem")} AS split, list_append(features, 1) AS a, y
    FROM points, seeds
),{_ridge_per_problem_sql("1e-1")},
guesses AS (SELECT problem, avg(y) AS guess FROM examples WHERE split = 'train' GROUP BY problem)
SELECT problem AS seed, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'val') AS n_val,
       sqrt(avg(pow(y - guess, 2)) FILTER (split = 'val')) AS baseline_rmse,
       max(val_rmse) AS val_rmse
FROM seeds LEFT JOIN examples USING (problem) LEFT JOIN guesses USING (problem)
LEFT JOIN validated USING (problem)
GROUP BY problem"""

FEATURE_COUNT_CURVE_SQL = f"""
WITH RECURSIVE {POINTS},
examples AS MATERIALIZED (
    SELECT k::INT AS problem, split, features[1:k] AS a, y FROM points, range(1, 13) numbers(k)
),{PLAIN_DESCENT}
SELECT problem AS n_features, max(rmse) FILTER (split = 'train') AS train_rmse,
       max(rmse) FILTER (split = 'val') AS val_rmse
FROM errors GROUP BY problem"""

FEATURE_ABLATION_SQL = f"""
WITH RECURSIVE {POINTS},
examples AS MATERIALIZED (
    SELECT problem, split, list_append({with_products("kept")}, 1) AS a, y
    FROM (
        SELECT dropped::INT AS problem, split, y,
               list_filter(features, lambda v, i: i - 1 <> dropped) AS kept
        FROM points, range(-1, 12) numbers(dropped)
    )
),{_ridge_per_problem_sql("1e-10")}
SELECT problem AS dropped_pos, iterations_run, val_rmse FROM validated"""

ARTIST_HOLDOUT_EVAL_SQL = f"""
WITH RECURSIVE {usable_points(key="artist_id")},
examples AS ({split_examples("features")}),{_ridge_per_problem_sql("1e-1")}
SELECT split, n_rows, count(DISTINCT artist_id) AS n_artists,
       sqrt(avg(pow(y - (SELECT avg(y) FROM points WHERE split = 'train'), 2))) AS baseline_rmse,
       rmse
FROM points JOIN errors USING (split) GROUP BY split, n_rows, rmse"""

BACKTEST_DAILY_REFIT_SQL = f"""
WITH RECURSIVE {MESSAGES},
dated AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS day, features, label - 1922 AS y
    FROM messages WHERE sent_at IS NOT NULL AND isfinite(label)
),
examples AS MATERIALIZED (
    SELECT problem, if(day = problem, 'val', 'train') AS split, list_append(features, 1) AS a, y
    FROM dated JOIN (SELECT DISTINCT day AS problem FROM dated) ON day <= problem
),{_ridge_per_problem_sql("1e-10")}
SELECT problem AS day, max(n_rows) FILTER (split = 'train') AS n_train,
       max(n_rows) FILTER (split = 'val') AS n_scored, max(rmse) FILTER (split = 'val') AS rmse
FROM errors GROUP BY problem"""
