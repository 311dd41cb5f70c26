"""DuckDB reference SQL for the gradient descent queries in `fits`."""

from yearling.queries.shared_sql import (
    DESCENT,
    MESSAGES,
    MODELS,
    PLAIN_DESCENT,
    PLAIN_WEIGHTS,
    POINTS,
    RIDGE_DESCENT,
    unnest_with_pos,
    split_examples,
    usable_points,
    with_products,
)


def _one_ridge_fit(points_cte: str, terms: str, reg: str) -> str:
    return f"""
WITH RECURSIVE {points_cte},
examples AS MATERIALIZED ({split_examples(terms)}),
cells(problem, cell, step, max_iter, reg) AS (VALUES (0, 0, 1, 500, {reg})),{RIDGE_DESCENT}"""


_VALIDATED = f"\nSELECT {unnest_with_pos('theta', 'coefficient')}, iterations_run, val_rmse FROM validated"

_COMMONEST_WIDTH = """
    SELECT len(features) FROM wide_points WHERE len(features) > 0
    GROUP BY ALL ORDER BY count(*) DESC, len(features) LIMIT 1"""

FIT_PLAIN_GD = f"WITH RECURSIVE {POINTS},{PLAIN_WEIGHTS}"

TRAINING_CURVE = f"""
WITH RECURSIVE {POINTS},
examples AS (SELECT 0 AS problem, split, features AS a, y FROM points),{PLAIN_DESCENT}
SELECT t + 1 AS iteration, sqrt(avg(pow(list_dot_product(theta, a) - y, 2))) AS rmse
FROM descent JOIN examples USING (problem) WHERE split = 'train' AND NOT done GROUP BY t"""

FIT_RIDGE_GD = f"""{_one_ridge_fit(POINTS, "features", "1e-1")}
SELECT {unnest_with_pos("theta", "coefficient")}, iterations_run,
       (SELECT min(label) FROM points) AS label_offset
FROM fits"""

FIT_INTERACTION_MODEL = (
    _one_ridge_fit(POINTS, with_products("features"), "1e-10") + _VALIDATED
)

FIT_ANY_WIDTH = (
    _one_ridge_fit(usable_points("wide_points", _COMMONEST_WIDTH), "features", "1e-1")
    + _VALIDATED
)

WARM_START_REFIT = f"""
WITH RECURSIVE {MESSAGES},{MODELS},
examples AS MATERIALIZED (
    SELECT model_id AS problem, 'train' AS split, label - label_offset AS y,
           list_append({with_products("features")}[1:len(weights)], 1) AS a
    FROM models, messages WHERE serving AND isfinite(label)
),
runs AS (
    SELECT model_id AS problem, 0 AS cell, 1e0 AS step, 50 AS max_iter, 1e-10 AS reg, 0e0 AS tol,
           NULL::DOUBLE AS max_norm,
           list_append(weights, intercept) AS start
    FROM models WHERE serving
),{DESCENT},
at_start AS (
    SELECT problem, sqrt(avg(pow(list_dot_product(start, a) - y, 2))) AS rmse_before
    FROM runs JOIN examples USING (problem) GROUP BY problem
)
SELECT problem AS model_id, theta[:-2] AS weights, theta[-1] AS intercept, rmse_before,
       rmse AS rmse_after
FROM fits JOIN errors USING (problem) JOIN at_start USING (problem)"""
