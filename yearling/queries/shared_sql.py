"""DuckDB SQL fragments shared by the reference queries.

The SQL implements the definitions row by row, independently of the Spark code's optimisations.
"""


def draw(key: str, seed: str = "42") -> str:
    """Build SQL for a seeded hash of `key`, as an integer in [0, 2^32)."""
    return f"('0x' || substr(md5({seed} || ':' || {key}), 1, 8))::BIGINT"


def split(key: str, seed: str = "42", train: float = 0.8, val: float = 0.9) -> str:
    u = f"{draw(key, seed)} / 4294967296::DOUBLE"
    return f"CASE WHEN {u} < {train} THEN 'train' WHEN {u} < {val} THEN 'val' ELSE 'test' END"


def is_finite_list(values: str, lengths: str = "12") -> str:
    finite = f"list_filter({values}, lambda v: isfinite(v))"
    return f"coalesce(len({values}) IN ({lengths}) AND len({finite}) = len({values}), false)"


def with_products(values: str) -> str:
    products = (
        f"list_transform({values}, lambda p: list_transform({values}, lambda q: p * q))"
    )
    return f"list_concat({values}, flatten({products}))"


def unnest_with_pos(values: str, alias: str) -> str:
    """Build SELECT expressions that unnest a list into a zero-based `pos` and an `alias` column."""
    return f"(generate_subscripts({values}, 1) - 1)::INT AS pos, unnest({values}) AS {alias}"


def usable_points(
    table: str = "song_points", width: str = "12", key: str = "song_id"
) -> str:
    """Build the `points` CTE: valid rows with `split`, `label_offset` and shifted label `y`."""
    return f"""
points AS MATERIALIZED (
    SELECT *, {split(key)} AS split,
           min(label) OVER () AS label_offset, label - min(label) OVER () AS y
    FROM {table}
    WHERE {key} IS NOT NULL AND isfinite(label) AND {is_finite_list("features", width)}
)"""


def split_examples(terms: str, problem: str = "0") -> str:
    """Build the SELECT for `examples`: each point's `terms` plus a constant 1 for the intercept."""
    return f"SELECT {problem} AS problem, split, list_append({terms}, 1) AS a, y FROM points"


POINTS = usable_points()

MODELS = f"""
models AS MATERIALIZED (
    SELECT * FROM linear_models
    WHERE isfinite(intercept) AND isfinite(label_offset) AND {is_finite_list("weights", "12, 156")}
)"""

# The year that model `m` predicts from `features`.
PREDICTION = f"""(
    list_dot_product(
        m.weights, CASE WHEN len(m.weights) = 12 THEN features ELSE {with_products("features")} END
    ) + m.intercept + m.label_offset
)"""

MESSAGES = f"""
messages AS MATERIALIZED (
    SELECT DISTINCT ON (message_id) * FROM song_feed WHERE {is_finite_list("features")}
)"""

PAIRS = """
pairs AS MATERIALIZED (
    SELECT DISTINCT ON (score_id) *, prediction - label AS error
    FROM scored_pairs WHERE isfinite(label) AND isfinite(prediction)
)"""

# Gradient descent CTEs. The inputs are `examples(problem, split, a, y)` and `runs(problem, cell,
# step, max_iter, reg, tol, max_norm, start)`. `descent` holds every iterate, `fits` the final one
# per run (with a null `theta` if it diverged), and `errors` each fit's RMSE per split of its
# problem. A null `max_norm` disables the divergence check, so `theta` can grow without bound.
DESCENT = f"""
term_values AS MATERIALIZED (
    SELECT problem, pos, list(v ORDER BY id) AS vs, avg(v * y) AS target
    FROM (
        SELECT problem, id, y, {unnest_with_pos("a", "v")}
        FROM (SELECT *, row_number() OVER () AS id FROM examples WHERE split = 'train')
    )
    GROUP BY problem, pos
),
equations AS MATERIALIZED (
    SELECT problem, list(struct_pack(line, target) ORDER BY pos) AS lines
    FROM (
        SELECT problem, p.pos, p.target,
               list(list_dot_product(p.vs, q.vs) / len(p.vs) ORDER BY q.pos) AS line
        FROM term_values p JOIN term_values q USING (problem)
        GROUP BY ALL
    )
    GROUP BY problem
),
descent(problem, cell, t, theta, diverged, done) AS (
    SELECT problem, cell, 0, start::DOUBLE[], false, false FROM runs
    UNION ALL
    SELECT problem, cell, t, moved, blown_up,
           t >= max_iter OR blown_up
               OR (t >= 2 AND tol > 0 AND list_distance(moved, theta) < tol * greatest(norm, 1))
    FROM (
        SELECT *, sqrt(list_dot_product(moved, moved)) AS norm,
               coalesce(NOT norm <= max_norm, false) AS blown_up
        FROM (
            SELECT problem, cell, d.t + 1 AS t, theta, max_iter, tol, max_norm,
                   list_transform(lines, lambda e, i: theta[i] - step / sqrt(d.t + 1)
                       * (list_dot_product(e.line, theta) - e.target + reg * theta[i])) AS moved
            FROM descent d JOIN runs USING (problem, cell) JOIN equations USING (problem)
            WHERE NOT done
        )
    )
),
fits AS MATERIALIZED (
    SELECT problem, cell, step, max_iter, reg, diverged,
           CASE WHEN NOT diverged THEN t END AS iterations_run,
           CASE WHEN NOT diverged THEN theta END AS theta
    FROM descent JOIN runs USING (problem, cell) WHERE done
),
errors AS MATERIALIZED (
    SELECT problem, cell, split, count(*) AS n_rows,
           sqrt(avg(pow(list_dot_product(theta, a) - y, 2))) AS rmse
    FROM fits JOIN examples USING (problem)
    GROUP BY ALL
),
validated AS MATERIALIZED (
    SELECT fits.*, rmse AS val_rmse FROM fits JOIN errors USING (problem, cell) WHERE split = 'val'
)"""


def ridge_descent(tol: str) -> str:
    """Build ridge gradient descent CTEs for `cells(problem, cell, step, max_iter, reg)`.

    The weights are initialised to 0 and the intercept to 1.
    """
    return f"""
runs AS MATERIALIZED (
    SELECT problem, cell, step::DOUBLE AS step, max_iter, reg::DOUBLE AS reg, {tol} AS tol,
           1e12 AS max_norm, list_transform(range(size), lambda i: (i = size - 1)::DOUBLE) AS start
    FROM cells JOIN (SELECT problem, max(len(a)) AS size FROM examples GROUP BY ALL) USING (problem)
),{DESCENT}"""


RIDGE_DESCENT = ridge_descent("1e-3")

# Runs 50 iterations of plain gradient descent for each `problem` in `examples`.
PLAIN_DESCENT = f"""
runs AS MATERIALIZED (
    SELECT problem, 0 AS cell, 1e0 AS step, 50 AS max_iter, 0e0 AS reg, 0e0 AS tol,
           NULL::DOUBLE AS max_norm, list_transform(range(max(len(a))), lambda i: 0e0) AS start
    FROM examples GROUP BY problem
),{DESCENT}"""

PENALTY_CELLS = """
    SELECT 0 AS problem, cell, 1e0 AS step, 500 AS max_iter, reg
    FROM (VALUES (0, 1e-1), (1, 1e-10), (2, 1e-5), (3, 1e0)) penalties(cell, reg)"""

GRID_CELLS = """
    SELECT 1 AS problem, (n + 1)::INT AS cell, [1e-5, 1e-2, 1e-1, 1e0, 3e0][n // 15 + 1] AS step,
           [500, 5, 150][n // 5 % 3 + 1] AS max_iter,
           [1e-10, 1e-5, 1e-2, 1e-1, 1e0][n % 5 + 1] AS reg
    FROM range(75) numbers(n)"""

# The fragments below must be appended to a WITH clause that already defines `points`.

PLAIN_WEIGHTS = f"""
examples AS (SELECT 0 AS problem, split, features AS a, y FROM points),{PLAIN_DESCENT}
SELECT {unnest_with_pos("theta", "weight")}, (SELECT val_rmse FROM validated) AS val_rmse FROM fits"""

PENALTY_SEARCH = f"""
examples AS ({split_examples("features")}),
cells AS ({PENALTY_CELLS}),{RIDGE_DESCENT}
SELECT cell, reg, iterations_run, val_rmse, diverged,
       NOT diverged AND row_number() OVER (ORDER BY round(val_rmse, 9), cell) = 1 AS is_best
FROM validated"""

# The sweep runs for all four penalties, with cell IDs 10 * (penalty index + 1) + position.
STEP_SWEEP = f"""
examples AS ({split_examples("features")}),
penalties AS ({PENALTY_CELLS}),
cells AS (
    SELECT * FROM penalties
    UNION ALL
    SELECT 0, 10 * (cell + 1) + s.position, s.step, s.max_iter, reg
    FROM penalties, (
        VALUES (1, 1e-5, 500), (2, 1e-5, 5), (3, 1e1, 500), (4, 1e1, 5)
    ) s(position, step, max_iter)
),{RIDGE_DESCENT}
SELECT cell % 10 AS cell, step, max_iter, reg, iterations_run, val_rmse, diverged
FROM validated
WHERE cell // 10 - 1 = (
    SELECT cell FROM validated WHERE cell < 10 ORDER BY round(val_rmse, 9), cell LIMIT 1
)"""


def final_selection(grid_cells: str, tol: str) -> str:
    """Build the model selection CTEs, with the selected model in `chosen`.

    Problem 0 uses the base features and problem 1 adds interaction terms. Cell 0 of problem 1 is
    the untuned model, used as the fallback if no grid cell outperforms plain ridge.
    """
    return f"""
examples AS MATERIALIZED (
    {split_examples("features")} UNION ALL {split_examples(with_products("features"), "1")}
),
cells AS (
    {PENALTY_CELLS} UNION ALL {grid_cells} UNION ALL SELECT 1, 0, 1e0, 500, 1e-10
),{ridge_descent(tol)},
chosen AS (
    SELECT validated.*, rmse AS test_rmse
    FROM validated JOIN errors USING (problem, cell)
    WHERE split = 'test' AND problem = 1 AND cell = coalesce((
        SELECT cell FROM validated
        WHERE problem = 1 AND cell > 0 AND round(val_rmse, 9) < (
            SELECT coalesce(round(val_rmse, 9), 'inf') FROM validated WHERE problem = 0 AND cell = 0
        )
        ORDER BY round(val_rmse, 9), cell LIMIT 1
    ), 0)
),
baseline AS (
    SELECT split, sqrt(avg(pow(y - (SELECT avg(y) FROM points WHERE split = 'train'), 2))) AS rmse
    FROM points GROUP BY split
)"""


FINAL_SELECTION = final_selection(GRID_CELLS, "1e-3")

FINAL_TEST = f"""{FINAL_SELECTION}
SELECT step, max_iter, reg, val_rmse, test_rmse,
       (SELECT rmse FROM baseline WHERE split = 'test') AS baseline_rmse
FROM chosen"""
