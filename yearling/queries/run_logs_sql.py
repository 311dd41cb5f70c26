"""DuckDB reference SQL for the queries in `run_logs`."""

from yearling.queries.shared_sql import PAIRS

SQUARED_ERROR = """
SELECT DISTINCT score_id, run_id,
       CASE WHEN isfinite(label) AND isfinite(prediction) THEN pow(label - prediction, 2) END
           AS squared_error
FROM scored_pairs"""

RMSE_BY_RUN = f"""
WITH {PAIRS},
logged AS (SELECT run_id, count(DISTINCT score_id) AS n_logged FROM scored_pairs GROUP BY run_id)
SELECT run_id, count(error) AS n_pairs, n_logged - count(error) AS n_skipped,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(label) < max(label) THEN 1 - avg(error * error) / var_pop(label) END AS r2
FROM logged LEFT JOIN pairs USING (run_id) GROUP BY run_id, n_logged"""

ACCURACY_BY_RUN = f"""
WITH {PAIRS}
SELECT run_id, count(*) AS n_pairs, years, count(*) FILTER (abs(error) <= years) / count(*) AS share
FROM pairs, (VALUES (1), (2), (5), (10), (20)) tolerances(years) GROUP BY run_id, years"""

PREDICTED_VS_ACTUAL = f"""
WITH {PAIRS}
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY run_id, actual_decade) AS share
FROM (
    SELECT run_id, least(greatest(floor(label / 10) * 10, 1920), 2010)::INT AS actual_decade,
           least(greatest(floor(prediction / 10) * 10, 1920), 2010)::INT AS predicted_decade,
           count(*) AS n_pairs
    FROM pairs GROUP BY ALL
)"""

CALIBRATION_BY_RUN = f"""
WITH {PAIRS}
SELECT run_id, decile, count(*) AS n_pairs, avg(prediction) AS mean_prediction,
       avg(label) AS mean_label
FROM (
    SELECT *, (10 * (rank() OVER (PARTITION BY run_id ORDER BY prediction) - 1)
               // count(*) OVER (PARTITION BY run_id))::INT AS decile
    FROM pairs
)
GROUP BY ALL"""

ROLLING_RMSE = f"""
WITH {PAIRS},
dated AS (SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS day, error FROM pairs)
SELECT run_id, days.day, count(*) FILTER (dated.day = days.day) AS n_pairs,
       sqrt(avg(error * error) FILTER (dated.day = days.day)) AS day_rmse,
       count(*) AS week_pairs, sqrt(avg(error * error)) AS week_rmse
FROM (SELECT DISTINCT run_id, day FROM dated) days JOIN dated USING (run_id)
WHERE dated.day BETWEEN days.day - 6 AND days.day
GROUP BY run_id, days.day"""
