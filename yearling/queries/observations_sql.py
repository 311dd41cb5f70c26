"""DuckDB reference SQL for the queries in `observations`."""

from yearling.queries.shared_sql import (
    MESSAGES,
    POINTS,
    is_finite_list,
    unnest_with_pos,
    split,
    usable_points,
    with_products,
)

VALIDATE_POINTS = f"""
SELECT CASE WHEN NOT coalesce(isfinite(label), false) THEN 'bad_label'
            WHEN coalesce(len(features), 0) = 0 THEN 'no_features'
            WHEN len(features) <> 12 THEN 'wrong_width'
            WHEN NOT {is_finite_list("features")} THEN 'bad_feature'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, min(song_id) AS first_song_id
FROM song_points GROUP BY verdict"""

PROJECT_COLUMNS = """
SELECT song_id, label, features[3] AS f2, features[4] AS f3, features[5] AS f4 FROM song_points"""

SHIFT_LABELS = f"""
WITH {POINTS}
SELECT song_id, y AS label, features, label_offset, max(points.label) OVER () AS max_year
FROM points"""

SLICE_FEATURES = "SELECT song_id, label, features[1:3] AS features FROM song_points"

RANDOM_SPLIT = f"SELECT song_id, {split('song_id')} AS split FROM song_points"

TWO_WAY_INTERACTIONS = f"""
SELECT song_id, label, {with_products("s.features")} AS features
FROM song_points s WHERE {is_finite_list("s.features")}"""

HEAD_ROWS = f"""
WITH {POINTS}
SELECT split, row_number() OVER (PARTITION BY split ORDER BY song_id)::INT AS place,
       song_id, label, features
FROM points QUALIFY place <= 10"""

SPLIT_PROFILE = f"""
SELECT {split("song_id")} AS split, count(*) AS n_rows,
       count(*) FILTER (isfinite(label) AND {is_finite_list("features")}) AS n_usable,
       min(len(features))::INT AS min_width, max(len(features))::INT AS max_width
FROM song_points GROUP BY split"""

FEATURE_SUMS = f"""
WITH {POINTS}
SELECT coalesce(part, 'all') AS split, pos, sum(value) AS total
FROM (SELECT split AS part, {unnest_with_pos("features", "value")} FROM points)
GROUP BY GROUPING SETS ((part, pos), (pos))"""

LABEL_RANGE = f"""
WITH {POINTS}
SELECT min(label) AS min_label, max(label) AS max_label, max(y) AS max_shifted FROM points"""

LABEL_MEAN = (
    f"WITH {POINTS} SELECT avg(label) AS mean_label FROM points WHERE split = 'train'"
)

BASELINE_RMSE = f"""
WITH {POINTS}
SELECT split, count(*) AS n_rows, mean_label, sqrt(avg(pow(label - mean_label, 2))) AS rmse
FROM points, (SELECT avg(label) AS mean_label FROM points WHERE split = 'train')
GROUP BY ALL"""

YEAR_PROFILE = f"""
WITH {POINTS}
SELECT release_year, pos, count(*) AS n_rows, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT floor(label)::BIGINT AS release_year, {unnest_with_pos("features", "value")} FROM points)
GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH {usable_points("wide_points", "90")},
cells AS (SELECT song_id, {unnest_with_pos("list_append(features, label)", "value")} FROM points),
measured AS (
    SELECT a.pos AS pos_i, b.pos AS pos_j, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b ON a.song_id = b.song_id AND a.pos < b.pos
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT pos_i::INT AS pos_i, pos_j::INT AS pos_j, correlation
FROM range(91) i(pos_i) JOIN range(91) j(pos_j) ON pos_i < pos_j
LEFT JOIN measured USING (pos_i, pos_j)"""

FEATURE_DRIFT_BY_WEEK = f"""
WITH {MESSAGES},
weekly AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(sent_at)))::DATE AS week_start,
           {unnest_with_pos("features", "value")}
    FROM messages WHERE sent_at IS NOT NULL
),
usual AS (
    SELECT pos, value, count(*) AS n
    FROM (SELECT {unnest_with_pos("features", "value")} FROM song_points WHERE {is_finite_list("features")})
    GROUP BY ALL
),
mixed AS (
    SELECT week_start, pos, value, 1 AS in_week, 0 AS in_catalogue FROM weekly
    UNION ALL
    SELECT week_start, pos, value, 0, n FROM usual, (SELECT DISTINCT week_start FROM weekly)
),
gaps AS (
    SELECT *, abs(sum(in_week) OVER up_to / sum(in_week) OVER whole
                  - sum(in_catalogue) OVER up_to / sum(in_catalogue) OVER whole) AS gap
    FROM mixed
    WINDOW whole AS (PARTITION BY week_start, pos),
           up_to AS (PARTITION BY week_start, pos ORDER BY value)
)
SELECT week_start, pos, sum(in_week)::BIGINT AS n_messages,
       sum(value * in_week) / sum(in_week) - sum(value * in_catalogue) / sum(in_catalogue)
           AS mean_shift,
       max(gap) AS max_gap
FROM gaps GROUP BY week_start, pos HAVING sum(in_catalogue) > 0"""
