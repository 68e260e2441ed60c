"""DuckDB SQL equivalents of the `modelling` queries that have a closed-form result."""

from adoptgauge.queries import common_sql as common
from adoptgauge.queries.common_sql import (
    FEATURE_NAMES,
    LATEST_FEATURES,
    TRAINING_WINDOW,
    finite_or_zero,
    project_and_label,
)

SCALER = f"""
SELECT feature, position, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
FROM {common.unpivot_features(TRAINING_WINDOW)} GROUP BY ALL
"""

FEATURE_CORRELATION = f"WITH training AS MATERIALIZED {TRAINING_WINDOW}" + common.union_all(
    f"""
    SELECT '{feature_a}' AS feature_a, '{feature_b}' AS feature_b, covar_pop(a, b) AS covariance,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
    FROM (SELECT {finite_or_zero(feature_a)} AS a, {finite_or_zero(feature_b)} AS b FROM training)"""
    for feature_a in FEATURE_NAMES
    for feature_b in FEATURE_NAMES
)

_WITH_MODEL_DAYS = """(
    SELECT *, row_number() OVER () AS row_id,
           (SELECT max(as_of) FROM segment_models WHERE as_of <= dt) AS in_force,
           (SELECT max(as_of) FROM segment_models WHERE as_of < dt) AS earlier
    FROM feature_history)"""

RELABELLED_HISTORY = f"""
SELECT customer_id, dt, as_of AS model_as_of, point, label, distance
FROM {project_and_label(_WITH_MODEL_DAYS, 'm.as_of = f.in_force')}
UNION ALL
SELECT customer_id, dt, NULL, NULL, NULL, NULL FROM {_WITH_MODEL_DAYS} WHERE in_force IS NULL
"""

SEGMENT_ALIGNMENT = f"""
WITH numbered AS MATERIALIZED {_WITH_MODEL_DAYS},
tally AS (
    SELECT own.as_of, own.label, previous.label AS previous_label, count(*) AS n
    FROM {project_and_label('numbered', 'm.as_of = f.dt')} own
    JOIN {project_and_label('numbered', 'm.as_of = f.earlier')} previous USING (row_id) GROUP BY ALL),
maps AS (
    SELECT [code // 64, code // 16 % 4, code // 4 % 4, code % 4] AS targets FROM range(256) codes(code)
    WHERE list_unique(targets) = 4),
best AS (
    SELECT as_of, targets FROM tally JOIN maps ON targets[label + 1] = previous_label GROUP BY as_of, targets
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY sum(n) DESC, targets) = 1)
SELECT b.as_of, segment::INT AS segment, previous_segment::INT AS previous_segment,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (previous_label = previous_segment), 0)::BIGINT AS n_agreeing
FROM (SELECT as_of, unnest(range(4)) AS segment, unnest(targets) AS previous_segment FROM best) b
LEFT JOIN tally t ON t.as_of = b.as_of AND t.label = b.segment GROUP BY 1, 2, 3
"""

MODEL_AGREEMENT = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {LATEST_FEATURES}),
partners AS (
    SELECT older.as_of, older.label = newest.label AS same,
           count(*) OVER (PARTITION BY older.as_of, older.label, newest.label) - 1 AS in_both,
           count(*) OVER (PARTITION BY older.as_of, older.label) - 1 AS in_older,
           count(*) OVER (PARTITION BY older.as_of, newest.label) - 1 AS in_newest
    FROM {project_and_label('numbered', 'true')} older JOIN {project_and_label('numbered')} newest USING (row_id)),
pairs AS (
    SELECT as_of, count(*) AS n_rows, avg(same::INT) AS same_label_share, sum(in_both) / 2 AS agreeing,
           (sum(in_older) + sum(in_newest)) / 4 AS at_most,
           sum(in_older) * sum(in_newest) / nullif(2 * n_rows * (n_rows - 1), 0) AS by_chance
    FROM partners GROUP BY as_of)
SELECT as_of, n_rows, same_label_share,
       coalesce((agreeing - by_chance) / nullif(at_most - by_chance, 0), 1) AS adjusted_rand
FROM pairs
"""

SEGMENT_OUTLIERS = f"""
SELECT label AS segment, (row_number() OVER (PARTITION BY label ORDER BY distance DESC, customer_id))::INT AS place,
       customer_id, distance
FROM (SELECT * FROM {project_and_label(LATEST_FEATURES)} WHERE customer_id != ''
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance DESC, label) = 1)
QUALIFY place <= 20
"""

# Brute-force comparison of all row pairs within each day; only feasible for small tables.
DAILY_SQUARED_SILHOUETTE = f"""
WITH points AS MATERIALIZED (
    SELECT dt, point, label, distance, row_number() OVER () AS row_id FROM {project_and_label('feature_history')}),
reach AS (
    SELECT p.row_id, p.label = q.label AS own, avg(list_distance(p.point, q.point) ** 2) AS mean_square
    FROM points p JOIN points q ON q.dt = p.dt AND q.row_id != p.row_id GROUP BY p.row_id, p.label, q.label),
sides AS (
    SELECT row_id, min(mean_square) FILTER (own) AS a, min(mean_square) FILTER (NOT own) AS b FROM reach GROUP BY ALL)
SELECT dt, count(*) AS n_rows, count(DISTINCT label)::INT AS n_labels,
       CASE WHEN n_labels = 1 THEN -1 ELSE avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette,
       avg(distance ** 2) AS mean_sq_distance
FROM points LEFT JOIN sides USING (row_id) GROUP BY dt
"""

SEGMENT_BOUNDARIES = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, point, label, as_of FROM {project_and_label(LATEST_FEATURES)}),
rivals AS (
    SELECT n, point, label, centroids[label + 1] AS own, unnest(centroids) AS other, unnest(range(4))::INT AS neighbour
    FROM numbered JOIN segment_models USING (as_of)),
closest AS (
    SELECT label, neighbour,
           (list_distance(point, other) ** 2 - list_distance(point, own) ** 2) / 2 / list_distance(own, other) AS gap
    FROM rivals WHERE neighbour != label QUALIFY row_number() OVER (PARTITION BY n ORDER BY gap, neighbour) = 1)
SELECT label AS segment, neighbour, count(*) AS n_rows, count(*) FILTER (gap < 0.1) AS n_borderline,
       avg(gap) AS mean_distance
FROM closest GROUP BY ALL
"""
