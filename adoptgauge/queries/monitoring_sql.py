"""DuckDB SQL equivalents of the `monitoring` queries."""

from adoptgauge.queries.common_sql import (
    BRANCHES,
    DAILY_SEGMENTS,
    date_spine_sql,
    unpivot_features,
    points,
    psi,
    score_values_sql,
)

LATEST_DAY_POINTS = f"""
SELECT *, 'None' AS unit FROM {points('segment_history')} WHERE as_of = (SELECT max(dt) FROM segment_history)
"""

MERGED_POINTS = f"""
WITH stored AS (
    SELECT as_of, name, value,
           coalesce(array_to_string([concat(d.name, '=', d.value) FOR d IN dims], ','), '') AS dimension
    FROM metric_points
    QUALIFY row_number() OVER (PARTITION BY as_of, name, dimension ORDER BY emitted_at DESC, value DESC) = 1)
SELECT as_of, name, dimension, coalesce(fresh.value, stored.value) AS value,
       CASE WHEN fresh.value IS NULL THEN 'kept' WHEN stored.value IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM stored FULL JOIN {points('segment_history')} fresh USING (as_of, name, dimension)
"""

DASHBOARD_SERIES = """
SELECT name, as_of AS day, avg(value) AS value, count(*) AS n_points FROM metric_points
WHERE name IN ('Score_Mean', 'Score_StdDev') AND len(dims) = 0 AND as_of >= (SELECT max(as_of) - 6 FROM metric_points)
GROUP BY name, as_of
"""

ALARM_STATES = f"""
SELECT *, CASE WHEN (alarm = 'run_missing' AND (n_points = 0 OR round(value, 9) < 1))
                 OR (alarm = 'psi_high' AND round(value, 9) > 0.2)
                 OR (alarm = 'churn_high' AND round(value, 9) > 0.25) THEN 'ALARM' ELSE 'OK' END AS state
FROM (SELECT alarm, day, count(p.value) AS n_points,
             CASE WHEN alarm = 'run_missing' THEN sum(p.value) ELSE avg(p.value) END AS value
      FROM (SELECT day, unnest(['run_missing', 'psi_high', 'churn_high']) AS alarm,
                   unnest(['RunCompleted', 'PSI_Score', 'Segment_Churn']) AS metric
            FROM {date_spine_sql('SELECT as_of FROM metric_points')})
      LEFT JOIN (FROM metric_points WHERE len(dims) = 0) p ON p.as_of = day AND p.name = metric
      GROUP BY alarm, day)
"""

ALARM_EPISODES = f"""
SELECT alarm, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(value) AS peak_value,
       max(day) = (SELECT max(as_of) FROM metric_points) AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY alarm ORDER BY day))::INT AS episode
      FROM ({ALARM_STATES}) WHERE state = 'ALARM')
GROUP BY alarm, episode
"""

SCORE_PSI = f"SELECT * EXCLUDE (part) FROM {psi(score_values_sql('segment_history'))}"

FEATURE_PSI = f"""
SELECT dt, part AS feature, n_outside, psi, psi > 0.2 AS drifted
FROM {psi(f"(SELECT feature AS part, dt, value FROM {unpivot_features('feature_history')})")}
"""

SEGMENT_CHURN = """
WITH named AS (SELECT * FROM segment_history WHERE customer_id != '')
SELECT coalesce(t.dt, y.dt + 1) AS dt, count(t.segment = y.segment) AS pairs,
       count(*) FILTER (t.segment != y.segment) AS changed, changed / nullif(pairs, 0) AS churn,
       count(DISTINCT t.customer_id) FILTER (y.dt IS NULL) AS arrived,
       count(DISTINCT y.customer_id) FILTER (t.dt IS NULL) AS departed
FROM named t FULL JOIN named y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1
GROUP BY 1 HAVING count(t.dt) > 0 AND count(y.dt) > 0
"""

BRANCH_DRIFT = f"""
WITH placed AS MATERIALIZED (
    SELECT s.*, coalesce(home, 'unknown') AS branch
    FROM segment_history s LEFT JOIN {BRANCHES} USING (customer_id) WHERE customer_id != ''),
sizes AS (SELECT branch, dt, count(*) AS n_rows FROM placed GROUP BY ALL),
churned AS (
    SELECT t.branch, t.dt, avg((t.segment != y.segment)::INT) AS churn
    FROM placed t JOIN placed y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1 GROUP BY ALL),
drifted AS (SELECT part AS branch, dt, psi FROM {psi(score_values_sql('placed', 'branch'))})
SELECT branch, dt, n_rows, psi, churn,
       coalesce(psi > 0.2, false) AS psi_alarm, coalesce(churn > 0.25, false) AS churn_alarm
FROM sizes t LEFT JOIN drifted USING (branch, dt) LEFT JOIN churned USING (branch, dt)
WHERE EXISTS (SELECT 1 FROM sizes y WHERE y.branch = t.branch AND y.dt = t.dt - 1)
"""

HISTORY_COMPLETENESS = f"""
WITH featured AS (SELECT dt, customer_id, count(*) AS f FROM feature_history WHERE customer_id != '' GROUP BY ALL),
assigned AS (SELECT dt, customer_id, count(*) AS s FROM segment_history WHERE customer_id != '' GROUP BY ALL),
compared AS (FROM featured FULL JOIN assigned USING (dt, customer_id))
SELECT *, CASE WHEN feature_rows = 0 AND segment_rows = 0 THEN 'no_run'
               WHEN segment_rows = 0 THEN 'no_segments' WHEN feature_rows = 0 THEN 'no_features'
               WHEN greatest(unassigned, without_features, doubled) > 0 THEN 'mismatch' ELSE 'complete' END AS status
FROM (SELECT day AS dt,
             (SELECT count(*) FROM feature_history h WHERE h.dt = day) AS feature_rows,
             (SELECT count(*) FROM segment_history h WHERE h.dt = day) AS segment_rows,
             (SELECT count(*) FROM compared c WHERE c.dt = day AND s IS NULL) AS unassigned,
             (SELECT count(*) FROM compared c WHERE c.dt = day AND f IS NULL) AS without_features,
             (SELECT count(*) FROM compared c WHERE c.dt = day AND (f > 1 OR s > 1)) AS doubled
      FROM {date_spine_sql('SELECT dt FROM feature_history UNION SELECT dt FROM segment_history')})
"""

ALIGNED_CHURN = f"""
WITH pairs AS (
    SELECT t.dt, t.segment, y.segment AS previous, unnest(range(256)) AS code
    FROM {DAILY_SEGMENTS} t JOIN {DAILY_SEGMENTS} y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1),
numberings AS (
    SELECT dt, [code // 64, code // 16 % 4, code // 4 % 4, code % 4] AS targets, count(*) AS customers,
           avg((segment != previous)::INT) AS churn,
           avg((CASE WHEN segment BETWEEN 0 AND 3 THEN targets[segment + 1] ELSE segment END != previous)::INT)
               AS left_over
    FROM pairs WHERE list_unique(targets) = 4 GROUP BY dt, targets)
SELECT dt, customers, churn, min(left_over) AS aligned_churn, min(left_over) < churn AS renumbered
FROM numberings GROUP BY dt, customers, churn
"""
