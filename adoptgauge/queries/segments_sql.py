"""DuckDB SQL equivalents of the `segments` queries."""

from adoptgauge.queries import common_sql as common
from adoptgauge.queries.common_sql import DAILY_SEGMENTS, HISTORY_LABELS, hysteresis_sql

ASSIGNED_SEGMENTS = f"""
SELECT customer_id, score, new_label, segment, dt FROM {common.incremental_assignments_sql(common.FIRST_DAY_FEATURES)}
"""

HYSTERESIS_REPLAY = (
    f"SELECT *, segment != new_label AS held FROM {hysteresis_sql(HISTORY_LABELS)}"
)

DELTA_SWEEP = f"WITH history_labels AS MATERIALIZED {HISTORY_LABELS}" + common.union_all(
    f"""(
    WITH replayed AS MATERIALIZED {hysteresis_sql('(FROM history_labels)', delta)}
    SELECT {delta} AS delta, count(*) AS customer_days, count(y.dt) AS pairs,
           count(*) FILTER (t.segment != y.segment) AS switches, switches / nullif(pairs, 0) AS churn,
           count(*) FILTER (t.segment != t.new_label) AS held_days
    FROM replayed t LEFT JOIN replayed y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1)"""
    for delta in [0, 2, 5, 10, 15, 20]
)

CURRENT_SEGMENTS = f"""
SELECT customer_id, score, segment, min(dt) OVER (PARTITION BY customer_id) AS first_dt, dt AS last_dt,
       dt = (SELECT max(dt) FROM segment_history) AS is_current
FROM {DAILY_SEGMENTS} QUALIFY dt = max(dt) OVER (PARTITION BY customer_id)
"""

SEGMENT_TRANSITIONS = f"""
SELECT t.dt, y.segment AS from_segment, t.segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY t.dt, y.segment) AS share,
       avg(t.score::BIGINT - y.score) AS mean_score_change
FROM {DAILY_SEGMENTS} t JOIN {DAILY_SEGMENTS} y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1
GROUP BY 1, 2, 3
"""

SEGMENT_SPELLS = f"""
WITH daily AS {DAILY_SEGMENTS},
numbered AS (
    SELECT t.*, y.segment = n.segment AS neighbours_agree,
           count(*) FILTER (y.segment IS DISTINCT FROM t.segment)
               OVER (PARTITION BY t.customer_id ORDER BY t.dt) AS spell
    FROM daily t
    LEFT JOIN daily y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1
    LEFT JOIN daily n ON n.customer_id = t.customer_id AND n.dt = t.dt + 1)
SELECT customer_id, min(dt) AS first_dt, max(dt) AS last_dt, segment, count(*)::INT AS days, avg(score) AS mean_score,
       count(*) = 1 AND coalesce(bool_or(neighbours_agree), false) AS flip_flop
FROM numbered GROUP BY customer_id, spell, segment
"""

SEGMENT_PROFILES = f"""
SELECT dt, segment, feature, count(*) AS n_rows, avg(value) AS segment_mean, max(day_mean) AS overall_mean,
       segment_mean / nullif(overall_mean, 0) AS lift
FROM (SELECT *, avg(value) OVER (PARTITION BY dt, feature) AS day_mean
      FROM {common.unpivot_features('feature_history')} JOIN {DAILY_SEGMENTS} USING (customer_id, dt))
GROUP BY dt, segment, feature
"""

SEGMENT_RETENTION = f"""
WITH stays AS MATERIALIZED (
    SELECT s.segment, days, n.dt IS NOT NULL AS has_moved
    FROM ({SEGMENT_SPELLS}) s LEFT JOIN {DAILY_SEGMENTS} n ON n.customer_id = s.customer_id AND n.dt = last_dt + 1),
lengths AS (
    SELECT l.segment, l.days, count(*) FILTER (s.days > l.days OR has_moved) AS at_risk,
           count(*) FILTER (s.days = l.days AND has_moved) AS moved
    FROM (SELECT DISTINCT segment, days FROM stays) l JOIN stays s ON s.segment = l.segment AND s.days >= l.days
    GROUP BY ALL)
SELECT *, product(1 - moved / greatest(at_risk, 1)) OVER (PARTITION BY segment ORDER BY days) AS retention FROM lengths
"""

SEGMENT_CHANGES = f"""
WITH kept AS MATERIALIZED {DAILY_SEGMENTS},
steps AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM kept)),
earlier AS (SELECT s.dt, customer_id, score, segment FROM steps s JOIN kept k ON k.dt = s.previous_dt)
SELECT dt, customer_id,
       CASE WHEN e.dt IS NULL THEN 'insert' WHEN k.dt IS NULL THEN 'delete' ELSE 'update' END AS action,
       k.score, k.segment, previous_dt, e.score AS previous_score, e.segment AS previous_segment
FROM kept k FULL JOIN earlier e USING (dt, customer_id) JOIN steps USING (dt)
WHERE action != 'update' OR k.score IS DISTINCT FROM e.score OR k.segment IS DISTINCT FROM e.segment
"""
