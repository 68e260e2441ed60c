"""DuckDB SQL batch equivalents of the final tables produced by the `streams` queries."""

from adoptgauge.queries import common_sql as common
from adoptgauge.queries.behaviour_sql import valid_events_sql
from adoptgauge.queries.monitoring_sql import ALARM_STATES

# These events arrive as CSV, where empty fields are read as null.
CURATED_EVENTS = f"""
SELECT DISTINCT customer_id, t AS event_time, nullif(channel, '') AS channel, nullif(event, '') AS event,
       nullif(session_id, '') AS session_id, t::DATE AS event_date
FROM {valid_events_sql('channel_events')}
"""

CHANNEL_ACTIVITY = f"""
SELECT date_trunc('hour', {common.instant('ts')}) AS hour_start, channel, count(*) AS n_events,
       count(*) FILTER (event = 'login') AS logins
FROM channel_events WHERE hour_start IS NOT NULL GROUP BY ALL
"""

TRAILING_LOGINS = f"""
SELECT customer_id, day, count(*) AS app_logins_30d
FROM {valid_events_sql('channel_events')}
JOIN {common.date_spine_sql("VALUES (DATE '2024-03-01'), (DATE '2024-03-14')")} ON t::DATE BETWEEN day - 29 AND day
WHERE event = 'login' GROUP BY ALL
"""

VISITS = f"""
SELECT customer_id, min(t) AS started, max(t) AS ended, count(*) AS n_events,
       count(*) FILTER (channel IN ('app', 'web')) AS digital_events
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY t) AS visit
      FROM (SELECT *, t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 30 MINUTE AS after_gap
            FROM {valid_events_sql('channel_events')}))
GROUP BY customer_id, visit
"""

SIGN_IN_MATCHES = f"""
SELECT DISTINCT l.customer_id, l.t AS login_time, a.t AS auth_time, method
FROM {valid_events_sql('channel_events')} l JOIN {valid_events_sql('auth_events')} a USING (customer_id)
WHERE event = 'login' AND status = 'ok' AND a.t BETWEEN l.t - INTERVAL 60 SECOND AND l.t
"""

LIVE_SCORES = f"""
SELECT customer_id, pct_trades_digital_90d, app_logins_30d, webinars_90d, pct_tickets_resolved_digital_90d,
       {common.SCORE} AS score
FROM {common.features("ingest_date = DATE '2024-03-14'", lambda time, window: 'true')}
"""

CURRENT_TICKETS = f"SELECT * FROM {common.CURRENT_TICKETS}"

LATEST_ASSIGNMENTS = f"""
WITH replayed AS MATERIALIZED {common.hysteresis_sql(common.HISTORY_LABELS)}
SELECT t.customer_id, max(t.dt) AS last_dt, arg_max(t.score, t.dt) AS score, arg_max(t.new_label, t.dt) AS new_label,
       arg_max(t.segment, t.dt) AS segment, count(*) AS days_seen,
       count(*) FILTER (t.segment != y.segment) AS switches, count(*) FILTER (t.segment != t.new_label) AS days_held
FROM replayed t LEFT JOIN replayed y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1
GROUP BY t.customer_id
"""

REPORTED_ALARM_STATES = (
    f"SELECT * FROM ({ALARM_STATES}) WHERE n_points > 0 OR alarm = 'run_missing'"
)
