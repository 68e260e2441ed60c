"""DuckDB reference SQL for the `behaviour` queries."""

from adoptgauge.queries.common_sql import CURRENT_TICKETS, instant, number


def valid_events_sql(table: str) -> str:
    """Return SQL selecting the events that have a customer id and a valid timestamp `t`."""
    return f"(SELECT * FROM (SELECT *, {instant('ts')} AS t FROM {table}) WHERE customer_id != '' AND t IS NOT NULL)"


SESSION_SUMMARY = f"""
SELECT customer_id, session_id, min(t) AS started, max(t) AS ended,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_secs, count(*) AS n_events,
       count(*) FILTER (event = 'login') AS logins, count(*) FILTER (event = 'place_order') AS orders_placed,
       first(channel ORDER BY t, channel) FILTER (channel IS NOT NULL) AS first_channel
FROM (SELECT DISTINCT customer_id, session_id, t, channel, event FROM {valid_events_sql('channel_events')} WHERE session_id != '')
GROUP BY customer_id, session_id
"""

_KNOWN_AS_OF_CONDITION = "e.customer_id = c.customer_id AND ingest_date <= DATE '2024-03-14' AND t < TIMESTAMP '2024-03-15'"

CUSTOMER_RECENCY = f"""
SELECT *, (DATE '2024-03-14' - greatest(last_login, last_digital_trade)::DATE)::INT AS idle_days,
       CASE WHEN idle_days IS NULL THEN 'never' WHEN idle_days >= 30 THEN 'dormant' ELSE 'active' END AS status
FROM (SELECT customer_id,
             (SELECT max(t) FROM {valid_events_sql('channel_events')} e WHERE {_KNOWN_AS_OF_CONDITION} AND event = 'login') AS last_login,
             (SELECT max(t) FROM {valid_events_sql('trades')} e
              WHERE {_KNOWN_AS_OF_CONDITION} AND channel IN ('web', 'app')) AS last_digital_trade
      FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id != '' AND ingest_date = DATE '2024-03-14') c)
"""

CHANNEL_MIGRATION = f"""
WITH main AS (
    SELECT customer_id, date_trunc('month', t)::DATE AS month, channel
    FROM {valid_events_sql('channel_events')} WHERE channel != '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY count(*) DESC, channel) = 1)
SELECT b.month, a.channel AS from_channel, b.channel AS to_channel, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY b.month, a.channel) AS share
FROM main a JOIN main b ON a.customer_id = b.customer_id AND a.month + INTERVAL 1 MONTH = b.month
GROUP BY 1, 2, 3
"""

TRADE_DIGITAL_SHARE = f"""
SELECT ['month_product', 'month', 'product', 'all'][grouping(month, product) + 1] AS level, month, product,
       count(*) AS n_trades, count(*) FILTER (digital) AS digital_trades, digital_trades / n_trades AS digital_share,
       coalesce(sum(amount), 0) AS notional, coalesce(sum(amount) FILTER (digital), 0) AS digital_notional,
       count(DISTINCT nullif(customer_id, '')) AS customers
FROM (SELECT customer_id, product, strftime({instant('ts')}, '%Y-%m') AS month, {number('notional')} AS amount,
             channel IN ('web', 'app') AS digital FROM trades)
GROUP BY CUBE (month, product) HAVING count(*) > 0
"""


def _route_sql(column: str) -> str:
    return f"""CASE WHEN {column} IN ('app', 'web', 'chat') THEN 'digital'
                    WHEN {column} != '' THEN 'assisted' ELSE 'none' END"""


RESOLUTION_ROUTES = f"""
SELECT opened_route, resolved_route, n_tickets, n_timed, list_avg(secs) AS mean_secs,
       secs[ceil(n_timed / 2)::BIGINT] AS median_secs, secs[ceil(9 * n_timed / 10)::BIGINT] AS p90_secs
FROM (SELECT {_route_sql('opened_via')} AS opened_route, {_route_sql('resolved_via')} AS resolved_route,
             count(*) AS n_tickets, count(*) FILTER (resolve_secs >= 0) AS n_timed,
             list(resolve_secs ORDER BY resolve_secs) FILTER (resolve_secs >= 0) AS secs
      FROM {CURRENT_TICKETS} GROUP BY ALL)
"""

WEBINAR_UPLIFT = f"""
WITH attendees AS (
    SELECT campaign_id, customer_id, min(t) AS attended FROM {valid_events_sql('marketing')}
    WHERE event = 'webinar_attended' AND campaign_id != '' GROUP BY ALL),
logins AS (SELECT DISTINCT customer_id, t FROM {valid_events_sql('channel_events')} WHERE event = 'login'),
compared AS (
    SELECT campaign_id, customer_id,
           count(*) FILTER (t >= attended - INTERVAL 14 DAY AND t < attended) AS n_before,
           count(*) FILTER (t >= attended AND t < attended + INTERVAL 14 DAY) AS n_after
    FROM attendees LEFT JOIN logins USING (customer_id) GROUP BY ALL)
SELECT campaign_id, count(*) AS attendees, sum(n_before)::BIGINT AS logins_before,
       sum(n_after)::BIGINT AS logins_after, count(*) FILTER (n_after > n_before) AS attendees_up
FROM compared GROUP BY ALL
"""

# The exact counts that the sketches approximate.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH logins AS (SELECT customer_id, t::DATE AS login_day FROM {valid_events_sql('channel_events')} WHERE event = 'login')
SELECT day, count(*) FILTER (login_day = day) AS logins,
       count(DISTINCT customer_id) FILTER (login_day = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (login_day > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT login_day AS day FROM logins) JOIN logins ON login_day BETWEEN day - 29 AND day
GROUP BY day
"""

FAILURE_BURSTS = f"""
SELECT customer_id, min(t) AS started, max(t) AS ended, count(*) AS failures,
       count(*) FILTER (status = 'locked') AS lockouts
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY t) AS burst
      FROM (SELECT *, t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 10 MINUTE AS after_gap
            FROM (SELECT DISTINCT customer_id, t, method, status FROM {valid_events_sql('auth_events')}
                  WHERE status IN ('denied', 'expired', 'locked'))))
GROUP BY customer_id, burst HAVING failures >= 3
"""
