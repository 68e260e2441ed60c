"""DuckDB SQL equivalents of the `intake` queries."""

from adoptgauge.queries.common_sql import (
    EVENT_TIME_COLUMNS,
    RAW_COLUMNS,
    date_spine_sql,
    instant,
    number,
    union_all,
)

_DELIVERED_TIMES = union_all(
    f"""SELECT '{table}' AS table_name, ingest_date AS dt, customer_id, {table in EVENT_TIME_COLUMNS} AS is_event,
               {instant(EVENT_TIME_COLUMNS[table]) if table in EVENT_TIME_COLUMNS else 'NULL::TIMESTAMP'} AS event_time
        FROM {table}"""
    for table in RAW_COLUMNS
)

CURATION_REPORT = f"""
SELECT table_name, dt, count(*) AS rows_read, count(*) FILTER (customer_id != '') AS rows_written,
       rows_read - rows_written AS rows_rejected,
       count(*) FILTER (customer_id != '' AND is_event AND event_time IS NULL) AS null_times,
       min(event_time) FILTER (customer_id != '') AS first_time, max(event_time) FILTER (customer_id != '') AS last_time
FROM ({_DELIVERED_TIMES}) GROUP BY table_name, dt
"""

ACTIVITY_TIMELINE = f"""
SELECT * FROM (
    SELECT 'channel_events' AS source, customer_id, {instant('ts')} AS event_time, event AS kind, channel AS via,
           session_id AS ref_id, NULL::DOUBLE AS amount, ingest_date AS dt FROM channel_events
    UNION ALL SELECT 'trades', customer_id, {instant('ts')}, product, channel, order_id, {number('notional')},
                     ingest_date FROM trades
    UNION ALL SELECT 'tickets', customer_id, {instant('opened_ts')}, resolved_via, opened_via, ticket_id,
                     {number('resolve_secs')}, ingest_date FROM tickets
    UNION ALL SELECT 'marketing', customer_id, {instant('ts')}, event, NULL, campaign_id, NULL, ingest_date
              FROM marketing
    UNION ALL SELECT 'auth_events', customer_id, {instant('ts')}, status, method, NULL, NULL, ingest_date
              FROM auth_events)
WHERE customer_id != ''
"""

_COLUMN_PARSERS = {
    **dict.fromkeys(["ts", "opened_ts", "onboard_date"], instant),
    **dict.fromkeys(
        ["notional", "resolve_secs", "kyc_completed_digital", "has_robo_advice"], number
    ),
}

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (coalesce({column}, '') = '') AS missing,
               count(*) FILTER ({column} != '' AND {_COLUMN_PARSERS.get(column, str)(column)} IS NULL) AS invalid,
               count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ') AS padded,
               count(DISTINCT nullif({column}, '')) AS distinct_values,
               coalesce(max(length({column})), 0)::INT AS max_length
        FROM {table}""" for table, columns in RAW_COLUMNS.items() for column in columns
)

ORPHAN_IDS = f"""
SELECT table_name, customer_id, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM ({_DELIVERED_TIMES}) r
WHERE customer_id != '' AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
GROUP BY ALL
"""

RESENT_ROWS = union_all(
    f"""SELECT '{table}' AS table_name, ingest_date AS dt, count(*) AS n_rows,
               count(*) FILTER (overall = 1) AS new_records,
               count(*) FILTER (overall > 1 AND that_day = 1) AS resent_records,
               count(*) FILTER (that_day > 1) AS extra_copies
        FROM (SELECT *, row_number() OVER (PARTITION BY {dedup_key} ORDER BY ingest_date, that_day) AS overall
              FROM (SELECT *, row_number() OVER (PARTITION BY {dedup_key}, ingest_date) AS that_day FROM {table}))
        GROUP BY ingest_date"""
    for table in EVENT_TIME_COLUMNS
    for dedup_key in [", ".join(RAW_COLUMNS[table])]
)

ARRIVAL_DELAYS = f"""
SELECT table_name, delay_days, count(*) AS n_rows, max(share) AS cumulative_share
FROM (SELECT table_name, (dt - event_time::DATE)::INT AS delay_days,
             cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share
      FROM ({_DELIVERED_TIMES}) WHERE dt > DATE '2024-03-01' AND event_time IS NOT NULL)
GROUP BY ALL
"""

HEAVY_CUSTOMERS = f"""
SELECT table_name, customer_id, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM ({_DELIVERED_TIMES}) WHERE is_event AND customer_id != ''
GROUP BY table_name, customer_id QUALIFY 100 * estimated_rows >= table_rows
"""

_DAILY_CUSTOMERS = """(
    SELECT * FROM customers WHERE customer_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ingest_date
        ORDER BY has_robo_advice DESC NULLS LAST, primary_branch_id DESC NULLS LAST,
                 kyc_completed_digital DESC NULLS LAST, onboard_date DESC NULLS LAST) = 1)"""

CUSTOMER_MASTER = f"""
WITH latest_statements AS (
    SELECT * FROM statements QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY customer_id))
SELECT customer_id, kyc_completed_digital, onboard_date, primary_branch_id, has_robo_advice,
       EXISTS (SELECT 1 FROM latest_statements s
               WHERE s.customer_id = c.customer_id AND delivery_mode = 'electronic') AS e_statement,
       min(ingest_date) OVER (PARTITION BY customer_id) AS first_seen, ingest_date AS last_seen,
       ingest_date = (SELECT max(ingest_date) FROM customers) AS active
FROM {_DAILY_CUSTOMERS} c QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY customer_id)
"""

ATTRIBUTE_HISTORY = f"""
SELECT customer_id, (row_number() OVER w)::INT AS version, has_robo_advice, primary_branch_id,
       ingest_date AS valid_from, lead(ingest_date) OVER w AS valid_to
FROM (SELECT * FROM {_DAILY_CUSTOMERS} WINDOW days AS (PARTITION BY customer_id ORDER BY ingest_date)
      QUALIFY row_number() OVER days = 1
           OR has_robo_advice IS DISTINCT FROM lag(has_robo_advice) OVER days
           OR primary_branch_id IS DISTINCT FROM lag(primary_branch_id) OVER days)
WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date)
"""

CURRENT_ORDERS = f"""
SELECT order_id, customer_id, {instant('ts')} AS trade_time, product, {number('t.notional')} AS notional, channel,
       min(ingest_date) OVER (PARTITION BY order_id) AS first_dt, ingest_date AS last_dt
FROM trades t WHERE order_id != ''
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingest_date DESC, t.notional DESC NULLS LAST, ts DESC NULLS LAST, customer_id DESC NULLS LAST,
             product DESC NULLS LAST, channel DESC NULLS LAST) = 1
"""

DELIVERY_VOLUMES = f"""
WITH sent AS MATERIALIZED (SELECT table_name, dt, count(*) AS n FROM ({_DELIVERED_TIMES}) GROUP BY ALL),
expected AS (SELECT unnest({list(RAW_COLUMNS)}) AS table_name, day AS dt FROM {date_spine_sql('SELECT dt FROM sent')}),
usual AS (
    SELECT *, (SELECT CASE WHEN count(*) >= 3 THEN median(n) END FROM sent s
               WHERE s.table_name = e.table_name AND s.dt BETWEEN e.dt - 7 AND e.dt - 1) AS usual_rows
    FROM expected e)
SELECT table_name, dt, coalesce(n, 0) AS n_rows, usual_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN usual_rows IS NULL THEN 'unjudged'
            WHEN n < usual_rows / 2 THEN 'low' WHEN n > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM usual LEFT JOIN sent USING (table_name, dt)
"""
