"""Shared fragments of the DuckDB reference SQL that the tests compare query results against.

The SQL reads the dataset's tables through views of the same name. It shares no code with the
library and favours readability over scalability.
"""

RAW_COLUMNS = {
    "customers": [
        "customer_id",
        "kyc_completed_digital",
        "onboard_date",
        "primary_branch_id",
        "has_robo_advice",
    ],
    "statements": ["customer_id", "delivery_mode"],
    "channel_events": ["customer_id", "ts", "channel", "event", "session_id"],
    "trades": ["customer_id", "ts", "order_id", "product", "notional", "channel"],
    "tickets": [
        "ticket_id",
        "customer_id",
        "opened_ts",
        "opened_via",
        "resolved_via",
        "resolve_secs",
    ],
    "marketing": ["customer_id", "ts", "event", "campaign_id"],
    "auth_events": ["customer_id", "ts", "method", "status"],
}
EVENT_TIME_COLUMNS = {
    "channel_events": "ts",
    "trades": "ts",
    "tickets": "opened_ts",
    "marketing": "ts",
    "auth_events": "ts",
}
FEATURE_NAMES = [
    "pct_trades_digital_90d",
    "app_logins_30d",
    "e_statement_flag",
    "robo_advice_flag",
    "webinars_90d",
    "pct_tickets_resolved_digital_90d",
    "avg_notional_90d",
]


def union_all(statements) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(statements)


def instant(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if it is invalid."""
    trimmed = f"trim({text}, ' ')"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    zone_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    offset = rf"regexp_extract({trimmed}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"coalesce(try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT), 0)"
    return rf"""(CASE WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d({time_pattern}{zone_pattern})?') AND {trimmed}[1:4] != '0000'
        THEN try_cast(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes({offset_minutes}) END)"""


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    trimmed = f"trim({text}, ' ')"
    return rf"""(CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END)"""


def finite_or_zero(column: str) -> str:
    """Return SQL that casts the column to double, replacing null, NaN and infinity with 0."""
    return f"(CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE ELSE 0e0 END)"


def clamped_ratio(column: str, cap: int = 1) -> str:
    """Return SQL that divides the column by `cap` and clamps the result to [0, 1]."""
    return f"greatest(0e0, least(1e0, {finite_or_zero(column)} / {cap}))"


CHANNEL = f"(0.5e0 * {clamped_ratio('pct_trades_digital_90d')} + 0.5e0 * {clamped_ratio('app_logins_30d', 30)})"
PRODUCT = f"(0.6e0 * {finite_or_zero('e_statement_flag')} + 0.4e0 * {finite_or_zero('robo_advice_flag')})"
ENGAGEMENT = f"(0.5e0 * {clamped_ratio('webinars_90d', 4)})"
SERVICE = clamped_ratio("pct_tickets_resolved_digital_90d")
SCORE = f"""try_cast(round_even(
    100 * (0.4e0 * {CHANNEL} + 0.3e0 * {PRODUCT} + 0.2e0 * {ENGAGEMENT} + 0.1e0 * {SERVICE}), 0) AS INT)"""

# Published segments deduplicated to one row per customer and day, excluding missing customer ids.
DAILY_SEGMENTS = """(
    SELECT * FROM segment_history WHERE customer_id != ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, dt ORDER BY score DESC NULLS LAST, segment) = 1)"""

LATEST_FEATURES = (
    "(SELECT * FROM feature_history WHERE dt = (SELECT max(dt) FROM feature_history))"
)
TRAINING_WINDOW = """(
    SELECT * FROM feature_history
    WHERE dt IN (SELECT DISTINCT dt FROM feature_history WHERE dt <= DATE '2024-03-01' ORDER BY dt DESC LIMIT 90))"""

IS_NEWEST_MODEL = "m.as_of = (SELECT max(as_of) FROM segment_models)"


def unpivot_features(features_sql: str) -> str:
    """Return SQL that unpivots feature rows to (customer_id, dt, feature, position, value)."""
    return "({})".format(
        union_all(
            f"SELECT customer_id, dt, '{name}' AS feature, {i} AS position, {finite_or_zero(name)} AS value FROM {features_sql}"
            for i, name in enumerate(FEATURE_NAMES)
        )
    )


def project_and_label(features_sql: str, join_condition: str = IS_NEWEST_MODEL) -> str:
    """Return SQL that adds as_of, point, label and distance to feature rows `f` for each matching model `m`."""
    coordinates = ", ".join(
        " + ".join(
            f"components[{j}][{i}] * ({finite_or_zero(name)} - means[{i}]) / scales[{i}]"
            for i, name in enumerate(FEATURE_NAMES, 1)
        )
        for j in range(1, 7)
    )
    distances = ", ".join(f"list_distance(point, centroids[{c}])" for c in range(1, 5))
    return f"""(
        SELECT * EXCLUDE (centroids, distances),
               (list_position(distances, list_min(distances)) - 1)::INT AS label, list_min(distances) AS distance
        FROM (SELECT *, [{distances}] AS distances
              FROM (SELECT f.*, m.as_of, centroids, [{coordinates}] AS point
                    FROM {features_sql} f JOIN segment_models m ON {join_condition})))"""


def features(
    day_filter: str, event_filter, table_overrides: dict[str, str] | None = None
) -> str:
    """Return SQL that computes features, including `dt`, for the snapshot days matching `day_filter`.

    `event_filter(time, window)` returns the predicate that includes event row `e` in the features for day `c.dt`.
    """

    def aggregate_by_customer(table: str, window: int, aggregates: str) -> str:
        return f"""(
            SELECT c.customer_id, c.dt, {aggregates}
            FROM roster c JOIN {(table_overrides or {}).get(table, table)} e ON e.customer_id = c.customer_id
            WHERE {event_filter(instant(EVENT_TIME_COLUMNS[table]), window)} GROUP BY ALL)"""

    trade_aggregates = f"""count(*) AS n_trades, count(*) FILTER (channel IN ('web', 'app')) AS n_digital,
                 avg({number('notional')}) AS mean_notional"""
    ticket_aggregates = "count(*) AS n_tickets, count(*) FILTER (resolved_via IN ('app', 'web', 'chat')) AS n_resolved"
    return f"""(
        WITH roster AS (
            SELECT customer_id, ingest_date AS dt, max(has_robo_advice) AS has_robo_advice
            FROM customers WHERE customer_id != '' AND {day_filter} GROUP BY ALL)
        SELECT customer_id, has_robo_advice, coalesce({number('has_robo_advice')}, 0) AS robo_advice_flag,
               n_trades AS trades_total_90d, n_digital AS trades_digital_90d, mean_notional AS avg_notional_90d,
               coalesce(n_digital / n_trades, 0) AS pct_trades_digital_90d,
               coalesce(n_logins, 0) AS app_logins_30d, coalesce(n_webinars, 0) AS webinars_90d,
               EXISTS (SELECT 1 FROM statements s WHERE s.customer_id = r.customer_id AND s.ingest_date = r.dt
                       AND delivery_mode = 'electronic')::DOUBLE AS e_statement_flag,
               n_resolved AS tickets_resolved_digital_90d, n_tickets AS tickets_total_90d,
               coalesce(n_resolved / n_tickets, 0) AS pct_tickets_resolved_digital_90d,
               dt::VARCHAR AS asof_date, dt
        FROM roster r
        LEFT JOIN {aggregate_by_customer('trades', 90, trade_aggregates)} USING (customer_id, dt)
        LEFT JOIN {aggregate_by_customer('tickets', 90, ticket_aggregates)} USING (customer_id, dt)
        LEFT JOIN {aggregate_by_customer('channel_events', 30, "count(*) FILTER (event = 'login') AS n_logins")}
            USING (customer_id, dt)
        LEFT JOIN {aggregate_by_customer('marketing', 90, "count(*) FILTER (event = 'webinar_attended') AS n_webinars")}
            USING (customer_id, dt))"""


def in_delivery(time: str, window: int) -> str:
    """Return a `features` predicate matching events ingested on the snapshot day."""
    return "e.ingest_date = c.dt"


def delivered_by_then(time: str, window: int) -> str:
    """Return a `features` predicate matching events ingested on or before the snapshot day."""
    return "e.ingest_date <= c.dt"


def in_trailing_window(time: str, window: int) -> str:
    """Return a `features` predicate matching already ingested events whose event time is in the trailing window."""
    return (
        f"e.ingest_date <= c.dt AND {time}::DATE BETWEEN c.dt - {window - 1} AND c.dt"
    )


IS_LAST_DAY = "ingest_date = DATE '2024-03-14'"
FIRST_DAY_FEATURES = features("ingest_date = DATE '2024-03-01'", in_delivery)


def hysteresis_sql(labelled_sql: str, delta: int = 10) -> str:
    """Return SQL that assigns final segments to (customer_id, dt, score, new_label) rows with day-by-day hysteresis."""
    return f"""(
        WITH RECURSIVE labelled AS MATERIALIZED {labelled_sql},
        assigned AS (
            SELECT customer_id, dt, score, new_label, new_label AS segment FROM labelled l
            WHERE NOT EXISTS (SELECT 1 FROM labelled p WHERE p.customer_id = l.customer_id AND p.dt = l.dt - 1)
            UNION ALL
            SELECT l.customer_id, l.dt, l.score, l.new_label,
                   CASE WHEN abs(l.score::BIGINT - p.score) < {delta} THEN p.segment ELSE l.new_label END
            FROM assigned p JOIN labelled l ON l.customer_id = p.customer_id AND l.dt = p.dt + 1)
        SELECT * FROM assigned)"""


def incremental_assignments_sql(features_sql: str) -> str:
    """Return SQL that assigns segments to feature rows from 2024-03-01, seeded with those published the day before."""
    labelled_sql = f"""(
        SELECT customer_id, dt, coalesce({SCORE}, 0) AS score, label AS new_label FROM {project_and_label(features_sql)}
        UNION ALL
        SELECT customer_id, dt, score, segment FROM {DAILY_SEGMENTS} WHERE dt = DATE '2024-02-29')"""
    return (
        f"(SELECT * FROM {hysteresis_sql(labelled_sql)} WHERE dt > DATE '2024-02-29')"
    )


HISTORY_LABELS = f"""(
    SELECT customer_id, dt, coalesce({SCORE}, 0) AS score, label AS new_label
    FROM {project_and_label('feature_history')} WHERE customer_id != ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, dt ORDER BY score DESC, new_label) = 1)"""


def bins_sql(values_sql: str) -> str:
    """Return SQL for ten equal-width bins (part, dt, bin, lower_edge, upper_edge) over daily (part, dt, value) rows."""
    return f"""(
        SELECT part, dt, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
               CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 10) END AS upper_edge
        FROM (SELECT part, dt, unnest(range(10)) AS bin,
                     min(value) - CASE WHEN min(value) = max(value) THEN 0.5e0 ELSE 0e0 END AS lo,
                     max(value) + CASE WHEN min(value) = max(value) THEN 0.5e0 ELSE 0e0 END AS hi
              FROM {values_sql} GROUP BY part, dt))"""


IN_BIN = (
    "(value >= lower_edge AND (value < upper_edge OR (bin = 9 AND value = upper_edge)))"
)


def psi(values_sql: str) -> str:
    """Return SQL for the day-over-day population stability index (PSI) of (part, dt, value) rows."""
    return f"""(
        WITH vals AS MATERIALIZED {values_sql},
        edges AS MATERIALIZED {bins_sql('vals')},
        expected AS (
            SELECT part, dt + 1 AS dt, bin, count(*) FILTER ({IN_BIN}) AS n_expected, count(*) AS n_baseline
            FROM edges JOIN vals USING (part, dt) GROUP BY ALL),
        actual AS (
            SELECT v.part, v.dt, bin, count(*) FILTER ({IN_BIN}) AS n_actual, count(*) AS n_day
            FROM edges b JOIN vals v ON v.part = b.part AND v.dt = b.dt + 1 GROUP BY ALL),
        shares AS (
            SELECT *, n_expected / n_baseline AS e,
                   n_actual / greatest(sum(n_actual) OVER (PARTITION BY part, dt), 1) AS a
            FROM expected JOIN actual USING (part, dt, bin))
        SELECT part, dt, max(n_baseline) AS n_baseline, sum(n_actual)::BIGINT AS n_inside,
               (max(n_day) - sum(n_actual))::BIGINT AS n_outside, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi
        FROM shares GROUP BY ALL)"""


def score_values_sql(segments_sql: str, partition_expr: str = "0") -> str:
    """Return SQL selecting published scores as the (part, dt, value) rows that `bins_sql` and `psi` expect."""
    return f"(SELECT {partition_expr} AS part, dt, score::DOUBLE AS value FROM {segments_sql} WHERE score IS NOT NULL)"


def points(segments_sql: str) -> str:
    """Return SQL for the metric data points (as_of, name, dimension, value) of each day of published segments."""
    return f"""(
        WITH published AS MATERIALIZED (SELECT * FROM {segments_sql})
        SELECT * FROM (
            SELECT dt AS as_of, 'Score_Mean' AS name, '' AS dimension, avg(score) AS value FROM published GROUP BY dt
            UNION ALL SELECT dt, 'Score_StdDev', '', stddev_pop(score) FROM published GROUP BY dt
            UNION ALL SELECT dt, 'Segment_Size', 'segment=' || segment, count(*) FROM published GROUP BY dt, segment
            UNION ALL SELECT dt, 'PSI_Score', '', psi FROM {psi(score_values_sql('published'))}
            UNION ALL SELECT t.dt, 'Segment_Churn', '', avg((t.segment != y.segment)::INT)
                      FROM published t JOIN published y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1
                      WHERE t.customer_id != '' GROUP BY t.dt
            UNION ALL SELECT DISTINCT dt, 'RunCompleted', '', 1 FROM published)
        WHERE value IS NOT NULL)"""


def date_spine_sql(days_sql: str) -> str:
    """Return SQL generating every `day` from the minimum to the maximum date of a single-column query."""
    return f"""(
        SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM ({days_sql}) AS given(d))"""


BRANCHES = f"""(
    SELECT customer_id, max(nullif(primary_branch_id, '')) AS home,
           strftime(min({instant('onboard_date')}), '%Y') AS joined
    FROM customers WHERE ingest_date = DATE '2024-03-01' GROUP BY ALL)"""

CURRENT_TICKETS = f"""(
    SELECT ticket_id, customer_id, {instant('opened_ts')} AS opened_time, opened_via, resolved_via,
           {number('t.resolve_secs')} AS resolve_secs,
           coalesce(resolved_via IN ('app', 'web', 'chat'), false) AS resolved_digital, ingest_date AS last_dt
    FROM tickets t WHERE ticket_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY coalesce(resolved_via != '', false) DESC, ingest_date DESC, resolved_via DESC NULLS LAST,
                 t.resolve_secs DESC NULLS LAST, opened_ts DESC NULLS LAST, opened_via DESC NULLS LAST,
                 customer_id DESC NULLS LAST) = 1)"""
