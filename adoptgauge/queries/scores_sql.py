"""DuckDB SQL equivalents of the `scores` queries."""

from adoptgauge.queries import common_sql as common
from adoptgauge.queries.common_sql import (
    DAILY_SEGMENTS,
    FIRST_DAY_FEATURES,
    IS_LAST_DAY,
    SCORE,
    union_all,
)

CUSTOMER_SCORES = (
    f"SELECT customer_id, asof_date, {SCORE} AS score FROM {FIRST_DAY_FEATURES}"
)
HISTORY_SCORES = (
    f"SELECT customer_id, asof_date, {SCORE} AS score, dt FROM feature_history"
)

_LATE_RECORDS = {
    table: f"""(
        SELECT * EXCLUDE (ingest_date) FROM {table}
        WHERE ingest_date > DATE '2024-03-01' AND {common.instant(common.EVENT_TIME_COLUMNS[table])} < TIMESTAMP '2024-03-02'
        EXCEPT SELECT * EXCLUDE (ingest_date) FROM {table} WHERE ingest_date = DATE '2024-03-01')"""
    for table in ["channel_events", "trades", "tickets", "marketing"]
}
_RESTATED_FEATURES = common.features(
    "ingest_date = DATE '2024-03-01'",
    common.in_delivery,
    {
        table: f"(FROM {table} UNION ALL SELECT *, DATE '2024-03-01' FROM {late_sql})"
        for table, late_sql in _LATE_RECORDS.items()
    },
)

RESTATED_SCORES = f"""
WITH late AS ({union_all(f'SELECT customer_id FROM {late_sql}' for late_sql in _LATE_RECORDS.values())})
SELECT customer_id, published.score AS published_score, {SCORE} AS restated_score,
       (SELECT count(*) FROM late WHERE late.customer_id = published.customer_id) AS late_rows
FROM ({CUSTOMER_SCORES}) published JOIN {_RESTATED_FEATURES} USING (customer_id)
"""

_PILLAR_POINTS = {
    "channel": f"40 * {common.CHANNEL}",
    "product": f"30 * {common.PRODUCT}",
    "engagement": f"20 * {common.ENGAGEMENT}",
    "service": f"10 * {common.SERVICE}",
}

SCORE_BREAKDOWN = f"""
SELECT * EXCLUDE (rooms),
       ['channel', 'product', 'engagement', 'service'][list_position(rooms, list_max(rooms))] AS weakest_pillar
FROM (SELECT customer_id, {SCORE} AS score, {', '.join(f'{sql} AS {name}_points' for name, sql in _PILLAR_POINTS.items())},
             [round(40 - channel_points, 6), round(30 - product_points, 6),
              round(20 - engagement_points, 6), round(10 - service_points, 6)] AS rooms
      FROM {common.LATEST_FEATURES})
"""

_DAILY_PILLAR_POINTS = union_all(
    f"""SELECT customer_id, dt, '{name}' AS pillar, max({sql}) AS points
        FROM feature_history WHERE customer_id != '' GROUP BY ALL"""
    for name, sql in _PILLAR_POINTS.items()
)

SCORE_CHANGE_ATTRIBUTION = f"""
WITH daily AS ({_DAILY_PILLAR_POINTS})
SELECT t.dt, t.pillar, count(*) AS customers, avg(y.points) AS mean_before, avg(t.points) AS mean_now,
       count(*) FILTER (t.points - y.points > 1e-6) AS risen, count(*) FILTER (y.points - t.points > 1e-6) AS fallen
FROM daily t JOIN daily y ON y.customer_id = t.customer_id AND y.pillar = t.pillar AND y.dt = t.dt - 1
GROUP BY ALL
"""

SCORE_STATISTICS = """
SELECT dt, count(*) AS n_rows, count(score) AS n_scored, avg(score) AS mean_score, stddev_pop(score) AS std_score,
       min(score) AS min_score, list(score ORDER BY score NULLS LAST)[ceil(n_scored / 2)::BIGINT] AS median_score,
       max(score) AS max_score
FROM segment_history GROUP BY dt
"""

SCORE_HISTOGRAM = f"""
WITH vals AS {common.score_values_sql('segment_history')}
SELECT dt, bin, lower_edge, upper_edge, count(*) FILTER ({common.IN_BIN}) AS n_rows, n_rows / count(*) AS share
FROM {common.bins_sql('vals')} JOIN vals USING (part, dt) GROUP BY dt, bin, lower_edge, upper_edge
"""

PERCENTILE_RANKS = f"""
SELECT customer_id, dt, score, score_rank, below / n AS percentile, (10 * below // n + 1)::INT AS decile
FROM (SELECT *, rank() OVER (PARTITION BY dt ORDER BY score DESC) AS score_rank,
             rank() OVER (PARTITION BY dt ORDER BY score) - 1 AS below, count(*) OVER (PARTITION BY dt) AS n
      FROM {DAILY_SEGMENTS} WHERE score IS NOT NULL)
"""

TOP_MOVERS = f"""
SELECT dt, direction,
       (row_number() OVER (PARTITION BY dt, direction ORDER BY abs(change) DESC, customer_id))::INT AS place,
       customer_id, previous_score, score, change
FROM (SELECT t.dt, t.customer_id, y.score AS previous_score, t.score, t.score::BIGINT - y.score AS change,
             CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
      FROM {DAILY_SEGMENTS} t JOIN {DAILY_SEGMENTS} y ON y.customer_id = t.customer_id AND y.dt = t.dt - 1)
WHERE change != 0 QUALIFY place <= 20
"""

SCORE_BY_BRANCH_COHORT = f"""
SELECT ['branch_cohort', 'branch', 'cohort', 'all'][grouping(branch, cohort) + 1] AS level, branch, cohort,
       count(*) AS customers, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM (SELECT score, coalesce(home, 'unknown') AS branch, coalesce(joined, 'unknown') AS cohort
      FROM {DAILY_SEGMENTS} LEFT JOIN {common.BRANCHES} USING (customer_id)
      WHERE dt = (SELECT max(dt) FROM segment_history))
GROUP BY CUBE (branch, cohort) HAVING count(*) > 0
"""


def _build_band_migration_sql(scores_sql: str) -> str:
    """Build SQL that summarises migration from `score` to `candidate` for each ten-point score band."""
    return f"""
        SELECT band, count(*) AS n_rows, avg(score) AS mean_score, avg(candidate) AS mean_candidate,
               count(*) FILTER (candidate >= band + 10) AS moved_up, count(*) FILTER (candidate < band) AS moved_down,
               max(abs(candidate - score))::BIGINT AS largest_change
        FROM (SELECT *, (floor(score / 10) * 10)::BIGINT AS band FROM ({scores_sql})) GROUP BY band"""


FORMULA_COMPARISON = _build_band_migration_sql(
    f"""SELECT {SCORE} AS score, {SCORE.replace(common.ENGAGEMENT, common.clamped_ratio('webinars_90d', 4))} AS candidate
        FROM {common.LATEST_FEATURES}"""
)

WINDOW_COMPARISON = _build_band_migration_sql(
    f"""FROM (SELECT customer_id, {SCORE} AS score FROM {common.features(IS_LAST_DAY, common.delivered_by_then)})
        JOIN (SELECT customer_id, {SCORE} AS candidate FROM {common.features(IS_LAST_DAY, common.in_trailing_window)})
        USING (customer_id)"""
)


def _build_dedup_sql(
    table: str, key: str = "NULL", order_by: str = "ingest_date"
) -> str:
    """Build SQL that keeps the current row per key, ranked by `order_by`, plus the distinct rows without a key."""
    as_of_sql = f"(SELECT * FROM {table} WHERE ingest_date <= DATE '2024-03-14')"
    return f"""(
        SELECT DISTINCT * EXCLUDE (ingest_date) FROM {as_of_sql} WHERE coalesce({key}, '') = ''
        UNION ALL
        SELECT * EXCLUDE (ingest_date) FROM {as_of_sql} WHERE {key} != ''
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ({order_by}) DESC) = 1)"""


def _build_sort_keys(*columns: str) -> str:
    """Build sort key expressions for the columns so that nulls sort lowest."""
    return ", ".join(f"coalesce('+' || {column}, '')" for column in columns)


_DEDUPLICATED_TABLES = {
    "channel_events": _build_dedup_sql("channel_events"),
    "marketing": _build_dedup_sql("marketing"),
    "trades": _build_dedup_sql(
        "trades",
        "order_id",
        f"ingest_date, {_build_sort_keys('notional', 'ts', 'customer_id', 'product', 'channel')}",
    ),
    "tickets": _build_dedup_sql(
        "tickets",
        "ticket_id",
        "coalesce(resolved_via != '', false), ingest_date, "
        + _build_sort_keys(
            "resolved_via", "resolve_secs", "opened_ts", "opened_via", "customer_id"
        ),
    ),
}
_SCORED = f"""SELECT customer_id, {SCORE} AS score,
    app_logins_30d + webinars_90d + coalesce(trades_total_90d, 0) + coalesce(tickets_total_90d, 0) AS n"""

DEDUPLICATED_SCORES = f"""
SELECT customer_id, sent.score, clean.score AS clean_score, sent.n - clean.n AS surplus_rows
FROM ({_SCORED} FROM {common.features(IS_LAST_DAY, common.delivered_by_then)}) sent
JOIN ({_SCORED} FROM {common.features(IS_LAST_DAY, lambda time, window: 'true', _DEDUPLICATED_TABLES)}) clean USING (customer_id)
"""
