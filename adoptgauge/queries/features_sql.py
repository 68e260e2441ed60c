"""DuckDB reference SQL for the `features` queries."""

from adoptgauge.queries.common_sql import (
    FIRST_DAY_FEATURES,
    IS_LAST_DAY,
    features,
    in_trailing_window,
    instant,
    union_all,
)

DELIVERY_FEATURES = f"SELECT * EXCLUDE (dt) FROM {FIRST_DAY_FEATURES}"
TRAILING_FEATURES = (
    f"SELECT * EXCLUDE (dt) FROM {features(IS_LAST_DAY, in_trailing_window)}"
)
TRAILING_FEATURES_OF_ALL_DAYS = (
    f"SELECT * EXCLUDE (dt) FROM {features('true', in_trailing_window)}"
)

AUTH_FEATURES = f"""
SELECT customer_id, count(*) AS attempts, count(*) FILTER (status = 'ok') AS successes,
       successes / attempts AS success_rate,
       count(*) FILTER (method IN ('fingerprint', 'face')) / attempts AS biometric_share,
       first(method ORDER BY uses DESC, method) FILTER (method IS NOT NULL) AS main_method,
       max({instant('ts')}) FILTER (status = 'ok') AS last_success
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, method) AS uses FROM auth_events)
WHERE customer_id != '' GROUP BY customer_id
"""


def _is_share_consistent(share: str, numerator: str, denominator: str) -> str:
    return f"""coalesce({numerator}, 0) BETWEEN 0 AND coalesce({denominator}, 0)
               AND abs({share} - CASE WHEN {denominator} > 0 THEN coalesce({numerator}, 0) / {denominator} ELSE 0 END) <= 1e-9"""


_VALIDATION_RULES = {
    "has_customer": "customer_id != ''",
    "stamped_with_its_day": "asof_date = dt::VARCHAR",
    "flags_are_0_or_1": "robo_advice_flag IN (0, 1) AND e_statement_flag IN (0, 1)",
    "counts_not_negative": "app_logins_30d >= 0 AND webinars_90d >= 0",
    "mean_amount_finite": "isfinite(coalesce(avg_notional_90d, 0))",
    "trade_share_adds_up": _is_share_consistent(
        "pct_trades_digital_90d", "trades_digital_90d", "trades_total_90d"
    ),
    "ticket_share_adds_up": _is_share_consistent(
        "pct_tickets_resolved_digital_90d",
        "tickets_resolved_digital_90d",
        "tickets_total_90d",
    ),
}

BROKEN_FEATURE_RULES = union_all(
    f"""SELECT dt, '{rule}' AS rule, count(*) AS n_rows, count(*) - count(*) FILTER ({condition}) AS n_broken
        FROM feature_history GROUP BY dt"""
    for rule, condition in _VALIDATION_RULES.items()
)
