"""Data quality rules for stored feature rows. Scoring and the model silently accept invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from adoptgauge.functions.text import is_present

SHARE_TOLERANCE = 1e-9


def build_feature_rules() -> dict[str, Column]:
    """Map each rule name to the condition that a valid row must satisfy."""
    avg_notional = col("avg_notional_90d")
    return {
        "has_customer": is_present("customer_id"),
        "stamped_with_its_day": col("asof_date") == col("dt").cast("string"),
        "flags_are_0_or_1": col("robo_advice_flag").isin(0, 1)
        & col("e_statement_flag").isin(0, 1),
        "counts_not_negative": (col("app_logins_30d") >= 0)
        & (col("webinars_90d") >= 0),
        "mean_amount_finite": avg_notional.isNull()
        | (F.abs(avg_notional) < float("inf")),
        "trade_share_adds_up": _is_share_consistent(
            "pct_trades_digital_90d", "trades_digital_90d", "trades_total_90d"
        ),
        "ticket_share_adds_up": _is_share_consistent(
            "pct_tickets_resolved_digital_90d",
            "tickets_resolved_digital_90d",
            "tickets_total_90d",
        ),
    }


def audit_features(features: DataFrame) -> DataFrame:
    """Count violations per day and rule. A rule that evaluates to null counts as a violation."""
    violation_counts = {
        name: count_if(~condition.eqNullSafe(True)).alias(name)
        for name, condition in build_feature_rules().items()
    }
    daily_counts = features.groupBy("dt").agg(
        count("*").alias("n_rows"), *violation_counts.values()
    )
    return daily_counts.unpivot(
        ["dt", "n_rows"], list(violation_counts), "rule", "n_broken"
    ).select("dt", "rule", "n_rows", "n_broken")


def _is_share_consistent(
    share_col: str, numerator_col: str, denominator_col: str
) -> Column:
    """Check that 0 <= numerator <= denominator and the share matches their ratio. Null counts are treated as zero."""
    numerator, denominator = (
        coalesce(name, lit(0)) for name in (numerator_col, denominator_col)
    )
    ratio = coalesce(try_divide(numerator, denominator), lit(0.0))
    return numerator.between(0, denominator) & (
        F.abs(col(share_col) - ratio) <= SHARE_TOLERANCE
    )
