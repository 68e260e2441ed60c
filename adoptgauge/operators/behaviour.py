"""Customer authentication and channel usage metrics, computed from curated tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    trunc,
    when,
)

from adoptgauge.days import ONE_DAY
from adoptgauge.frames import union_by_name
from adoptgauge.functions import codes
from adoptgauge.functions.text import is_present
from adoptgauge.functions.times import midnight, utc_date

DORMANT_AFTER_DAYS = 30


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events that have a customer ID and a timestamp."""
    return events.filter(is_present("customer_id") & col("ts").isNotNull())


def filter_logins(channel_events: DataFrame) -> DataFrame:
    """Keep login events on any channel that have a customer ID and a timestamp."""
    return filter_valid_events(channel_events).filter(col("event") == codes.LOGIN)


def build_auth_features(auth_events: DataFrame) -> DataFrame:
    """Compute each customer's authentication attempts, success rate, biometric share and most frequent method."""
    succeeded = col("status") == codes.AUTH_SUCCESS
    by_method = (
        auth_events.filter(is_present("customer_id"))
        .groupBy("customer_id", "method")
        .agg(
            count("*").alias("attempts"),
            count_if(succeeded).alias("successes"),
            F.max(when(succeeded, col("ts"))).alias("last_success"),
        )
    )
    biometric_attempts = when(
        codes.is_one_of("method", codes.BIOMETRIC_METHODS), col("attempts")
    ).otherwise(0)
    return by_method.groupBy("customer_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("successes").alias("successes"),
        (F.sum("successes") / F.sum("attempts")).alias("success_rate"),
        (F.sum(biometric_attempts) / F.sum("attempts")).alias("biometric_share"),
        expr("min(struct(-attempts, method)) FILTER (WHERE method IS NOT NULL)")[
            "method"
        ].alias("main_method"),
        F.max("last_success").alias("last_success"),
    )


def summarise_sessions(channel_events: DataFrame) -> DataFrame:
    """Deduplicate events, then compute the time span, first channel and event counts per customer and session."""
    events = (
        filter_valid_events(channel_events)
        .filter(is_present("session_id"))
        .select("customer_id", "session_id", "ts", "channel", "event")
        .distinct()
    )
    return events.groupBy("customer_id", "session_id").agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        expr("(unix_micros(max(ts)) - unix_micros(min(ts))) / 1e6 AS duration_secs"),
        count("*").alias("n_events"),
        count_if(col("event") == codes.LOGIN).alias("logins"),
        count_if(col("event") == codes.ORDER_PLACED).alias("orders_placed"),
        expr("min(struct(ts, channel)) FILTER (WHERE channel IS NOT NULL)")[
            "channel"
        ].alias("first_channel"),
    )


def compute_recency(
    customers: DataFrame, channel_events: DataFrame, trades: DataFrame, as_of: date
) -> DataFrame:
    """Return the last login, last digital trade and dormancy status of each customer in the `as_of` snapshot."""
    before_cutoff = (col("dt") <= as_of) & (col("ts") < midnight(as_of + ONE_DAY))
    digital_trades = trades.filter(
        before_cutoff & col("channel").isin(*codes.DIGITAL_CHANNELS)
    )
    sources = [
        customers.filter(col("dt") == as_of).selectExpr(
            "customer_id", "true AS is_customer"
        ),
        filter_logins(channel_events)
        .filter(before_cutoff)
        .selectExpr("customer_id", "ts AS last_login"),
        digital_trades.selectExpr("customer_id", "ts AS last_digital_trade"),
    ]
    latest_activity = (
        union_by_name(sources)
        .filter(is_present("customer_id"))
        .groupBy("customer_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("is_customer", "last_login", "last_digital_trade")
            ]
        )
        .filter("is_customer")
        .withColumn("last_active", greatest("last_login", "last_digital_trade"))
        .withColumn("idle_days", datediff(lit(as_of), utc_date("last_active")))
    )
    status = f"""CASE WHEN idle_days IS NULL THEN 'never'
                      WHEN idle_days >= {DORMANT_AFTER_DAYS} THEN 'dormant'
                      ELSE 'active' END AS status"""
    return latest_activity.selectExpr(
        "customer_id", "last_login", "last_digital_trade", "idle_days", status
    )


def compute_channel_migration(channel_events: DataFrame) -> DataFrame:
    """Count month-over-month transitions between customers' most used channels."""
    monthly_usage = (
        filter_valid_events(channel_events)
        .filter(is_present("channel"))
        .groupBy(
            "customer_id", trunc(utc_date("ts"), "month").alias("month"), "channel"
        )
        .agg(count("*").alias("n"))
    )
    top_channels = monthly_usage.groupBy("customer_id", "month").agg(
        expr("min(struct(-n, channel)).channel AS to_channel")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    transitions = top_channels.withColumns(
        {
            "from_channel": lag("to_channel").over(customer_window),
            "from_month": lag("month").over(customer_window),
        }
    ).filter("add_months(from_month, 1) = month")
    transition_counts = transitions.groupBy("month", "from_channel", "to_channel").agg(
        count("*").alias("customers")
    )
    from_channel_total = F.sum("customers").over(
        Window.partitionBy("month", "from_channel")
    )
    return transition_counts.withColumn("share", col("customers") / from_channel_total)
