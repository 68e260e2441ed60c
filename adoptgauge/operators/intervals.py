"""Temporal joins and interval operations on customer events, without a per-customer cross join.

The data is skewed: one customer may have a third of all events, so raw events are never joined or sorted by
customer alone. They are processed within time buckets, and only bucket summaries are combined per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    unix_micros,
    when,
)

from adoptgauge.frames import union_by_name
from adoptgauge.functions import codes
from adoptgauge.functions.text import is_present
from adoptgauge.functions.times import DAY_SECONDS, HOUR_SECONDS, time_bucket
from adoptgauge.operators.behaviour import filter_logins, filter_valid_events

MICROS_PER_SECOND = 1_000_000


def count_prior_events(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Add `n_earlier` to each probe row: the number of the customer's events strictly before its `ts`.

    Uses a two-level running count: first within each hour, then over the hourly totals.
    """
    timeline = union_by_name(
        [
            probes.selectExpr("*", "0 AS is_event"),
            events.selectExpr("customer_id", "ts", "1 AS is_event"),
        ]
    )
    hour_window = Window.partitionBy("customer_id", "hour").orderBy("ts", "is_event")
    running_counts = timeline.withColumn(
        "hour", time_bucket("ts", HOUR_SECONDS)
    ).withColumns(
        {
            "in_hour": F.sum("is_event").over(
                hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "ends_hour": lead("is_event").over(hour_window).isNull(),
        }
    )
    prior_hours_window = (
        Window.partitionBy("customer_id")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_hours_count = coalesce(
        F.sum(when(col("ends_hour"), col("in_hour"))).over(prior_hours_window), lit(0)
    )
    return (
        running_counts.filter("is_event = 0 OR ends_hour")
        .withColumn("n_earlier", prior_hours_count + col("in_hour"))
        .filter("is_event = 0")
        .select(*probes.columns, "n_earlier")
    )


def compute_webinar_uplift(
    marketing: DataFrame, channel_events: DataFrame, n_days: int
) -> DataFrame:
    """Count attendee logins per campaign in the `n_days` before and after each attendee's first attendance."""
    first_attendances = (
        filter_valid_events(marketing)
        .filter((col("event") == codes.WEBINAR_ATTENDED) & is_present("campaign_id"))
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("ts").alias("attended"))
    )
    probes = first_attendances.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS edge"
    ).selectExpr(
        "campaign_id",
        "customer_id",
        "edge",
        f"timestamp_micros(unix_micros(attended) + edge * {n_days * DAY_SECONDS * MICROS_PER_SECOND}L) AS ts",
    )
    boundary_counts = count_prior_events(
        filter_logins(channel_events).select("customer_id", "ts").distinct(), probes
    )
    n_at_start, n_at_attendance, n_at_end = (
        F.max(when(col("edge") == edge, col("n_earlier"))) for edge in (-1, 0, 1)
    )
    attendee_logins = boundary_counts.groupBy("campaign_id", "customer_id").agg(
        (n_at_attendance - n_at_start).alias("before"),
        (n_at_end - n_at_attendance).alias("after"),
    )
    return attendee_logins.groupBy("campaign_id").agg(
        count("*").alias("attendees"),
        F.sum("before").alias("logins_before"),
        F.sum("after").alias("logins_after"),
        expr("count_if(after > before) AS attendees_up"),
    )


def bucket_events_into_intervals(
    events: DataFrame, gap_seconds: int, **count_conditions: Column
) -> DataFrame:
    """Aggregate timestamped events into intervals (customer_id, started, ended), one per `gap_seconds` bucket.

    Events in the same bucket are at most `gap_seconds` apart. Each interval also has `n_events` and
    a count of matching events for each condition in `count_conditions`.
    """
    return (
        events.groupBy("customer_id", time_bucket("ts", gap_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            count("*").alias("n_events"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .drop("slot")
    )


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most `gap_seconds` apart, summing their counts."""
    count_cols = [
        name
        for name in intervals.columns
        if name not in ("customer_id", "started", "ended")
    ]
    customer_window = Window.partitionBy("customer_id").orderBy("started")
    max_prior_end = F.max(unix_micros("ended")).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap",
            unix_micros("started") - max_prior_end > gap_seconds * MICROS_PER_SECOND,
        )
        .withColumn("run", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "run")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *[F.sum(c).alias(c) for c in count_cols],
        )
        .drop("run")
    )


def detect_failure_bursts(
    auth_events: DataFrame, gap_seconds: int, min_failures: int
) -> DataFrame:
    """Find bursts of at least `min_failures` deduplicated auth failures with no gap longer than `gap_seconds`."""
    failures = filter_valid_events(auth_events).filter(
        col("status").isin(*codes.AUTH_FAILURES)
    )
    unique_failures = failures.select(
        "customer_id", "ts", "method", "status"
    ).distinct()
    intervals = bucket_events_into_intervals(
        unique_failures, gap_seconds, lockouts=col("status") == codes.AUTH_LOCKED
    )
    bursts = merge_intervals(intervals, gap_seconds).withColumnRenamed(
        "n_events", "failures"
    )
    return bursts.filter(col("failures") >= min_failures)


def match_sign_ins(
    logins: DataFrame, auth_events: DataFrame, within_seconds: int
) -> DataFrame:
    """Join logins (customer_id, ts) to auth events (customer_id, ts, method) at most `within_seconds` earlier.

    A matching auth event is in the login's time bucket or the previous one, which allows an equi-join.
    Supports both batch and streaming DataFrames.
    """
    bucket = time_bucket("ts", within_seconds)
    left = logins.withColumn("slot", bucket).withColumnRenamed("ts", "login_time")
    right = auth_events.withColumn(
        "slot", explode(array(bucket, bucket + 1))
    ).withColumnRenamed("ts", "auth_time")
    delay_micros = unix_micros("login_time") - unix_micros("auth_time")
    return (
        left.join(right, ["customer_id", "slot"])
        .filter(delay_micros.between(0, within_seconds * MICROS_PER_SECOND))
        .select("customer_id", "login_time", "auth_time", "method")
    )
