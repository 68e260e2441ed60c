"""Queries on customer behaviour across channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import Day
from adoptgauge.operators import behaviour, intervals, registers, service, sketches
from adoptgauge.queries.common import resolve_end_day, curated, read_curated_events
from adoptgauge.sources.dataset import open_dataset


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each session: start and end time, duration, channel, and login and order counts."""
    return behaviour.summarise_sessions(
        read_curated_events(open_dataset(spark, folder), "channel_events")
    )


def customer_recency(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Compute digital activity recency to identify dormant customers, whom long-window counts can mask."""
    dataset = open_dataset(spark, folder)
    events = read_curated_events(dataset, "channel_events")
    trades = read_curated_events(dataset, "trades")
    return behaviour.compute_recency(
        curated(dataset, "customers"), events, trades, resolve_end_day(dataset, as_of)
    )


def channel_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month transitions in customers' primary channel."""
    return behaviour.compute_channel_migration(
        read_curated_events(open_dataset(spark, folder), "channel_events")
    )


def trade_digital_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report the digital share of trading by month and product, with subtotals."""
    return service.compute_trade_digital_share(
        curated(open_dataset(spark, folder), "trades")
    )


def ticket_resolution_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ticket volumes and resolution times between digital and assisted routes."""
    tickets = registers.deduplicate_tickets(
        registers.build_ticket_updates(open_dataset(spark, folder).raw("tickets"))
    )
    return service.summarise_resolution_routes(registers.parse_tickets(tickets))


def webinar_login_uplift(
    spark: SparkSession, folder: str, n_days: int = 14
) -> DataFrame:
    """Compare attendees' logins in the `n_days` before and after each webinar."""
    dataset = open_dataset(spark, folder)
    return intervals.compute_webinar_uplift(
        read_curated_events(dataset, "marketing"),
        read_curated_events(dataset, "channel_events"),
        n_days,
    )


def sign_in_failure_bursts(
    spark: SparkSession, folder: str, gap_seconds: int = 600, min_failures: int = 3
) -> DataFrame:
    """List bursts of failed sign-ins, which block logins that would count towards a customer's score."""
    return intervals.detect_failure_bursts(
        read_curated_events(open_dataset(spark, folder), "auth_events"),
        gap_seconds,
        min_failures,
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each day from login events."""
    return sketches.estimate_active_customers(
        read_curated_events(open_dataset(spark, folder), "channel_events")
    )
