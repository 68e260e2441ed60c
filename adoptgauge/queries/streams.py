"""Queries that replay a dataset through the streaming jobs in arrival order.

`waves` is the number of times the job is started; it does not affect the results. All rows are replayed,
but ID columns that a job never reads are dropped, since they account for much of a table's size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adoptgauge.days import Day, DayRange
from adoptgauge.functions.times import utc_date
from adoptgauge.model.segment_model import load_latest_model, load_earliest_model
from adoptgauge.operators.features import WINDOW_DAYS
from adoptgauge.queries.common import (
    resolve_end_day,
    curated,
    resolve_first_delivery_day,
)
from adoptgauge.sources.dataset import Dataset, open_dataset
from adoptgauge.sources.scratch import make_scratch_path
from adoptgauge.streaming.customers import LiveScores, CurrentTickets
from adoptgauge.streaming.events import (
    ChannelActivity,
    EventCuration,
    SignInMatches,
    TrailingLogins,
    Visits,
)
from adoptgauge.streaming.job import StreamJob
from adoptgauge.streaming.monitoring import AlarmStates, DriftWarnings
from adoptgauge.streaming.replay import DEFAULT_WAVES, replay
from adoptgauge.streaming.segments import CentroidUpdates, SegmentAssignment

RECORD_ID_COLUMNS = ("session_id", "order_id", "ticket_id", "campaign_id")


def stream_curate_events(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Curate and deduplicate channel events as their CSV files arrive."""
    job = EventCuration(spark, make_scratch_path(spark, "event_curation"))
    return replay(
        job,
        [open_dataset(spark, folder).raw("channel_events")],
        col("ingest_date"),
        waves,
        "csv",
    )


def stream_channel_activity(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Maintain hourly event and login counts per channel."""
    job = ChannelActivity(spark, make_scratch_path(spark, "channel_activity"))
    return _replay_events(job, open_dataset(spark, folder), ["channel_events"], waves)


def stream_trailing_logins(
    spark: SparkSession,
    folder: str,
    waves: int = DEFAULT_WAVES,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Maintain each customer's trailing 30-day login count over a date range, including late-arriving logins."""
    dataset = open_dataset(spark, folder)
    day_range = DayRange(
        resolve_first_delivery_day(dataset, first_day),
        resolve_end_day(dataset, last_day),
    )
    job = TrailingLogins(spark, make_scratch_path(spark, "trailing_logins"), day_range)
    return _replay_events(job, dataset, ["channel_events"], waves)


def stream_visit_sessions(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Sessionize each customer's events into visits by inactivity gap, across channels and session IDs."""
    job = Visits(spark, make_scratch_path(spark, "visits"))
    return _replay_events(job, open_dataset(spark, folder), ["channel_events"], waves)


def stream_login_auth_match(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Join logins to successful authentication events from the preceding minute."""
    job = SignInMatches(spark, make_scratch_path(spark, "sign_in_matches"))
    return _replay_events(
        job, open_dataset(spark, folder), ["channel_events", "auth_events"], waves
    )


def stream_customer_scores(
    spark: SparkSession,
    folder: str,
    waves: int = DEFAULT_WAVES,
    snapshot_day: Day | None = None,
) -> DataFrame:
    """Update the scores of a snapshot's customers as logins, trades, tickets and webinars arrive."""
    dataset = open_dataset(spark, folder)
    lookup_dfs = curated(dataset, "customers"), curated(dataset, "statements")
    snapshot_range = DayRange.of(resolve_end_day(dataset, snapshot_day))
    job = LiveScores(
        spark, make_scratch_path(spark, "live_scores"), *lookup_dfs, snapshot_range
    )
    return _replay_events(job, dataset, WINDOW_DAYS, waves)


def stream_ticket_upsert(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Upsert ticket openings and resolutions to maintain one current row per support ticket."""
    job = CurrentTickets(spark, make_scratch_path(spark, "tickets"))
    return replay(
        job, [open_dataset(spark, folder).raw("tickets")], col("ingest_date"), waves
    )


def stream_segment_assignment(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Update each customer's segment as daily features arrive, using the latest model with hysteresis."""
    dataset = open_dataset(spark, folder)
    job = SegmentAssignment(
        spark,
        make_scratch_path(spark, "segment_assignment"),
        load_latest_model(dataset.models()),
    )
    return replay(job, [dataset.features()], col("dt"), waves)


def stream_centroid_updates(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Incrementally update the earliest model's centroids as daily features arrive, instead of refitting."""
    dataset = open_dataset(spark, folder)
    job = CentroidUpdates(
        spark,
        make_scratch_path(spark, "centroid_updates"),
        load_earliest_model(dataset.models()),
    )
    return replay(job, [dataset.features()], col("dt"), waves)


def stream_alarm_states(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Update daily alarm states as metric points arrive, including points from reruns."""
    job = AlarmStates(spark, make_scratch_path(spark, "alarm_states"))
    return replay(
        job,
        [open_dataset(spark, folder).metric_points()],
        utc_date("emitted_at"),
        waves,
    )


def stream_drift_warnings(
    spark: SparkSession, folder: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Emit drift and churn warnings as segment files arrive, retracting any that the complete day does not confirm."""
    job = DriftWarnings(spark, make_scratch_path(spark, "drift_warnings"))
    return replay(job, [open_dataset(spark, folder).segment_parts()], col("dt"), waves)


def _replay_events(
    job: StreamJob, data: Dataset, table_names: Iterable[str], waves: int
) -> DataFrame:
    return replay(
        job,
        [data.raw(name).drop(*RECORD_ID_COLUMNS) for name in table_names],
        col("ingest_date"),
        waves,
    )
