"""Connect the streaming jobs to the landing folder and the store's tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import DayRange
from adoptgauge.model.segment_model import SegmentModel, load_latest_model
from adoptgauge.operators.features import WINDOW_DAYS
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources import files
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.store import Store
from adoptgauge.streaming.customers import LiveScores, CurrentTickets
from adoptgauge.streaming.events import (
    ChannelActivity,
    EventCuration,
    SignInMatches,
    TrailingLogins,
    Visits,
)
from adoptgauge.streaming.following import PublishedSource, poll_completed_days
from adoptgauge.streaming.job import StreamJob
from adoptgauge.streaming.monitoring import AlarmStates, DriftWarnings
from adoptgauge.streaming.segments import CentroidUpdates, SegmentAssignment

JobWithSources = tuple[StreamJob, list[DataFrame] | PublishedSource]
"""A job paired with either its input streams or the table it polls."""


@dataclass(frozen=True)
class Site:
    """Input configuration for a streaming job. `as_of` selects its snapshot, model or start date."""

    store: Store
    deliveries: Deliveries
    as_of: date
    max_batch_bytes: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def delivered(self, *table_names: str, malformed: bool = False) -> list[DataFrame]:
        """Return a streaming DataFrame for each of the given raw tables."""
        return [
            self.deliveries.stream(RAW_TABLES[name], self.max_batch_bytes, malformed)
            for name in table_names
        ]

    def model(self) -> SegmentModel:
        """Load the latest model dated on or before `as_of`."""
        model_days = [day for day in self.store.models.finished() if day <= self.as_of]
        return load_latest_model(self.store.models.read(model_days[-1:]))


def _build_event_curation(site: Site, folder: str) -> JobWithSources:
    return EventCuration(site.spark, folder), site.delivered(
        "channel_events", malformed=True
    )


def _build_channel_activity(site: Site, folder: str) -> JobWithSources:
    return ChannelActivity(site.spark, folder), site.delivered("channel_events")


def _build_trailing_logins(site: Site, folder: str) -> JobWithSources:
    open_ended_range = DayRange(site.as_of, date.max)
    return TrailingLogins(site.spark, folder, open_ended_range), site.delivered(
        "channel_events"
    )


def _build_visits(site: Site, folder: str) -> JobWithSources:
    return Visits(site.spark, folder), site.delivered("channel_events")


def _build_sign_in_matches(site: Site, folder: str) -> JobWithSources:
    return SignInMatches(site.spark, folder), site.delivered(
        "channel_events", "auth_events"
    )


def _build_live_scores(site: Site, folder: str) -> JobWithSources:
    day = DayRange.of(site.as_of)
    snapshot_dfs = [
        site.store.curated(name).require(day) for name in ("customers", "statements")
    ]
    return LiveScores(site.spark, folder, *snapshot_dfs, day), site.delivered(
        *WINDOW_DAYS
    )


def _build_ticket_register(site: Site, folder: str) -> JobWithSources:
    return CurrentTickets(site.spark, folder), site.delivered("tickets")


def _build_segment_assignment(site: Site, folder: str) -> JobWithSources:
    return SegmentAssignment(site.spark, folder, site.model()), site.store.features


def _build_centroid_updates(site: Site, folder: str) -> JobWithSources:
    return CentroidUpdates(site.spark, folder, site.model()), site.store.features


def _build_alarm_states(site: Site, folder: str) -> JobWithSources:
    return AlarmStates(site.spark, folder), site.store.metrics


def _build_drift_warnings(site: Site, folder: str) -> JobWithSources:
    return DriftWarnings(site.spark, folder), site.store.segments


STREAMS: dict[str, Callable[[Site, str], JobWithSources]] = {
    "event_curation": _build_event_curation,
    "channel_activity": _build_channel_activity,
    "trailing_logins": _build_trailing_logins,
    "visits": _build_visits,
    "sign_in_matches": _build_sign_in_matches,
    "live_scores": _build_live_scores,
    "tickets": _build_ticket_register,
    "segment_assignment": _build_segment_assignment,
    "centroid_updates": _build_centroid_updates,
    "alarm_states": _build_alarm_states,
    "drift_warnings": _build_drift_warnings,
}


def run_stream(site: Site, name: str, trigger_interval: str | None = None) -> StreamJob:
    """Run one of `STREAMS` in the store's `streams/<name>` folder, once over available data or every `trigger_interval`.

    The job's tables depend on the `as_of` of its first run, so that date is persisted and reused on every restart.
    """
    folder = site.store.path(f"streams/{name}")
    if recorded_days := files.list_partition_days(site.spark, folder, "as_of"):
        site = replace(site, as_of=recorded_days[0])
    job, source = STREAMS[name](site, folder)
    files.create_files(
        site.spark, [f"{folder}/as_of={site.as_of}/{files.SUCCESS_MARKER}"]
    )
    if isinstance(source, list):
        job.start(*source, every=trigger_interval).awaitTermination()
    else:
        poll_completed_days(job, source, trigger_interval)
    return job
