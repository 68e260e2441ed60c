"""Streaming jobs for raw channel events and authentication events."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    isnull,
    least,
    lit,
    trunc,
    when,
)

from adoptgauge.days import DayRange
from adoptgauge.frames import cached, union_by_name
from adoptgauge.functions import codes
from adoptgauge.functions.text import parse_time
from adoptgauge.functions.times import utc_date, utc_hour
from adoptgauge.operators.behaviour import filter_logins, filter_valid_events
from adoptgauge.operators.curation import curate_timed, with_rejection_reason
from adoptgauge.operators.features import WINDOW_DAYS
from adoptgauge.operators.intervals import (
    match_sign_ins,
    bucket_events_into_intervals,
    merge_intervals,
)
from adoptgauge.operators.periods import spread_over_days
from adoptgauge.schemas import (
    DATE,
    LONG,
    MALFORMED_LINE,
    RAW_TABLES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from adoptgauge.session import ROCKSDB_STATE_STORE_CONF
from adoptgauge.streaming.batch_log import BatchLog
from adoptgauge.streaming.job import StreamJob, UpsertJob

CHANNEL_EVENTS = RAW_TABLES["channel_events"]
AUTH_EVENTS = RAW_TABLES["auth_events"]

VISIT_GAP_SECONDS = 30 * 60
SIGN_IN_WINDOW_SECONDS = 60

# Partition dates are clamped to this range so that bad timestamps cannot create an unbounded number of partitions.
MIN_PARTITION_DAY = date(2000, 1, 1)
MAX_PARTITION_DAY = date(2099, 12, 31)


class EventCuration(StreamJob):
    """Deduplicate channel events, and quarantine rows that are malformed or lack a customer or valid timestamp.

    The state store retains every event, so a single lookup detects a duplicate however late it arrives.
    """

    settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        curated_schema = build_schema(
            customer_id=TEXT,
            event_time=TIMESTAMP,
            channel=TEXT,
            event=TEXT,
            session_id=TEXT,
            event_date=DATE,
        )
        self.events = BatchLog(
            spark, f"{self.folder}/events", curated_schema.add("week", DATE), "week"
        )
        quarantine_schema = CHANNEL_EVENTS.delivered.add("reason", TEXT).add(
            MALFORMED_LINE, TEXT
        )
        self.quarantine = BatchLog(
            spark, f"{self.folder}/quarantine", quarantine_schema, "ingest_date"
        )

    def prepare(self, channel_events_df: DataFrame) -> DataFrame:
        validated_df = with_rejection_reason(channel_events_df).withColumn(
            "event_time", parse_time("ts")
        )
        validated_df = validated_df.withColumn(
            "reason", coalesce("reason", when(isnull("event_time"), "invalid_time"))
        )
        accepted_df = validated_df.filter("reason IS NULL").select(
            "customer_id", "event_time", "channel", "event", "session_id"
        )
        return union_by_name(
            [
                _deduplicate_stream(accepted_df),
                validated_df.filter("reason IS NOT NULL"),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted_df = batch_df.filter("reason IS NULL").withColumn(
                "event_date", utc_date("event_time")
            )
            self.events.append(_with_week(accepted_df, "event_time"), batch_id)
            self.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.events.read().drop("week", "batch")


class ChannelActivity(UpsertJob):
    """Count events and logins per channel and hour. Late rows update the counts for their event-time hour."""

    output_mode = "update"
    schema = build_schema(
        hour_start=TIMESTAMP, channel=TEXT, n_events=LONG, logins=LONG
    )

    def prepare(self, channel_events_df: DataFrame) -> DataFrame:
        return (
            curate_timed(channel_events_df, CHANNEL_EVENTS)
            .dropna(subset="ts")
            .groupBy(utc_hour("ts").alias("hour_start"), "channel")
            .agg(
                count("*").alias("n_events"),
                count_if(col("event") == codes.LOGIN).alias("logins"),
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # Running counts never decrease, so the maximum is the latest value.
        return df.groupBy("hour_start", "channel").agg(
            *[F.max(name).alias(name) for name in ("n_events", "logins")]
        )


class TrailingLogins(UpsertJob):
    """Count each customer's logins in the trailing 30-day window ending on each of `days`.

    A late login updates every window it falls in. One entry per customer and day would be too large for the
    state store, so each batch's counts are added to the table's totals instead.
    """

    schema = build_schema(customer_id=TEXT, day=DATE, app_logins_30d=LONG)

    def __init__(self, spark: SparkSession, folder: str, days: DayRange) -> None:
        super().__init__(spark, folder)
        self.days = days

    def prepare(self, channel_events_df: DataFrame) -> DataFrame:
        return filter_logins(curate_timed(channel_events_df, CHANNEL_EVENTS)).select(
            "customer_id", "ts"
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        first_day = greatest(utc_date("ts"), lit(self.days.first))
        last_day = least(
            date_add(utc_date("ts"), WINDOW_DAYS["channel_events"] - 1),
            lit(self.days.last),
        )
        return (
            batch_df.filter(first_day <= last_day)
            .groupBy(
                "customer_id", first_day.alias("first_day"), last_day.alias("last_day")
            )
            .agg(count("*").alias("app_logins_30d"))
            .transform(spread_over_days, "day")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "day").agg(
            F.sum("app_logins_30d").alias("app_logins_30d")
        )


class Visits(UpsertJob):
    """Sessionize each customer's events into visits using an inactivity gap.

    Each batch writes its own visit intervals, and `combine` merges those within the gap of each other. A late
    event can therefore extend a visit or merge two visits without rereading earlier events.
    """

    schema = build_schema(
        customer_id=TEXT,
        started=TIMESTAMP,
        ended=TIMESTAMP,
        n_events=LONG,
        digital_events=LONG,
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = VISIT_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds

    def prepare(self, channel_events_df: DataFrame) -> DataFrame:
        return filter_valid_events(
            curate_timed(channel_events_df, CHANNEL_EVENTS)
        ).select("customer_id", "ts", "channel")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return bucket_events_into_intervals(
            batch_df,
            self.gap_seconds,
            digital_events=col("channel").isin(*codes.DIGITAL_CHANNELS),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_intervals(df, self.gap_seconds)


class SignInMatches(StreamJob):
    """Join logins to the successful authentication events just before them, however late either side arrives.

    The state store retains the distinct logins and authentication events, keyed by customer and minute. Each
    match is written exactly once, by the batch in which its second record arrives.
    """

    # This format keeps both sides of the join in one state store per partition instead of four.
    settings = {
        **ROCKSDB_STATE_STORE_CONF,
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_seconds: int = SIGN_IN_WINDOW_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        matches_schema = build_schema(
            customer_id=TEXT,
            login_time=TIMESTAMP,
            auth_time=TIMESTAMP,
            method=TEXT,
            week=DATE,
        )
        self.matches = BatchLog(spark, f"{self.folder}/matches", matches_schema, "week")

    def prepare(
        self, channel_events_df: DataFrame, auth_events_df: DataFrame
    ) -> DataFrame:
        logins_df = filter_logins(
            curate_timed(channel_events_df, CHANNEL_EVENTS)
        ).select("customer_id", "ts")
        successful_auth_df = filter_valid_events(
            curate_timed(auth_events_df, AUTH_EVENTS)
        ).filter(col("status") == codes.AUTH_SUCCESS)
        auth_df = successful_auth_df.select("customer_id", "ts", "method")
        return match_sign_ins(
            _deduplicate_stream(logins_df),
            _deduplicate_stream(auth_df),
            self.within_seconds,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.matches.append(_with_week(batch_df, "login_time"), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("week", "batch")


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however late they arrive.

    Streaming `dropDuplicates` shuffles every copy of a row to one task, so deduplicate each Arrow batch locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def _with_week(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the `week` partition column: the timestamp's UTC date, clamped and then truncated to Monday."""
    clamped_day = least(
        greatest(utc_date(timestamp_column), lit(MIN_PARTITION_DAY)),
        lit(MAX_PARTITION_DAY),
    )
    return df.withColumn("week", trunc(clamped_day, "week"))
