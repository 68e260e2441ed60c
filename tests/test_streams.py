"""Streaming tests for late data, different micro-batch boundaries and restarts. Events and failures are synthetic."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from adoptgauge.days import DayRange
from adoptgauge.frames import create_small_df
from adoptgauge.model.segment_model import models_to_dataframe
from adoptgauge.operators.alarms import alarm_states
from adoptgauge.plans import stages, upkeep
from adoptgauge.plans.daily import RunSettings, backfill
from adoptgauge.plans.live import Site, run_stream
from adoptgauge.queries import monitoring_sql, streams
from adoptgauge.schemas import SEGMENT_PARTS
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.files import create_files
from adoptgauge.streaming.events import EventCuration, SignInMatches, Visits
from adoptgauge.streaming.job import StreamJob
from adoptgauge.streaming.monitoring import DriftWarnings
from adoptgauge.streaming.replay import feed_job
from adoptgauge.streaming.segments import CentroidUpdates, SegmentAssignment
from tests import brute_force as brute
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)
from tests.rows import (
    LOGIN_MODEL,
    write_delivery,
    write_login_delivery,
    make_raw_df,
    make_features_df,
    march,
)
from tests.test_queries_match_sql import SQL_BY_QUERY

STREAMS_WITH_SQL = [
    query for query in SQL_BY_QUERY if query.__module__ == streams.__name__
]


@pytest.fixture
def stops(monkeypatch) -> set[int]:
    """Fail each micro-batch once, after its tables are written but before Spark commits it."""
    original_start = StreamJob.start
    failed_batch_ids = set()

    def start_with_injected_failure(job, *inputs, every=None):
        def process_batch_and_fail_once(batch_df, batch_id):
            type(job).absorb(job, batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise RuntimeError("made-up failure")

        job.absorb = process_batch_and_fail_once
        try:
            original_start(job, *inputs, every=every).awaitTermination()
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)
        return original_start(job, *inputs, every=every)

    monkeypatch.setattr(StreamJob, "start", start_with_injected_failure)
    return failed_batch_ids


def events(spark, *timestamps: str, customer: str | None = "a"):
    return make_raw_df(
        spark,
        "channel_events",
        [(customer, ts, "app", "login", "S", march(1)) for ts in timestamps],
    )


@pytest.mark.parametrize("query", STREAMS_WITH_SQL, ids=lambda query: query.__name__)
def test_stream_matches_sql_with_different_batch_boundaries_and_retries(
    spark, odd, stops, query
):
    assert_matches_sql(query(spark, odd, waves=3), odd, SQL_BY_QUERY[query])
    assert len(stops) > 1


def compute_mini_batch_updates(dataset_dir: str) -> dict:
    history = brute.table(dataset_dir, "feature_history")
    model = brute.load_model(dataset_dir, 0)
    centroids = np.stack(model.centroids)
    weights = np.zeros(4)
    updates = {}
    for day, rows in history.groupby("dt"):
        points, _ = brute.project_with_model(rows, model)
        labels = brute.assign_labels(points, centroids)
        for label in range(4):
            if len(members := points[labels == label]):
                centroids[label] = (
                    weights[label] * centroids[label] + members.sum(axis=0)
                ) / (weights[label] + len(members))
                weights[label] += len(members)
            updates[day, label] = (len(members), weights[label], *centroids[label])
    return updates


def test_centroid_updates_process_each_day_exactly_once_in_order(spark, dataset, stops):
    expected = compute_mini_batch_updates(dataset)
    updates = streams.stream_centroid_updates(spark, dataset).collect()
    assert sorted((row.dt, row.segment) for row in updates) == sorted(expected)
    assert np.allclose(
        [(r.n_rows, r.weight, *r.centroid) for r in updates],
        [expected[r.dt, r.segment] for r in updates],
    )


def test_centroid_updates_apply_or_quarantine_every_row(spark, tmp_path):
    job = CentroidUpdates(spark, str(tmp_path), LOGIN_MODEL)
    for days in ([2] * 3, [2] * 5 + [1] * 7 + [3] * 4):
        feed_job(job, [make_features_df(spark, [{"dt": march(day)} for day in days])])
    assert collect_sorted_rows(job.result().groupBy("dt").sum("weight")) == [
        (march(2), 3),
        (march(3), 7),
    ]
    assert collect_sorted_rows(job.quarantine.read().groupBy("dt").count()) == [
        (march(1), 7),
        (march(2), 5),
    ]


def test_late_event_merges_two_visits(spark, tmp_path):
    job = Visits(spark, str(tmp_path))
    feed_job(
        job,
        [
            events(
                spark,
                "2024-03-01T10:00:00",
                "2024-03-01T11:00:00",
                "2024-03-01T11:30:00.000001",
            )
        ],
    )
    assert job.result().count() == 3
    feed_job(job, [events(spark, "2024-03-01T10:30:00")])
    merged_visit = ("a", datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 11), 3, 3)
    assert collect_sorted_rows(job.result().filter("n_events > 1")) == [merged_visit]


def test_auth_event_matches_login_from_earlier_batch_across_week_boundary(
    spark, tmp_path
):
    job = SignInMatches(spark, str(tmp_path))
    auth_rows = [
        ("a", ts, None, "ok", march(9))
        for ts in ("2024-03-03T23:59:30", "2024-03-03T23:59:29.999")
    ]
    feed_job(
        job,
        [events(spark, "2024-03-04T00:00:30"), make_raw_df(spark, "auth_events", [])],
    )
    for _ in range(2):
        feed_job(job, [events(spark), make_raw_df(spark, "auth_events", auth_rows)])
    assert collect_sorted_rows(job.result()) == [
        ("a", datetime(2024, 3, 4, 0, 0, 30), datetime(2024, 3, 3, 23, 59, 30), None)
    ]


def test_curation_deduplicates_equivalent_timestamps_and_records_quarantine_reasons(
    spark, tmp_path
):
    job = EventCuration(spark, str(tmp_path))
    feed_job(job, [events(spark, "2024-03-01T23:30:00Z", "soon")], "csv")
    feed_job(
        job,
        [
            events(spark, "2024-03-02 00:30:00+01:00").union(
                events(spark, "2024-03-01", customer=None)
            )
        ],
        "csv",
    )
    assert collect_sorted_rows(job.result()) == [
        ("a", datetime(2024, 3, 1, 23, 30), "app", "login", "S", march(1))
    ]
    reasons_df = job.quarantine.read().select("ts", "reason")
    assert collect_sorted_rows(reasons_df) == [
        ("2024-03-01", "no_customer"),
        ("soon", "invalid_time"),
    ]


def test_stream_quarantines_malformed_lines(spark, store, tmp_path):
    write_delivery(
        tmp_path,
        march(1),
        channel_events=["a,2024-03-01,app,login,S", *["a,2024-03-01,app,log,in,S"] * 2],
    )
    job = run_stream(
        Site(store, Deliveries(spark, str(tmp_path)), march(1)), "event_curation"
    )
    assert job.result().count() == 1
    assert collect_sorted_rows(job.quarantine.read().groupBy("reason").count()) == [
        ("malformed", 2)
    ]


def test_out_of_order_feature_day_is_quarantined(spark, tmp_path):
    job = SegmentAssignment(spark, str(tmp_path), LOGIN_MODEL)
    for days in ([2], [1, 3]):
        feed_job(
            job,
            [
                make_features_df(
                    spark, [{"customer_id": "a", "dt": march(day)} for day in days]
                )
            ],
        )
    assert collect_sorted_rows(job.result().select("last_dt", "days_seen")) == [
        (march(3), 2)
    ]
    assert collect_sorted_rows(job.quarantine.read().select("dt", "reason")) == [
        (march(1), "day_already_passed")
    ]


def test_early_warnings_account_for_sampling_error_and_resolve_when_day_completes(
    spark, tmp_path, stops
):
    def make_part_rows(
        day: int, part_no: int, n_parts: int, changed_ids: range, unchanged_ids: range
    ) -> list[tuple]:
        rows = [(f"K{i}", 500, 1) for i in changed_ids] + [
            (f"K{i}", i, 0) for i in unchanged_ids
        ]
        return [(*row, march(day), part_no, n_parts) for row in rows]

    def feed_and_get_statuses(rows: list[tuple]) -> list[str]:
        feed_job(job, [create_small_df(spark, rows, SEGMENT_PARTS)])
        return [row.status for row in job.result().orderBy("alarm").collect()]

    job = DriftWarnings(spark, str(tmp_path))
    previous_day_rows = make_part_rows(1, 1, 1, range(0), range(100))
    assert feed_and_get_statuses(
        previous_day_rows + make_part_rows(2, 1, 3, range(1), range(20, 22))
    ) == ["uncertain", "uncertain"]
    assert feed_and_get_statuses(
        make_part_rows(2, 2, 3, range(1, 20), range(22, 25))
    ) == ["warning", "warning"]
    assert feed_and_get_statuses(make_part_rows(2, 3, 3, range(0), range(25, 100))) == [
        "withdrawn",
        "confirmed",
    ]
    churn = job.result().filter("alarm = 'churn_high'").first()
    assert (
        churn.n_rows,
        churn.value,
        churn.warned_at_part,
        churn.value_at_warning,
    ) == (100, 0.2, 2, 0.8)


def test_incremental_drift_warnings_converge_to_full_day_metrics(spark, dataset):
    daily_metrics_sql = f"""
        SELECT dt, 'psi_high', psi FROM ({monitoring_sql.SCORE_PSI})
        UNION ALL SELECT dt, 'churn_high', churn FROM ({monitoring_sql.SEGMENT_CHURN}) WHERE churn IS NOT NULL"""
    completeness_sql = "SELECT dt, count(DISTINCT part_no) >= max(n_parts) FROM segment_parts GROUP BY dt"
    with connect(dataset) as conn:
        conn.execute("CREATE OR REPLACE VIEW segment_history AS FROM segment_parts")
        expected = {
            (day, alarm): value
            for day, alarm, value in conn.execute(daily_metrics_sql).fetchall()
        }
        is_complete = dict(conn.execute(completeness_sql).fetchall())
    warnings = streams.stream_drift_warnings(spark, dataset).collect()
    assert {(row.dt, row.alarm): row.value for row in warnings} == pytest.approx(
        expected
    )
    thresholds = {"psi_high": 0.2, "churn_high": 0.25}
    assert all(
        (row.status == "confirmed")
        == (is_complete[row.dt] and row.value > thresholds[row.alarm])
        for row in warnings
    )


def test_streams_reading_from_store_handle_reruns_without_double_counting(
    spark, store, tmp_path
):
    def run_streams() -> dict:
        names = (
            "segment_assignment",
            "centroid_updates",
            "alarm_states",
            "drift_warnings",
        )
        return {
            name: run_stream(Site(store, deliveries, march(1)), name).result()
            for name in names
        }

    deliveries = Deliveries(spark, str(tmp_path))
    settings = RunSettings(model_as_of=LOGIN_MODEL.as_of, database=None)
    store.models.write(models_to_dataframe(spark, [LOGIN_MODEL]))
    for day in (1, 2):
        write_login_delivery(tmp_path, march(day), {"a": 3, "b": 3})
    backfill(store, deliveries, march(1), march(2), settings)
    create_files(
        spark,
        [f"{store.segments.folder(march(3))}/part-0.csv"],
        "customer_id,score,segment\ntorn,4",
    )
    assert run_streams()["drift_warnings"].count() == 2

    # Day 3 delivers 18 late logins, which move 'a' to a new segment on day 2. It stays in that segment on day 3.
    late_logins = [f"a,2024-02-{day},web,login,S" for day in range(10, 28)]
    write_delivery(
        tmp_path,
        march(3),
        customers=["a,1,,B1,0", "b,1,,B1,0"],
        channel_events=late_logins,
    )
    upkeep.restate_from_landing(store, deliveries, DayRange(march(2), march(3)))
    backfill(store, deliveries, march(2), march(3), settings, redo=True)
    stages.monitor(store, DayRange.of(march(1)))
    results = run_streams()
    assert (
        collect_sorted_rows(
            results["segment_assignment"].select("last_dt", "days_seen")
        )
        == [(march(3), 3)] * 2
    )
    assert collect_sorted_rows(results["centroid_updates"].groupBy().sum("n_rows")) == [
        (6,)
    ]
    churn_df = (
        results["drift_warnings"]
        .filter("alarm = 'churn_high'")
        .select("dt", "n_rows", "value")
    )
    assert collect_sorted_rows(churn_df) == [(march(2), 2, 0.5), (march(3), 2, 0.0)]
    batch_states_df = alarm_states(store.metrics.read()).filter("n_points > 0")
    assert_same_rows(
        collect_sorted_rows(results["alarm_states"]),
        collect_sorted_rows(batch_states_df),
    )
