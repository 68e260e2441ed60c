"""Tests for daily runs and backfills, including failure recovery. Failures and partial writes are simulated."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from adoptgauge.days import DayRange
from adoptgauge.errors import InvalidSettingError, MissingInputError
from adoptgauge.model.segment_model import models_to_dataframe
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.operators.metrics import flatten_points
from adoptgauge.plans import stages, upkeep
from adoptgauge.plans.daily import RunSettings, backfill, run_daily
from adoptgauge.plans.importing import import_curated
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources.dataset import open_dataset
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.files import create_files
from adoptgauge.sources.store import Store
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    LOGIN_MODEL,
    write_delivery,
    write_login_delivery,
    get_file_mtimes,
    march,
)

SETTINGS = RunSettings(model_as_of=LOGIN_MODEL.as_of, database=None)

# Three logins score two points, so 'slow' keeps its segment, while 'fast' gains exactly ten points and is reassigned.
LOGINS = {
    1: {"slow": 3, "fast": 3, "away": 3},
    2: {"slow": 12, "fast": 18},
    3: {"slow": 21, "fast": 27, "away": 12},
}
EXPECTED_SEGMENTS = {
    1: [("away", 2, 0), ("fast", 2, 0), ("slow", 2, 0)],
    2: [("fast", 12, 2), ("slow", 8, 0)],
    3: [("away", 8, 1), ("fast", 18, 2), ("slow", 14, 0)],
}


class SimulatedFailure(Exception):
    pass


def stop(*args, **options):
    raise SimulatedFailure


@pytest.fixture
def deliveries(spark, store, tmp_path) -> Deliveries:
    store.models.write(models_to_dataframe(spark, [LOGIN_MODEL]))
    for day, login_counts in LOGINS.items():
        write_login_delivery(tmp_path / "landing", march(day), login_counts)
    return Deliveries(spark, str(tmp_path / "landing"))


def read_published_segments(store: Store, day: int) -> list[tuple]:
    return collect_sorted_rows(store.segments.read([march(day)]).drop("dt"))


def get_completed_days(store: Store) -> list[int]:
    return [
        day.day
        for (day,) in collect_sorted_rows(
            store.metrics.read().filter("name = 'RunCompleted'").select("as_of")
        )
    ]


def test_backfill_matches_sequential_daily_runs(spark, store, deliveries, tmp_path):
    backfill(store, deliveries, march(1), march(3), SETTINGS, chunk_days=2)
    daily_store = Store(spark, str(tmp_path / "stepwise"))
    daily_store.models.write(store.models.read())
    for day in LOGINS:
        run_daily(daily_store, deliveries, march(day), SETTINGS)
        assert (
            read_published_segments(store, day)
            == read_published_segments(daily_store, day)
            == EXPECTED_SEGMENTS[day]
        )
    assert collect_sorted_rows(
        flatten_points(store.metrics.read())
    ) == collect_sorted_rows(flatten_points(daily_store.metrics.read()))


@pytest.mark.parametrize(
    "chunk_days", [1, 2, 14, None], ids=["1", "2", "14", "daily runs"]
)
def test_correction_propagates_to_later_days_regardless_of_chunking(
    store, deliveries, tmp_path, chunk_days
):
    settings = replace(SETTINGS, scope=Scope.CUMULATIVE, monitor=False)
    backfill(store, deliveries, march(1), march(3), settings)
    write_login_delivery(
        tmp_path / "landing", march(1), {"slow": 0, "fast": 3, "away": 18}
    )
    stages.curate(store, deliveries, DayRange.of(march(1)))
    if chunk_days:
        backfill(store, deliveries, march(1), march(3), settings, chunk_days=chunk_days)
    for day in () if chunk_days else LOGINS:
        run_daily(store, deliveries, march(day), settings)
    assert read_published_segments(store, 2) == [("fast", 14, 2), ("slow", 8, 0)]
    assert read_published_segments(store, 3) == [
        ("away", 20, 3),
        ("fast", 20, 2),
        ("slow", 20, 3),
    ]
    mtimes_before_rerun = get_file_mtimes(store.root)
    backfill(store, deliveries, march(1), march(3), settings, chunk_days=1)
    assert get_file_mtimes(store.root) == mtimes_before_rerun


def test_model_is_retrained_when_earlier_day_in_training_window_changes(
    spark, store, tmp_path
):
    deliveries = Deliveries(spark, str(tmp_path))
    settings = RunSettings(database=None, monitor=False)
    for day in (1, 2):
        write_login_delivery(tmp_path, march(day), {f"K{n}": n for n in range(7)})
    backfill(store, deliveries, march(1), march(2), settings)
    write_login_delivery(tmp_path, march(1), {f"K{n}": 3 * n for n in range(7)})
    run_daily(store, deliveries, march(1), settings, redo=True)
    run_daily(store, deliveries, march(2), settings)
    assert store.models.require([march(2)]).first().means[1] == pytest.approx(
        (9 + 3) / 2
    )


@pytest.mark.parametrize("scope", [Scope.TRAILING, Scope.CUMULATIVE])
def test_lookback_features_use_stored_counts_without_rereading_old_events(
    spark, store, odd, scope
):
    dataset = open_dataset(spark, odd)
    days = DayRange(march(1), march(14))
    import_curated(dataset, store, FEATURE_TABLES, days)
    stages.build_features(store, DayRange(march(1), march(13)), scope)
    for path in Path(store.path("curated")).rglob("*.parquet"):
        if path.parent.name != f"dt={march(14)}":
            path.write_text("made unreadable for the test")
    stages.build_features(store, DayRange.of(march(14)), scope)
    expected_df = build_features_from_raw(
        dataset.raw_tables(FEATURE_TABLES), days, scope
    )
    assert_same_rows(
        collect_sorted_rows(store.features.read()), collect_sorted_rows(expected_df)
    )


def test_restatement_is_idempotent_and_survives_feature_rebuild(
    store, deliveries, tmp_path
):
    run_daily(store, deliveries, march(1), replace(SETTINGS, monitor=False))
    write_delivery(
        tmp_path / "landing",
        march(2),
        channel_events=[f"slow,2024-02-1{day},web,login,S" for day in range(9)],
    )
    for _ in range(2):
        upkeep.restate_from_landing(store, deliveries, DayRange(march(1), march(2)))
        assert ("slow", 2, 8, 9, march(1)) in collect_sorted_rows(
            store.restatements.read()
        )
    run_daily(store, deliveries, march(1), replace(SETTINGS, monitor=False), redo=True)
    assert ("slow", 8, 1) in read_published_segments(store, 1)


def test_run_recovers_from_failure_at_each_stage(spark, store, deliveries, monkeypatch):
    run_daily(store, deliveries, march(1), SETTINGS)
    previous_day_mtimes = get_file_mtimes(store.segments.folder(march(1)))
    create_files(
        spark,
        [f"{store.segments.folder(march(2))}/part-0.csv"],
        "customer_id,score,segment\ntorn,4",
    )
    for stage in (
        "curate",
        "build_features",
        "score",
        "assign",
        "monitor",
        "completion_points",
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(stages, stage, stop)
            run_daily(store, deliveries, march(2), SETTINGS)
        assert get_completed_days(store) == [1]
    completed_stage_mtimes = get_file_mtimes(store.features.root) | get_file_mtimes(
        store.scores.root
    )

    run_daily(store, deliveries, march(2), SETTINGS)
    assert read_published_segments(store, 2) == EXPECTED_SEGMENTS[2]
    metric_counts_df = (
        store.metrics.read().filter("as_of = DATE'2024-03-02'").groupBy("name").count()
    )
    single_point_counts = dict.fromkeys(
        ["Score_Mean", "Score_StdDev", "PSI_Score", "Segment_Churn", "RunCompleted"], 1
    )
    assert dict(collect_sorted_rows(metric_counts_df)) == {
        **single_point_counts,
        "Segment_Size": 2,
    }
    assert (
        get_file_mtimes(store.features.root) | get_file_mtimes(store.scores.root)
        == completed_stage_mtimes
    )
    assert get_file_mtimes(store.segments.folder(march(1))) == previous_day_mtimes


def test_completed_day_is_skipped_unless_redo_is_set(store, deliveries):
    run_daily(store, deliveries, march(1), SETTINGS)
    mtimes_before_rerun = get_file_mtimes(store.root)
    run_daily(store, deliveries, march(1), SETTINGS)
    assert get_file_mtimes(store.root) == mtimes_before_rerun
    run_daily(store, deliveries, march(1), SETTINGS, redo=True)
    assert (read_published_segments(store, 1), get_completed_days(store)) == (
        EXPECTED_SEGMENTS[1],
        [1, 1],
    )


def test_backfill_resumes_from_first_incomplete_day(store, deliveries):
    backfill(store, deliveries, march(1), march(2), SETTINGS)
    completed_day_mtimes = get_file_mtimes(
        store.segments.folder(march(1))
    ) | get_file_mtimes(store.segments.folder(march(2)))
    backfill(store, deliveries, march(1), march(3), SETTINGS)
    assert completed_day_mtimes.items() <= get_file_mtimes(store.segments.root).items()
    assert (read_published_segments(store, 3), get_completed_days(store)) == (
        EXPECTED_SEGMENTS[3],
        [1, 2, 3],
    )


def test_restated_scores_propagate_to_segments_on_next_run(store, deliveries, tmp_path):
    run_daily(store, deliveries, march(1), SETTINGS)
    late_events = [
        f"slow,2024-02-20T00:00:{second:02d},web,login,S" for second in range(9)
    ]
    duplicate_event = "slow,2024-03-01T08:00:00Z,app,login,S0"
    write_delivery(
        tmp_path / "landing",
        march(2),
        channel_events=[
            *late_events,
            late_events[0],
            duplicate_event,
            "slow,2024-03-02,web,login,S",
        ],
    )
    days = DayRange(march(1), march(2))
    upkeep.restate_day(
        store,
        {name: deliveries.read(RAW_TABLES[name], days) for name in FEATURE_TABLES},
        march(1),
    )
    assert ("slow", 2, 8, 9, march(1)) in collect_sorted_rows(store.restatements.read())
    run_daily(store, deliveries, march(1), SETTINGS)
    assert ("slow", 8, 1) in read_published_segments(store, 1)


def test_restatement_includes_earlier_deliveries_in_scope(store, deliveries, tmp_path):
    backfill(
        store,
        deliveries,
        march(1),
        march(2),
        replace(SETTINGS, scope=Scope.TRAILING, monitor=False),
    )
    first_day_duplicate = "slow,2024-03-01T08:00:00Z,app,login,S0"
    out_of_window_event = "slow,2024-01-01,web,login,S"
    late_events = [f"slow,2024-02-2{day},web,login,S" for day in range(3)]
    write_delivery(
        tmp_path / "landing",
        march(3),
        channel_events=[first_day_duplicate, out_of_window_event, *late_events],
    )
    upkeep.restate_from_landing(
        store, deliveries, DayRange(march(2), march(3)), Scope.TRAILING
    )
    logins_df = store.features.read([march(2)]).select("customer_id", "app_logins_30d")
    assert collect_sorted_rows(logins_df) == [("fast", 3 + 18), ("slow", 3 + 12 + 3)]


def test_score_delta_threshold_is_configurable(store, deliveries):
    backfill(
        store, deliveries, march(1), march(2), replace(SETTINGS, delta=6, monitor=False)
    )
    assert read_published_segments(store, 2) == [("fast", 12, 2), ("slow", 8, 1)]


def test_failed_stage_blocks_downstream_stages(store, deliveries):
    with pytest.raises(MissingInputError, match="at least 6 feature rows"):
        run_daily(store, deliveries, march(1), RunSettings(database=None))
    assert store.scores.finished() == [march(1)]
    assert not store.segments.finished() and store.metrics.read().isEmpty()


def test_assign_requires_scores_and_model_on_or_before_run_date(spark, store, tmp_path):
    write_login_delivery(tmp_path, march(1), LOGINS[1])
    day = DayRange.of(march(1))
    store.models.write(
        models_to_dataframe(spark, [replace(LOGIN_MODEL, as_of=march(2))])
    )
    stages.curate(store, Deliveries(spark, str(tmp_path)), day)
    stages.build_features(store, day)
    with pytest.raises(MissingInputError, match="scores"):
        stages.assign(store, day)
    stages.score(store, day)
    with pytest.raises(MissingInputError, match="no segment model"):
        stages.assign(store, day)


def test_rejects_invalid_run_date(store, deliveries):
    with pytest.raises(InvalidSettingError):
        run_daily(store, deliveries, "2024-02-30", SETTINGS)
