"""Scalability tests for the main cost drivers on a cluster: data scanned, broadcasts and hot-key skew."""

from __future__ import annotations

import json
import re
import shutil
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from adoptgauge import frames
from adoptgauge.days import DayRange
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.plans import stages
from adoptgauge.plans.live import Site, run_stream
from adoptgauge.queries import (
    behaviour,
    intake,
    modelling,
    monitoring,
    scores,
    segments,
    streams,
)
from adoptgauge.session import session_settings
from adoptgauge.sources.dataset import open_dataset
from adoptgauge.sources.deliveries import Deliveries
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.rows import write_delivery, march, make_segments_df
from tests.test_queries_match_sql import SQL_BY_QUERY

SKEW_ROW_COUNT = 40_000
DISTINCT_TIME_SQL = "strftime(TIMESTAMP '2024-02-01' + to_seconds(n // 2 * 61 * (n % 2)), '%Y-%m-%dT%H:%M:%SZ')"

# Column values per table for a synthetic bot account (the hot key). Half its events are duplicates, half are distinct.
SKEW_VALUES_BY_TABLE = {
    "customers": "'1', '2020-01-01', 'B1', '0', DATE '2024-03-01'",
    "statements": "'electronic', DATE '2024-03-01'",
    "channel_events": f"{DISTINCT_TIME_SQL}, 'app', 'login', 'S1', DATE '2024-03-01'",
    "trades": f"{DISTINCT_TIME_SQL}, 'O1', 'fund', '10', 'app', DATE '2024-03-01'",
    "marketing": f"{DISTINCT_TIME_SQL}, 'webinar_attended', 'W1', DATE '2024-03-01'",
    "auth_events": f"{DISTINCT_TIME_SQL}, 'password', ['denied', 'ok'][n // 2 % 2 + 1], DATE '2024-03-01'",
    "segment_history": "(n % 90)::INT, (n % 4)::INT, DATE '2024-02-29' - (n % 7 = 0)::INT",
    "feature_history": "'0', 0, 1, 1, n, 1, n % 40, 0, 1, NULL, NULL, 0, '2024-02-29', DATE '2024-02-29'",
}


def trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    raw_tables = open_dataset(spark, folder).raw_tables(FEATURE_TABLES)
    return build_features_from_raw(
        raw_tables, DayRange(march(1), march(14)), Scope.TRAILING
    )


GROUPED_BY_CUSTOMER = [
    trailing_features,
    intake.customer_master_upsert,
    intake.customer_attribute_history,
    intake.trade_corrections_merge,
    behaviour.session_summary,
    behaviour.channel_migration,
    behaviour.webinar_login_uplift,
    behaviour.sign_in_failure_bursts,
    scores.score_percentile_ranks,
    scores.top_score_movers,
    modelling.segment_outliers,
    segments.hysteresis_replay,
    segments.segment_spells,
    segments.segment_profiles,
    monitoring.churn_series,
    segments.export_segment_changes,
    streams.stream_visit_sessions,
    streams.stream_curate_events,
    streams.stream_login_auth_match,
]


@pytest.fixture(scope="module")
def flooded(odd, tmp_path_factory) -> str:
    folder = shutil.copytree(
        odd, tmp_path_factory.mktemp("flooded"), dirs_exist_ok=True
    )
    with connect(odd) as conn:
        for table, columns in SKEW_VALUES_BY_TABLE.items():
            hot_key_sql = (
                f"SELECT 'robot', {columns} FROM range({SKEW_ROW_COUNT}) AS numbers(n)"
            )
            conn.execute(
                f"COPY (FROM {table} UNION ALL {hot_key_sql}) TO '{folder}/{table}.parquet'"
            )
    return str(folder)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its task metrics from the Spark event log.

    The log is written asynchronously, so a final marker job signals the end of the action's events.
    """
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    start_marker = uuid.uuid4().hex
    end_marker = uuid.uuid4().hex

    def run_marker_job(description: str) -> None:
        spark.sparkContext.setJobDescription(description)
        spark.range(1).collect()
        spark.sparkContext.setJobDescription(None)

    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        run_marker_job(start_marker)
        action()
        run_marker_job(end_marker)
        buffer, deadline = b"", time.monotonic() + 60
        while end_marker.encode() not in (buffer := buffer + log_file.read()):
            assert time.monotonic() < deadline
            time.sleep(0.05)
    lines = buffer[
        buffer.index(start_marker.encode()) : buffer.index(end_marker.encode())
    ].splitlines()[1:-1]
    return [
        json.loads(line)["Task Metrics"]
        for line in lines
        if b'"SparkListenerTaskEnd"' in line
    ]


def rows_shuffled(task: dict) -> int:
    return task["Shuffle Read Metrics"]["Total Records Read"]


@pytest.mark.parametrize("query", GROUPED_BY_CUSTOMER, ids=lambda query: query.__name__)
def test_hot_key_does_not_cause_shuffle_skew(spark, flooded, query):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        max_shuffled_rows = max(
            map(
                rows_shuffled,
                collect_task_metrics(spark, lambda: query(spark, flooded).toArrow()),
            )
        )
    assert 0 < max_shuffled_rows < SKEW_ROW_COUNT / 8


@pytest.mark.parametrize("name", ["event_curation", "sign_in_matches", "live_scores"])
def test_small_late_batch_does_not_scan_or_shuffle_history(
    spark, store, tmp_path, name
):
    def write_batch(day: int, customers: range, second: int) -> None:
        write_delivery(
            tmp_path,
            march(day),
            customers=[f"K{n},1,,B1,0" for n in customers],
            channel_events=[
                f"K{n},2024-02-01T10:00:{second},app,login,S" for n in customers
            ],
            auth_events=[f"K{n},2024-02-01T10:00:00,face,ok" for n in customers],
        )

    context = Site(store, Deliveries(spark, str(tmp_path)), march(1))
    write_batch(1, range(5_000), second=10)
    stages.curate(store, context.deliveries, DayRange.of(march(1)))
    job = run_stream(context, name)
    initial_rows = set(collect_sorted_rows(job.result()))
    write_batch(2, range(3), second=20)
    tasks = collect_task_metrics(spark, lambda: run_stream(context, name))
    assert (
        sum(
            rows_shuffled(task) + task["Input Metrics"]["Records Read"]
            for task in tasks
        )
        < 100
    )
    assert len(set(collect_sorted_rows(job.result())) - initial_rows) == 3


def test_backlog_event_counts_are_distributed_across_all_tasks(spark, store, tmp_path):
    for day, n_logins in {1: 300, 2: 3}.items():
        events = [f"K{n},2024-02-01T10:00:00,app,login,S" for n in range(n_logins)]
        write_delivery(
            tmp_path,
            march(day),
            customers=[f"K{n},1,,B1,0" for n in range(300)],
            channel_events=events,
        )
    days = DayRange(march(1), march(2))
    stages.curate(store, Deliveries(spark, str(tmp_path)), days)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        stages.build_features(store, days, Scope.CUMULATIVE)
    assert len(store.event_counts.read([march(1)]).inputFiles()) == 4
    assert collect_sorted_rows(
        store.features.read().groupBy("dt").sum("app_logins_30d")
    ) == [(march(1), 300), (march(2), 303)]


def test_feature_scans_push_down_filters_and_prune_columns(spark, sample, capsys):
    raw_tables = open_dataset(spark, sample).raw_tables(FEATURE_TABLES)
    plan = get_query_plan(
        build_features_from_raw(raw_tables, DayRange.of(march(1))), capsys
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert len(pushed_filters) == len(FEATURE_TABLES) and all(
        "(ingest_date,2024-03-01)" in line for line in pushed_filters
    )
    assert any("EqualTo(event,login)" in line for line in pushed_filters)
    assert not re.search(
        r"\b(ts|opened_ts|session_id|order_id|onboard_date):", read_schemas
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_scoring_labelling_and_hysteresis_use_single_scan_without_python_udfs(
    spark, sample, capsys
):
    plan = get_query_plan(segments.hysteresis_replay(spark, sample), capsys)
    assert plan.count("ReadSchema") == 1
    assert not re.search("EvalPython|InArrow|InPandas|Join", plan)


def test_read_lists_only_requested_partitions(spark, store):
    store.segments.write(
        make_segments_df(spark, [("a", 1, 0, march(day)) for day in (1, 2, 3)])
    )
    assert {
        Path(path).parent.name for path in store.segments.read([march(2)]).inputFiles()
    } == {"dt=2024-03-02"}


@pytest.mark.parametrize(
    "query",
    [
        scores.score_percentile_ranks,
        scores.late_data_restatement,
        monitoring.feature_drift_psi,
    ],
    ids=lambda query: query.__name__,
)
def test_large_lookups_fall_back_to_shuffle_join_with_same_result(
    spark, odd, query, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, odd)
        assert "Broadcast" not in get_query_plan(result, capsys)
        assert_matches_sql(result, odd, SQL_BY_QUERY[query])


def test_top_n_is_salted_above_window_group_limit_threshold(spark, capsys):
    df = spark.range(5_000).selectExpr("id % 2 AS side", "id")
    with session_settings(spark, {frames.WINDOW_GROUP_LIMIT_SETTING: "1"}):
        ranked_df = frames.top_n_per_key(df, ["side"], [desc("id")], 2)
        assert "xxhash64" in get_query_plan(ranked_df, capsys)
        assert collect_sorted_rows(ranked_df) == [
            (0, 4_996, 2),
            (0, 4_998, 1),
            (1, 4_997, 2),
            (1, 4_999, 1),
        ]
