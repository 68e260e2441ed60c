"""End-to-end CLI tests, from synthetic CSV files to serving tables and streams."""

from __future__ import annotations

from pathlib import Path

import pytest

from adoptgauge.cli import main
from adoptgauge.plans import upkeep
from adoptgauge.plans.live import STREAMS, Site, run_stream
from adoptgauge.queries import features, monitoring, discover_queries
from adoptgauge.queries.common import PERIOD_VARIABLE
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.store import Store
from tests.compare import collect_sorted_rows
from tests.rows import write_delivery, march


def write_daily_delivery(landing_dir, day: int) -> None:
    customer_ids = [f"K{i}" for i in range(8)]
    write_delivery(
        landing_dir,
        march(day),
        customers=[
            f"{customer_id},1,2020-01-01,B1,{i % 2}"
            for i, customer_id in enumerate(customer_ids)
        ],
        channel_events=[
            f"K{n},{march(day)}T0{hour}:00:30,app,login,S"
            for n in range(8)
            for hour in range(n)
        ],
        auth_events=[f"K1,{march(day)}T00:00:00,face,ok"],
        trades=[f"K1,{march(day)},O{day},fund,100,web"],
        tickets=[f"T1,K1,{march(day)},app,chat,60"],
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Site:
    """Return a context whose store has day 1 processed stage by stage and day 2 by a full pipeline run."""
    store_dir = tmp_path_factory.mktemp("store")
    landing_dir = store_dir / "landing"
    store_args = ["--store", str(store_dir)]
    landing_args = ["--landing", str(landing_dir)]
    for day in (1, 2):
        write_daily_delivery(landing_dir, day)
    assert main(["curate", *store_args, *landing_args, "--as-of", "2024-03-01"]) == 0
    for stage in ("features", "score", "train", "assign", "monitor"):
        assert main([stage, *store_args, "--as-of", "2024-03-01"]) == 0
    assert (
        main(["run", *store_args, "--as-of", "2024-03-02", "--database", "from_cli"])
        == 0
    )
    return Site(
        Store(spark, str(store_dir)), Deliveries(spark, str(landing_dir)), march(1)
    )


def places(context: Site) -> list[str]:
    return ["--store", context.store.root, "--landing", context.deliveries.root]


def test_run_and_serve_publish_all_processed_days(spark, site):
    counts_df = spark.sql(
        "SELECT dt, count(*) FROM from_cli.customer_segments GROUP BY dt"
    )
    assert collect_sorted_rows(counts_df) == [("2024-03-01", 8), ("2024-03-02", 8)]
    assert main(["serve", "--store", site.store.root, "--database", "from_cli"]) == 0
    assert spark.read.parquet(site.store.path("segments_extract")).count() == 16


def test_alarms_command_detects_missing_run(spark, site):
    assert main(["alarms", "--store", site.store.root, "--as-of", "2024-03-03"]) == 0
    firing_df = spark.read.parquet(site.store.path("alarms")).filter("state = 'ALARM'")
    assert collect_sorted_rows(firing_df.select("alarm", "day")) == [
        ("run_missing", march(3))
    ]


def test_registers_command_merges_one_day(site):
    assert main(["registers", *places(site), "--as-of", "2024-03-02"]) == 0
    table_getters = [
        upkeep.customer_register,
        upkeep.order_register,
        upkeep.segment_register,
    ]
    assert [get_table(site.store).read().count() for get_table in table_getters] == [
        8,
        1,
        8,
    ]


# Aggregate expression and expected value per stream. Each day has 28 hourly logins, one of which follows an auth event.
EXPECTED_STREAM_AGGREGATES = {
    "event_curation": ("count(*)", 56),
    "channel_activity": ("max(logins)", 7),
    "trailing_logins": ("max(app_logins_30d)", 14),
    "visits": ("count(*)", 56),
    "sign_in_matches": ("count(*)", 2),
    "live_scores": ("max(score)", 20 + 1 + 12 + 10),
    "tickets": ("count(*)", 1),
    "segment_assignment": ("sum(days_seen)", 16),
    "centroid_updates": ("sum(n_rows)", 16),
    "alarm_states": ("count_if(state = 'OK')", 4),
    "drift_warnings": ("count_if(status = 'clear' AND complete AND n_rows = 8)", 2),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_matches_expected_aggregate(site, name):
    agg_expr, expected = EXPECTED_STREAM_AGGREGATES[name]
    assert run_stream(site, name).result().selectExpr(agg_expr).first()[0] == expected


def test_query_defaults_to_latest_snapshot(spark, site, monkeypatch):
    monkeypatch.delenv(PERIOD_VARIABLE)
    assert {
        row.asof_date
        for row in features.rolling_features(spark, site.store.root).collect()
    } == {"2024-03-02"}
    assert {
        row.branch
        for row in monitoring.branch_drift_alarms(spark, site.store.root).collect()
    } == {"B1"}


def test_restarted_stream_keeps_original_start_date(spark, store, tmp_path):
    deliveries = Deliveries(spark, str(tmp_path / "landing"))
    for delivery_days, run_day in (([1], 1), ([2, 3], 3)):
        for day in delivery_days:
            write_delivery(
                tmp_path / "landing",
                march(day),
                channel_events=["K1,2024-03-01,app,login,S"],
            )
        job = run_stream(
            Site(store, deliveries, march(run_day), max_batch_bytes=1),
            "trailing_logins",
        )
    assert collect_sorted_rows(job.result().filter("day = DATE'2024-03-01'")) == [
        ("K1", march(1), 3)
    ]
    assert job.table.version() == 3


def test_failure_prints_error_and_exits_nonzero(site, capsys):
    assert main(["run", *places(site), "--as-of", "2024-03-09"]) == 1
    assert "no customers file was delivered" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", *places(site), "--as-of", "yesterday"])


def test_query_writes_parquet_output(spark, odd, tmp_path):
    assert (
        main(["query", "psi_series", "--data", odd, "--output", str(tmp_path / "psi")])
        == 0
    )
    assert "psi" in spark.read.parquet(str(tmp_path / "psi")).columns


def test_query_reads_store_and_validates_settings(spark, site, tmp_path, capsys):
    query_args = ["query", "customer_recency", "--data", site.store.root]
    assert (
        main(
            [
                *query_args,
                "--set",
                "as_of=2024-03-02",
                "--output",
                str(tmp_path / "recency"),
            ]
        )
        == 0
    )
    status_counts_df = (
        spark.read.parquet(str(tmp_path / "recency")).groupBy("status").count()
    )
    assert collect_sorted_rows(status_counts_df) == [("active", 7), ("never", 1)]
    assert main([*query_args, "--set", "places=3"]) == 1
    assert "has no setting places; it has: as_of" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
