"""Small synthetic cases with hand-computed expected results, independent of any reference implementation."""

from __future__ import annotations

from datetime import datetime

import pytest

from adoptgauge.days import DayRange
from adoptgauge.functions.score import PILLARS
from adoptgauge.model import labelling
from adoptgauge.model.comparison import aligned_churn
from adoptgauge.operators import (
    drift,
    intervals,
    quality,
    restatement,
    scoring,
    segments,
)
from adoptgauge.operators.curation import curate
from adoptgauge.operators.feature_audit import audit_features
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.operators.score_reports import count_scores
from adoptgauge.schemas import RAW_TABLES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    LOGIN_MODEL,
    make_raw_df,
    make_features_df,
    march,
    make_segments_df,
)

FIRST_DAY_RANGE = DayRange.of(march(1))


def make_delivery_tables(spark, **rows_by_table) -> dict:
    """Build the raw feature input tables, appending the first day to each row as its delivery date."""
    return {
        name: make_raw_df(
            spark, name, [(*row, march(1)) for row in rows_by_table.get(name, ())]
        )
        for name in FEATURE_TABLES
    }


def customer(customer_id: str, robo_advice_flag: str = "0") -> tuple:
    return customer_id, "1", None, "B1", robo_advice_flag


def login(customer_id: str, timestamp: str) -> tuple:
    return customer_id, timestamp, "web", "login", "S"


def make_segment_history(spark, **histories: str):
    """Build published segments from one string per customer: a digit is that day's segment, a dot means no row."""
    rows = [
        (customer_id, 0, int(s), march(day))
        for customer_id, history in histories.items()
        for day, s in enumerate(history, 1)
        if s != "."
    ]
    return make_segments_df(spark, rows)


def test_scores_customers_from_raw_tables(spark):
    trade_channels = {"all": "app", "trader": "web", "reader": "counter"}
    ticket_channels = {"all": "app", "trader": "letter", "reader": "chat"}
    raw_tables = make_delivery_tables(
        spark,
        customers=[customer("all", "1"), customer("trader"), customer("reader")],
        statements=[
            ("all", "electronic"),
            ("trader", "postal"),
            ("reader", "electronic"),
        ],
        channel_events=[
            login(customer_id, "2024-02-20") for customer_id in ("all", "reader")
        ],
        trades=[
            (customer_id, None, "O", "fund", "9", channel)
            for customer_id, channel in trade_channels.items()
        ],
        tickets=[
            ("T", customer_id, None, None, channel, "1")
            for customer_id, channel in ticket_channels.items()
        ],
        marketing=[
            (customer_id, None, "webinar_attended", "W")
            for customer_id in ("all", "reader")
        ],
    )
    scores_df = scoring.with_score(
        build_features_from_raw(raw_tables, FIRST_DAY_RANGE)
    ).select("customer_id", "score")
    assert dict(collect_sorted_rows(scores_df)) == {
        "all": 63,
        "trader": 20,
        "reader": 31,
    }


@pytest.mark.parametrize(
    ("before", "now", "psi"),
    [
        (range(0, 100, 10), [5, 15, 15, 20, 45, 90, 90, 95, -3, 50], 6.179952939388995),
        ([5, 5], [5, 7], 0.0),
    ],
)
def test_computes_population_stability_index(spark, before, now, psi):
    rows = [
        ("a", score, 0, march(day))
        for day, scores in ((1, before), (2, now))
        for score in scores
    ]
    assert drift.compute_score_psi(
        count_scores(make_segments_df(spark, rows))
    ).first().psi == pytest.approx(psi, abs=1e-12)


def test_retention_excludes_spells_starting_on_last_day(spark):
    assert collect_sorted_rows(
        segments.estimate_retention(make_segment_history(spark, a="01", b=".0"))
    ) == [(0, 1, 1, 1, 0.0), (1, 1, 0, 0, 1.0)]


def test_retention_censors_spells_at_gap_or_last_day(spark):
    history_df = make_segment_history(
        spark, early="01..", gap="00.1", later="001.", to_the_end=".000"
    )
    expected = [(0, 1, 4, 1, 0.75), (0, 2, 2, 1, 0.375), (0, 3, 0, 0, 0.375)]
    assert (
        collect_sorted_rows(
            segments.estimate_retention(history_df).filter("segment = 0")
        )
        == expected
    )


def test_aligned_churn_ignores_swapped_segment_labels(spark):
    history_df = make_segment_history(spark, a="01", b="01", c="10", d="10", mover="00")
    assert collect_sorted_rows(aligned_churn(history_df)) == [
        (march(2), 5, 0.8, 0.2, True)
    ]


def test_delivery_volume_is_compared_with_trailing_median(spark):
    rows = [
        ("a", None, march(day))
        for day, n in enumerate([90, 10, 10, 20, 0, 7, 21], 1)
        for _ in range(n)
    ]
    volumes_df = quality.check_delivery_volumes(
        {"statements": make_raw_df(spark, "statements", rows)}, 7, 2.0
    )
    expected_with_baseline = [(10, "ok"), (15, "missing"), (15, "low"), (10, "high")]
    assert (
        volumes_df.orderBy("dt").select("usual_rows", "status").collect()
        == [(None, "unjudged")] * 3 + expected_with_baseline
    )


def test_feature_audit_counts_violations_per_rule(spark):
    valid_row = dict.fromkeys(
        ["robo_advice_flag", "e_statement_flag", "pct_tickets_resolved_digital_90d"],
        0.0,
    )
    valid_row |= {
        "customer_id": "a",
        "asof_date": "2024-03-01",
        "dt": march(1),
        "app_logins_30d": 0,
        "webinars_90d": 0,
    }
    valid_row |= {
        "trades_total_90d": 4,
        "trades_digital_90d": 1,
        "pct_trades_digital_90d": 0.25,
    }
    overrides = [
        {},
        {"robo_advice_flag": 2.0},
        {"trades_digital_90d": 2},
        {"trades_total_90d": None, "customer_id": ""},
    ]
    violations_df = audit_features(
        make_features_df(spark, [valid_row | override for override in overrides])
    ).filter("n_broken > 0")
    expected = {"flags_are_0_or_1": 1, "trade_share_adds_up": 2, "has_customer": 1}
    assert (
        dict(collect_sorted_rows(violations_df.select("rule", "n_broken"))) == expected
    )


def test_burst_requires_min_distinct_failures_within_gap_threshold(spark):
    status_by_minute = {
        "00": "denied",
        "01": "ok",
        "05": "expired",
        "10": "locked",
        "16": "denied",
        "17": "denied",
    }
    rows = [
        ("a", f"2024-03-01T10:{minute}:00", "face", status, march(1))
        for minute, status in status_by_minute.items()
    ] * 2
    auth_events_df = curate(
        make_raw_df(spark, "auth_events", rows), RAW_TABLES["auth_events"]
    )
    expected_burst = ("a", datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10, 10), 3, 1)
    assert collect_sorted_rows(
        intervals.detect_failure_bursts(auth_events_df, gap_seconds=300, min_failures=3)
    ) == [expected_burst]


def test_duplicate_logins_inflate_score(spark):
    logins = [login("a", f"2024-02-2{day}") for day in range(3)]
    raw_tables = make_delivery_tables(
        spark, customers=[customer("a")], channel_events=logins * 4
    )
    deduplicated_df = build_features_from_raw(
        raw_tables | restatement.deduplicate_events_as_of(raw_tables, march(1)),
        FIRST_DAY_RANGE,
    )
    assert collect_sorted_rows(
        restatement.compute_score_inflation(
            build_features_from_raw(raw_tables, FIRST_DAY_RANGE), deduplicated_df
        )
    ) == [("a", 8, 2, 9)]


def test_trailing_window_excludes_old_logins(spark):
    logins = [login("a", "2024-02-01")] * 3 + [login("a", "2024-01-31T23:59:59")] * 15
    raw_tables = make_delivery_tables(
        spark, customers=[customer("a")], channel_events=logins
    )
    feature_dfs = (
        build_features_from_raw(raw_tables, FIRST_DAY_RANGE, scope)
        for scope in (Scope.CUMULATIVE, Scope.TRAILING)
    )
    assert collect_sorted_rows(
        scoring.compare_features(*feature_dfs, band_width=10)
    ) == [(10, 1, 12.0, 2.0, 0, 1, 10)]


def test_webinar_weight_doubles_without_alerts_signal(spark):
    flags = {"e_statement_flag": 0.0, "robo_advice_flag": 0.0}
    features_df = make_features_df(
        spark, [{"webinars_90d": n, **flags} for n in (0, 2)]
    )
    candidate_pillars = [pillar.limited_to(features_df.columns) for pillar in PILLARS]
    assert collect_sorted_rows(
        scoring.compare_formulas(features_df, candidate_pillars, band_width=10)
    ) == [(0, 2, 2.5, 5.0, 1, 0, 5)]


def test_segment_boundary_is_midway_between_centroids(spark):
    features_df = make_features_df(spark, [{"app_logins_30d": n} for n in (0, 4, 14)])
    assert_same_rows(
        collect_sorted_rows(
            labelling.summarise_boundaries(features_df, LOGIN_MODEL, 2.0)
        ),
        [(0, 1, 2, 1, 3.0), (1, 2, 1, 1, 1.0)],
    )
