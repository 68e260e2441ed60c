"""Tests for feature building and scoring, using hand-written customer data."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.sql.functions import lit

from adoptgauge.days import DayRange
from adoptgauge.errors import MissingInputError
from adoptgauge.operators.features import Scope
from adoptgauge.operators.scoring import compute_score_breakdown, with_score
from adoptgauge.plans import stages
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.files import create_files
from tests.compare import collect_sorted_rows
from tests.rows import write_delivery, make_features_df, march


def compute_scores(spark, *rows) -> list:
    rows_with_ids = [
        {"customer_id": f"{index:05d}", **row} for index, row in enumerate(rows)
    ]
    return [
        score
        for _, score in collect_sorted_rows(
            with_score(make_features_df(spark, rows_with_ids)).select(
                "customer_id", "score"
            )
        )
    ]


def test_computes_features_and_scores_from_delivery(spark, store, tmp_path):
    write_delivery(
        tmp_path,
        march(1),
        customers=[
            "007,1,2020-01-01,B1,0",
            "007,1,2020-01-01,B1,1",
            "idle,0,2021-01-01,B2,Y",
            ",0,,B2,1",
        ],
        statements=["007,postal", "007,electronic", "idle,Electronic"],
        channel_events=["007,never,web,login,S1"] * 3
        + ["007,2024-03-01,app,logout,S1", "7,2024-03-01,app,login,S2"],
        trades=[
            "007,2024-03-01,O1,fund,100,app",
            "007,2024-03-01,O2,fund,300,counter",
            "007,,O3,fund,lots,web",
        ],
        tickets=["T1,007,2024-03-01,app,chat,60", "T2,007,2024-03-01,app,,"],
        marketing=[
            "007,2024-03-01,webinar_attended,W1",
            "007,2024-03-01,webinar_booked,W2",
        ],
    )
    day = DayRange.of(march(1))
    stages.curate(store, Deliveries(spark, str(tmp_path)), day)
    stages.build_features(store, day)
    stages.score(store, day)
    assert collect_sorted_rows(store.features.read().drop("asof_date", "dt")) == [
        ("007", "1", 1.0, 3, 2, 200.0, 2 / 3, 3, 1, 1.0, 1, 2, 0.5),
        ("idle", "Y", 0.0, None, None, None, 0.0, 0, 0, 0.0, None, None, 0.0),
    ]
    # Expected points: 15.3 for channels, 30 for products, 2.5 for the webinar and 5 for service.
    assert collect_sorted_rows(store.scores.read()) == [
        ("007", "2024-03-01", 53, march(1)),
        ("idle", "2024-03-01", 0, march(1)),
    ]


def test_scope_determines_which_logins_are_counted(spark, store, tmp_path):
    customers = ["a,1,2020-01-01,B1,0"]
    timestamps = [
        "2024-02-01T23:59:59",
        "2024-02-02T00:00:00",
        "2024-03-02T23:59:59",
        "2024-03-03T00:00:00",
        "never",
    ]
    write_delivery(
        tmp_path,
        march(1),
        customers=customers,
        channel_events=[f"a,{ts},app,login,S" for ts in timestamps],
    )
    write_delivery(
        tmp_path,
        march(2),
        customers=customers,
        channel_events=["a,2024-02-20,app,login,S"],
    )
    days = DayRange(march(1), march(2))
    stages.curate(store, Deliveries(spark, str(tmp_path)), days)
    for scope, expected in {
        Scope.DELIVERY: [5, 1],
        Scope.CUMULATIVE: [5, 6],
        Scope.TRAILING: [2, 3],
    }.items():
        stages.build_features(store, days, scope)
        assert collect_sorted_rows(
            store.features.read().select("dt", "app_logins_30d")
        ) == list(zip(days, expected))


def test_score_matches_reference_formula_with_half_even_rounding(spark):
    grid = list(
        product(
            [0.0, 0.125, 1 / 3, 1.0],
            range(0, 33, 3),
            [0.0, 1.0],
            [0.0, 1.0, 2.0],
            range(6),
            [0.0, 0.25],
        )
    )
    feature_names = [
        "pct_trades_digital_90d",
        "app_logins_30d",
        "e_statement_flag",
        "robo_advice_flag",
        "webinars_90d",
    ]
    rows = [
        dict(zip([*feature_names, "pct_tickets_resolved_digital_90d"], values))
        for values in grid
    ]
    unrounded_scores = []
    for share, logins, statement, robo, webinars, service in grid:
        channel = 0.5 * share + 0.5 * min(logins / 30, 1)
        products = 0.6 * statement + 0.4 * robo
        unrounded_scores.append(
            100
            * (
                0.4 * channel
                + 0.3 * products
                + 0.2 * (0.5 * min(webinars / 4, 1))
                + 0.1 * service
            )
        )
    assert sum(value % 1 == 0.5 for value in unrounded_scores) > 100
    assert compute_scores(spark, *rows) == [round(value) for value in unrounded_scores]


def test_missing_or_invalid_features_count_as_zero_and_overflow_yields_null(spark):
    invalid_features = {
        "pct_trades_digital_90d": math.nan,
        "robo_advice_flag": math.inf,
        "app_logins_30d": -5,
    }
    assert compute_scores(spark, {}, invalid_features, {"robo_advice_flag": 1e12}) == [
        0,
        0,
        None,
    ]


def test_alerts_flag_is_scored_when_only_some_files_have_the_column(spark, store):
    partition_path = store.features.folder(march(1))
    make_features_df(spark, [{"customer_id": "without"}]).drop("dt").write.parquet(
        partition_path
    )
    flagged_df = make_features_df(spark, [{"customer_id": "with"}]).withColumn(
        "alerts_enabled_flag", lit(1.0)
    )
    flagged_df.drop("dt").write.parquet(f"{partition_path}/other/producer")
    create_files(spark, [f"{partition_path}/_SUCCESS"])
    stages.score(store, DayRange.of(march(1)))
    assert collect_sorted_rows(store.scores.read().select("customer_id", "score")) == [
        ("with", 10),
        ("without", 0),
    ]


def test_scoring_raises_on_missing_or_empty_features(spark, store):
    day = DayRange.of(march(1))
    with pytest.raises(MissingInputError, match="no finished day 2024-03-01"):
        stages.score(store, day)
    store.features.write(make_features_df(spark, []), day)
    with pytest.raises(MissingInputError, match="no features"):
        stages.score(store, day)


def test_score_breakdown_breaks_headroom_ties_by_pillar_order(spark):
    row = {"customer_id": "a", "app_logins_30d": 15}
    assert collect_sorted_rows(
        compute_score_breakdown(make_features_df(spark, [row]))
    ) == [("a", 10, 10.0, 0.0, 0.0, 0.0, "channel")]
