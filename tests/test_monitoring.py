"""Edge-case tests for hysteresis, drift, churn, monitoring metrics and alarms."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from adoptgauge.days import DayRange
from adoptgauge.errors import InvalidSettingError, MissingInputError
from adoptgauge.frames import create_small_df
from adoptgauge.operators import alarms, drift, metrics
from adoptgauge.operators.hysteresis import apply_hysteresis
from adoptgauge.operators.score_reports import compute_score_histogram, count_scores
from adoptgauge.operators.segments import deduplicate_customer_days
from adoptgauge.plans import stages
from adoptgauge.schemas import DATE, INT, LONG, METRIC_POINTS, TEXT, build_schema
from tests.compare import collect_sorted_rows
from tests.rows import march, make_segments_df


def compute_final_segments(
    spark, assignments_by_day: dict[int, tuple[int, int]], **options
) -> list[int]:
    segments_df = make_segments_df(
        spark,
        [
            ("a", score, label, march(day))
            for day, (score, label) in assignments_by_day.items()
        ],
    )
    final_df = apply_hysteresis(
        segments_df.withColumnRenamed("segment", "new_label"), **options
    )
    return [
        segment for _, segment in collect_sorted_rows(final_df.select("dt", "segment"))
    ]


def test_segment_changes_only_when_score_delta_reaches_threshold(spark):
    assert compute_final_segments(
        spark, {1: (50, 0), 2: (59, 1), 3: (49, 2), 4: (49, 3)}
    ) == [0, 0, 2, 2]


def test_hysteresis_ignores_gradual_drift_and_resets_after_missing_day(spark):
    assert compute_final_segments(
        spark, {1: (0, 0), 2: (9, 1), 3: (18, 2), 4: (27, 3), 6: (27, 3)}
    ) == [0, 0, 0, 0, 3]


@pytest.mark.parametrize(
    ("score", "day", "expected"), [(55, 1, 3), (None, 1, 0), (55, 0, 0)]
)
def test_segment_carries_forward_only_from_scored_row_of_previous_day(
    spark, score, day, expected
):
    previous_df = make_segments_df(
        spark, [("a", score, 3, march(1 + day)), ("gone", 50, 1, march(2))]
    )
    assert compute_final_segments(spark, {3: (50, 0)}, carried=previous_df) == [
        expected
    ]


def test_deduplication_keeps_highest_score_then_lowest_segment(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    pairs_by_customer = {
        "a": [(5, 2), (5, 1), (4, 0), (None, 0)],
        "b": [(None, 3), (None, 2)],
    }
    pairs_by_customer["c"] = [(int_min, int_max), (None, int_min)]
    segments_df = make_segments_df(
        spark,
        [
            (customer_id, *pair, march(1))
            for customer_id, pairs in pairs_by_customer.items()
            for pair in pairs
        ],
    )
    assert collect_sorted_rows(deduplicate_customer_days(segments_df).drop("dt")) == [
        ("a", 5, 1),
        ("b", None, 2),
        ("c", int_min, int_max),
    ]


def histogram_psi(baseline: list[int], scores: list[int]) -> float:
    baseline_counts, edges = np.histogram(baseline, 10)
    current_counts = np.histogram(scores, edges)[0]
    proportions = zip(
        current_counts / max(current_counts.sum(), 1),
        baseline_counts / baseline_counts.sum(),
    )
    return sum((a - e) * math.log((a + 1e-6) / (e + 1e-6)) for a, e in proportions)


def test_psi_and_bins_match_numpy_histograms(spark):
    rng = np.random.default_rng(3)
    daily_scores = [
        rng.integers(low, low + width, 200).tolist()
        for low, width in [(0, 91), (3, 8), (0, 34), (80, 4)]
    ]
    daily_scores += [[5, 5], [5, 7], [5, 7], [0, 3], [0, 1, 2, 3, 4]]
    counts_df = count_scores(
        make_segments_df(
            spark,
            [
                (None, s, 0, march(i))
                for i, scores in enumerate(daily_scores, 1)
                for s in scores
            ],
        )
    )
    psi = dict(
        collect_sorted_rows(drift.compute_score_psi(counts_df).select("dt", "psi"))
    )
    assert psi == pytest.approx(
        {
            march(i + 2): histogram_psi(*daily_scores[i : i + 2])
            for i in range(len(daily_scores) - 1)
        }
    )
    bins = {
        (dt, bin_index): n
        for dt, bin_index, n in compute_score_histogram(counts_df)
        .select("dt", "bin", "n_rows")
        .collect()
    }
    assert bins == {
        (march(i), b): n
        for i, scores in enumerate(daily_scores, 1)
        for b, n in enumerate(np.histogram(scores, 10)[0])
    }


def test_churn_handles_hot_key_without_materialising_pairs(spark):
    rows = [
        ("a", march(1), 0, 3 * 10**12),
        ("a", march(2), 0, 10**12),
        ("a", march(2), 1, 3 * 10**12),
    ]
    counts_df = create_small_df(
        spark, rows, build_schema(customer_id=TEXT, dt=DATE, segment=INT, n=LONG)
    )
    assert drift.compute_segment_churn(counts_df).first().churn == 0.75


def collect_monitoring_metrics(spark, store, rows) -> dict[str, float]:
    store.segments.write(make_segments_df(spark, rows))
    stages.monitor(store, DayRange.of(march(3)))
    return {
        f"{p.name} {p.dimension}".strip(): p.value
        for p in metrics.flatten_points(store.metrics.read()).collect()
    }


def test_monitoring_completes_without_drift_and_churn_when_previous_day_is_missing(
    spark, store
):
    rows = [("a", 10, 0, march(1)), ("a", 10, 0, march(3)), ("b", 30, 2, march(3))]
    sizes = {"Segment_Size segment=0": 1, "Segment_Size segment=2": 1}
    assert collect_monitoring_metrics(spark, store, rows) == {
        "Score_Mean": 20,
        "Score_StdDev": 10,
        **sizes,
        "RunCompleted": 1,
    }


def test_churn_is_reported_for_day_without_scores(spark, store):
    metric_values = collect_monitoring_metrics(
        spark, store, [("a", 10, 0, march(2)), ("a", None, 1, march(3))]
    )
    assert metric_values == {
        "Segment_Size segment=1": 1,
        "Segment_Churn": 1,
        "RunCompleted": 1,
    }


def test_monitoring_empty_day_raises_and_writes_no_metrics(spark, store):
    with pytest.raises(MissingInputError, match="2024-03-03"):
        collect_monitoring_metrics(spark, store, [("a", 10, 0, march(2))])
    assert store.metrics.read().isEmpty()


def make_metric_points(spark, metric_name: str, values_by_day: dict[int, list[float]]):
    emitted_at = datetime(2024, 4, 1, tzinfo=UTC)
    rows = [
        (march(day), emitted_at, metric_name, value, "None", [])
        for day, values in values_by_day.items()
        for value in values
    ]
    return create_small_df(spark, rows, METRIC_POINTS)


def get_firing_days(states_df) -> list[int]:
    return [
        day.day
        for (day,) in collect_sorted_rows(
            states_df.filter("state = 'ALARM'").select("day")
        )
    ]


def test_alarm_does_not_fire_when_mean_equals_threshold(spark):
    points_df = make_metric_points(
        spark, "PSI_Score", {1: [0.2, 0.2, 0.2], 2: [0.1, 0.31], 4: [0.2000001]}
    )
    assert get_firing_days(alarms.alarm_states(points_df, [alarms.PSI_HIGH])) == [2, 4]


def test_missing_run_alarm_fires_through_end_date_after_runs_stop(spark):
    states_df = alarms.alarm_states(
        make_metric_points(spark, "RunCompleted", {1: [1.0], 3: [1.0]}),
        [alarms.RUN_MISSING],
        march(5),
    )
    assert get_firing_days(states_df) == [2, 4, 5]
    episodes_df = alarms.find_alarm_episodes(states_df).select(
        "first_day", "days", "ongoing"
    )
    assert collect_sorted_rows(episodes_df) == [
        (march(2), 1, False),
        (march(4), 2, True),
    ]


def test_custom_alarm_rule_applies_and_validates_settings(spark):
    rule = alarms.AlarmRule("mean_low", "Score_Mean", "min", 30, fires_below=True)
    points_df = make_metric_points(spark, "Score_Mean", {1: [29.0, 50.0], 3: [30.0]})
    assert get_firing_days(alarms.alarm_states(points_df, [rule])) == [1]
    with pytest.raises(InvalidSettingError):
        alarms.AlarmRule("mean_low", "Score_Mean", "mode", 30)
