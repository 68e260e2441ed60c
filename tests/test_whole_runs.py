"""End-to-end tests for runs that fit their own model, checking invariants that hold for any good fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from adoptgauge.queries import common_sql, runs
from adoptgauge.queries.runs_sql import BACKFILLED_ASSIGNMENTS
from tests import brute_force as brute
from tests.compare import connect


def test_daily_run_assigns_labels_with_model_fitted_through_run_date(spark, dataset):
    with connect(dataset) as conn:
        today_pdf = conn.execute(
            f"""SELECT f.*, coalesce({common_sql.SCORE}, 0) AS expected_score, y.score AS old_score, y.segment AS kept
                FROM {common_sql.FIRST_DAY_FEATURES} f
                LEFT JOIN {common_sql.DAILY_SEGMENTS} y ON y.customer_id = f.customer_id AND y.dt = f.dt - 1"""
        ).df()
    history_pdf = brute.table(dataset, "feature_history")
    training_pdf = pd.concat(
        [
            history_pdf[history_pdf.dt.isin(sorted(set(history_pdf.dt))[-89:])],
            today_pdf.astype({"dt": object}),
        ]
    )
    points = brute.project_onto_principal_axes(training_pdf)[-len(today_pdf) :]

    result = runs.run_daily_pipeline(spark, dataset).toPandas()
    assert len(result) == len(today_pdf)
    result = result.set_index("customer_id").loc[today_pdf.customer_id].reset_index()
    centroids = np.stack(result.groupby("new_label").centroid.first())
    assigned_sq_distances = ((points - np.stack(result.centroid)) ** 2).sum(axis=1)
    assert np.allclose(
        assigned_sq_distances, brute.sq_distances(points, centroids).min(axis=1)
    )
    assert result.score.tolist() == today_pdf.expected_score.tolist()
    keeps_previous_segment = (
        today_pdf.expected_score - today_pdf.old_score.astype(float)
    ).abs() < 10
    assert (
        result.segment.tolist()
        == np.where(
            keeps_previous_segment, today_pdf.kept.astype(float), result.new_label
        ).tolist()
    )


def test_backfill_with_refit_reports_every_day(spark, sample):
    with connect(sample) as conn:
        daily_summary_sql = f"SELECT dt, count(*), avg(score) FROM ({BACKFILLED_ASSIGNMENTS}) GROUP BY dt ORDER BY dt LIMIT 3"
        expected = conn.execute(daily_summary_sql).fetchall()
    overview = (
        runs.backfill_with_refit(spark, sample, last_day="2024-03-03")
        .orderBy("dt")
        .collect()
    )
    assert [
        (row.dt, row.customers, pytest.approx(row.mean_score)) for row in overview
    ] == expected
    assert all(
        0 < row.silhouette < 1 and row.training_rows > row.customers for row in overview
    )
    # Cluster labels are stable across refits, so segment churn stays low after the first day.
    assert all(row.churn < 0.05 and row.alarms == "" for row in overview[1:])


def test_backfill_with_refit_continues_after_day_without_deliveries(spark, odd):
    overview = (
        runs.backfill_with_refit(spark, odd, last_day="2024-03-05")
        .orderBy("dt")
        .collect()
    )
    assert [(row.dt.day, row.churn is not None) for row in overview] == [
        (1, True),
        (2, True),
        (3, True),
        (5, False),
    ]
