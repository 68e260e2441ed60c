"""Tests that sketches and samples stay within their documented bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from adoptgauge.operators.segments import draw_stratified_sample
from adoptgauge.operators.sketches import estimate_active_customers
from adoptgauge.queries import behaviour, features, segments
from adoptgauge.queries.behaviour_sql import EXACT_ACTIVE_CUSTOMERS
from adoptgauge.queries.common_sql import DAILY_SEGMENTS
from adoptgauge.schemas import MODEL_FEATURES
from tests import brute_force as brute
from tests.compare import connect, collect_sorted_rows
from tests.rows import march, make_segments_df


def test_active_customer_estimates_are_close_to_exact_counts(spark, dataset):
    with connect(dataset) as conn:
        exact = sorted(conn.execute(EXACT_ACTIVE_CUSTOMERS).fetchall())
    result = sorted(
        collect_sorted_rows(behaviour.approx_active_customers(spark, dataset))
    )
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(result, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_active_customer_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    events_df = spark.range(400_000).selectExpr(
        "concat('K', id DIV 2) AS customer_id",
        "timestamp_seconds(id DIV 200000 * 86400) AS ts",
        "'login' AS event",
    )
    estimates = collect_sorted_rows(
        estimate_active_customers(events_df).select("day", "active_1d", "active_7d")
    )
    assert np.allclose(
        [row[1:] for row in estimates],
        [(100_000, 100_000), (100_000, 200_000)],
        rtol=0.03,
    )


def test_daily_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    features_by_day = {
        day: brute.to_feature_matrix(rows)
        for day, rows in brute.table(dataset, "feature_history").groupby("dt")
    }
    result = features.approx_feature_quantiles(spark, dataset).collect()
    assert len(result) == len(features_by_day) * len(MODEL_FEATURES) * 6
    for row in result:
        values = features_by_day[row.dt][:, MODEL_FEATURES.index(row.feature)]
        rank = row.percent / 100 * row.n_rows
        tolerance = 0.002 * row.n_rows + 1
        assert row.n_rows == len(values) and row.value in values
        assert (values < row.value).sum() <= rank + tolerance and (
            values <= row.value
        ).sum() >= rank - tolerance


def test_stratified_sample_uses_equal_allocation_per_segment(spark, dataset):
    latest_segments_sql = f"""SELECT customer_id, segment, score FROM {DAILY_SEGMENTS}
                 WHERE dt = (SELECT max(dt) FROM segment_history)"""
    with connect(dataset) as conn:
        customers = conn.execute(latest_segments_sql).fetchall()
    sizes = Counter(segment for _, segment, _ in customers)
    sample = segments.sample_segments_for_review(spark, dataset).collect()
    assert len({row[:3] for row in sample} & set(customers)) == len(sample)
    assert Counter(row.segment for row in sample) == {
        segment: min(size, 50) for segment, size in sizes.items()
    }
    assert all(
        row[3:]
        == (sizes[row.segment], sizes[row.segment] / min(sizes[row.segment], 50))
        for row in sample
    )


def test_stratified_sample_depends_on_seed_not_id_or_row_order(spark):
    segments_df = make_segments_df(
        spark, [(f"K{i:04d}", i, 0, march(1)) for i in range(2_000)]
    )
    sample = collect_sorted_rows(draw_stratified_sample(segments_df, 200, seed=42))
    assert sample == collect_sorted_rows(
        draw_stratified_sample(
            segments_df.orderBy(desc("score")).repartition(4), 200, seed=42
        )
    )
    assert sample != collect_sorted_rows(
        draw_stratified_sample(segments_df, 200, seed=43)
    )
    assert np.mean([row[2] for row in sample]) == pytest.approx(1_000, abs=120)
