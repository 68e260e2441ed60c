"""Queries for monitoring metrics, drift, alarms and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adoptgauge.days import Day, DayRange
from adoptgauge.errors import MissingInputError
from adoptgauge.model.comparison import aligned_churn
from adoptgauge.operators import alarms, branches, drift, metrics, segments
from adoptgauge.operators.periods import get_latest_day
from adoptgauge.operators.score_reports import count_scores
from adoptgauge.plans import stages, upkeep
from adoptgauge.queries.common import curated, resolve_start_day, scratch_store
from adoptgauge.sources.dataset import open_dataset


def monitor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the latest published day's metrics: score mean and stddev, segment sizes, drift, churn and completion."""
    segments_df = open_dataset(spark, folder).segments()
    store = scratch_store(spark)
    latest_day = get_latest_day(segments_df)
    if latest_day is None:
        raise MissingInputError(f"{folder} holds no published segments")
    day = DayRange.of(latest_day)
    store.segments.write(segments_df, day.with_day_before())
    stages.monitor(store, day)
    return metrics.flatten_points(store.metrics.read())


def metrics_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the metrics for every published day and upsert them into the emitted points, one value per key."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    upkeep.merge_emitted_points(store, dataset.metric_points())
    upkeep.recompute_points(store, dataset.segments())
    return metrics.with_recompute_status(upkeep.point_register(store).read())


def dashboard_series(spark: SparkSession, folder: str, n_days: int = 7) -> DataFrame:
    """Return the dashboard series: the daily score mean and standard deviation over the last `n_days` days."""
    return metrics.build_dashboard_series(
        open_dataset(spark, folder).metric_points(), n_days
    )


def evaluate_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate and save the daily state of the completion, drift and churn alarms."""
    return upkeep.evaluate_and_store_alarms(
        scratch_store(spark), open_dataset(spark, folder).metric_points()
    )


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive days in alarm into episodes, one per notification."""
    return alarms.find_alarm_episodes(
        alarms.alarm_states(open_dataset(spark, folder).metric_points())
    )


def psi_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-over-day score drift as the population stability index (PSI)."""
    return drift.compute_score_psi(count_scores(open_dataset(spark, folder).segments()))


def churn_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-over-day segment churn and count customer arrivals and departures."""
    return drift.compute_segment_churn(
        drift.count_memberships(open_dataset(spark, folder).segments())
    ).drop("n_rows")


def aligned_churn_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute churn with aligned segment IDs to identify false alarms from refits that only renumber segments."""
    return aligned_churn(open_dataset(spark, folder).segments())


def feature_drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-over-day PSI for each model feature and flag those that drifted."""
    is_drifted = alarms.PSI_HIGH.is_breached(col("psi")).alias("drifted")
    psi_df = drift.compute_feature_psi(open_dataset(spark, folder).features())
    return psi_df.select("dt", "feature", "n_outside", "psi", is_drifted)


def branch_drift_alarms(
    spark: SparkSession, folder: str, snapshot_day: Day | None = None
) -> DataFrame:
    """Evaluate the drift and churn alarms per branch to detect issues masked by the overall metrics."""
    dataset = open_dataset(spark, folder)
    snapshot_df = curated(dataset, "customers").filter(
        DayRange.of(resolve_start_day(dataset, snapshot_day)).covers()
    )
    counts_df = scratch_store(spark).save_report(
        "branch_tally",
        branches.count_branch_memberships(dataset.segments(), snapshot_df),
    )
    return branches.compute_branch_drift(counts_df)


def history_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored history for missing runs, customers dropped between stages, and duplicate rows."""
    dataset = open_dataset(spark, folder)
    return segments.check_completeness(dataset.features(), dataset.segments())
