"""Queries for segment assignment and customer segment history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adoptgauge.days import Day, DayRange
from adoptgauge.frames import run_in_parallel
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.labelling import daily_labels
from adoptgauge.model.segment_model import load_latest_model
from adoptgauge.operators import hysteresis, registers, segments
from adoptgauge.operators.hysteresis import DEFAULT_DELTA
from adoptgauge.operators.periods import get_latest_day, filter_latest_day
from adoptgauge.plans import stages, upkeep
from adoptgauge.plans.importing import import_prior_state
from adoptgauge.queries.common import resolve_start_day, scratch_store
from adoptgauge.queries.scores import publish_scores
from adoptgauge.sources.dataset import open_dataset


def assign_segments(
    spark: SparkSession,
    folder: str,
    as_of: Day | None = None,
    delta: float = DEFAULT_DELTA,
) -> DataFrame:
    """Publish a day's segments using the latest model, keeping the previous day's segment for small score changes."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    day_range = DayRange.of(resolve_start_day(dataset, as_of))
    tasks = [
        lambda: import_prior_state(dataset, store, day_range.first),
        lambda: publish_scores(dataset, store, day_range),
    ]
    model_as_of, _ = run_in_parallel(spark, tasks)
    stages.assign(store, day_range, delta, model_as_of)
    return store.assignments.read()


def hysteresis_replay(
    spark: SparkSession, folder: str, delta: float = DEFAULT_DELTA
) -> DataFrame:
    """Reassign segments over the full feature history using the latest model, applying hysteresis day by day."""
    dataset = open_dataset(spark, folder)
    assignments_df = hysteresis.apply_hysteresis(
        daily_labels(dataset.features(), load_latest_model(dataset.models())), delta
    )
    return assignments_df.selectExpr(
        "customer_id",
        "dt",
        "score",
        "new_label",
        "segment",
        "segment != new_label AS held",
    )


def hysteresis_delta_sweep(
    spark: SparkSession, folder: str, deltas: Sequence[int] = (0, 2, 5, 10, 15, 20)
) -> DataFrame:
    """Measure the trade-off between segment churn and stale assignments for each hysteresis threshold."""
    dataset = open_dataset(spark, folder)
    return hysteresis.sweep_deltas(
        daily_labels(dataset.features(), load_latest_model(dataset.models())), deltas
    )


def current_segments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-segments lookup table from earlier days, then upsert the latest day into it."""
    segments_df = open_dataset(spark, folder).segments()
    store = scratch_store(spark)
    latest_day = get_latest_day(segments_df)
    is_before_latest = col("dt") < (latest_day or date.max)
    for day_filter in (is_before_latest, ~is_before_latest):
        upkeep.merge_segments(store, segments_df.filter(day_filter))
    return registers.current_segments(upkeep.segment_register(store).read(), latest_day)


def export_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Export a daily change feed of inserts, updates and deletes, so downstream systems can load incrementally."""
    store = scratch_store(spark)
    store.segment_changes.write(
        segments.compute_daily_changes(open_dataset(spark, folder).segments())
    )
    return store.segment_changes.read()


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily customer transitions between segments."""
    return segments.count_transitions(open_dataset(spark, folder).segments())


def segment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse each customer's consecutive days in a segment into spells, and flag one-day flip-flops."""
    return segments.compute_spells(open_dataset(spark, folder).segments())


def segment_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each segment's retention curve, which indicates how long an assignment remains actionable."""
    return segments.estimate_retention(open_dataset(spark, folder).segments())


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each published segment's daily feature means with those of all customers."""
    dataset = open_dataset(spark, folder)
    return segments.build_segment_profiles(dataset.segments(), dataset.features())


def sample_segments_for_review(
    spark: SparkSession, folder: str, size: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible stratified sample from the latest day, with the same sample size per segment."""
    return segments.draw_stratified_sample(
        filter_latest_day(open_dataset(spark, folder).segments()), size, seed
    )
