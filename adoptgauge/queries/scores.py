"""Queries that compute, explain and compare adoption scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import Day, DayRange
from adoptgauge.functions.score import PILLARS, Pillar
from adoptgauge.operators import branches, restatement, score_reports, scoring
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.operators.periods import filter_latest_day
from adoptgauge.plans import stages, upkeep
from adoptgauge.queries.common import (
    resolve_end_day,
    curated,
    resolve_start_day,
    scratch_store,
)
from adoptgauge.sources.dataset import Dataset, open_dataset
from adoptgauge.sources.store import Store


def publish_scores(data: Dataset, store: Store, day: DayRange) -> None:
    """Build and save the features for a day's delivery, then publish their scores."""
    store.features.write(
        build_features_from_raw(data.raw_tables(FEATURE_TABLES), day), day
    )
    stages.score(store, day)


def score_customers(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Publish every customer's digital adoption score for a day, and return the published rows."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    publish_scores(dataset, store, DayRange.of(resolve_start_day(dataset, as_of)))
    return store.scores.read().drop("dt")


def late_data_restatement(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Publish a day's scores, restate them with late-arriving rows, and return both versions."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    day = DayRange.of(resolve_start_day(dataset, as_of))
    publish_scores(dataset, store, day)
    upkeep.restate_day(store, dataset.raw_tables(FEATURE_TABLES), day.first)
    return store.restatements.read().drop("dt")


def scores_without_repeats(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Compare customer scores before and after deduplicating resent rows, trade corrections and ticket updates."""
    dataset = open_dataset(spark, folder)
    raw_tables = dataset.raw_tables(FEATURE_TABLES)
    day = DayRange.of(resolve_end_day(dataset, as_of))
    deduplicated_df = build_features_from_raw(
        raw_tables | restatement.deduplicate_events_as_of(raw_tables, day.last), day
    )
    return restatement.compute_score_inflation(
        build_features_from_raw(raw_tables, day, Scope.CUMULATIVE), deduplicated_df
    )


def score_formula_comparison(
    spark: SparkSession,
    folder: str,
    candidate: Sequence[Pillar] | None = None,
    band_width: int = 10,
) -> DataFrame:
    """Compare a candidate scoring formula with the current one on the latest features.

    The default candidate redistributes the weight of unavailable signals to the other signals in their pillar.
    """
    features_df = filter_latest_day(open_dataset(spark, folder).features())
    pillars = candidate or [
        pillar.limited_to(features_df.columns) for pillar in PILLARS
    ]
    return scoring.compare_formulas(features_df, pillars, band_width)


def score_window_comparison(
    spark: SparkSession, folder: str, as_of: Day | None = None, band_width: int = 10
) -> DataFrame:
    """Compare a day's scores computed from all delivered events with those computed over trailing windows."""
    dataset = open_dataset(spark, folder)
    raw_tables = dataset.raw_tables(FEATURE_TABLES)
    day = DayRange.of(resolve_end_day(dataset, as_of))
    cumulative_df, trailing_df = (
        build_features_from_raw(raw_tables, day, scope)
        for scope in (Scope.CUMULATIVE, Scope.TRAILING)
    )
    return scoring.compare_features(cumulative_df, trailing_df, band_width)


def rescore_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every feature row with the current formula and save the results separately from published scores."""
    store = scratch_store(spark)
    store.rescored.write(scoring.with_score(open_dataset(spark, folder).features()))
    return store.rescored.read()


def score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the latest scores into their four pillars and identify the pillar furthest below its maximum."""
    return scoring.compute_score_breakdown(
        filter_latest_day(open_dataset(spark, folder).features())
    )


def score_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute day-over-day changes in the mean score to the pillars."""
    return scoring.attribute_score_changes(open_dataset(spark, folder).features())


def score_stats_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily summary statistics for the published scores."""
    return score_reports.compute_score_statistics(
        score_reports.count_scores(open_dataset(spark, folder).segments())
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each day's published scores with ten equal-width bins."""
    return score_reports.compute_score_histogram(
        score_reports.count_scores(open_dataset(spark, folder).segments())
    )


def score_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each published score's percentile rank among all customers on the same day."""
    return score_reports.compute_percentile_ranks(
        open_dataset(spark, folder).segments()
    )


def top_score_movers(spark: SparkSession, folder: str, places: int = 20) -> DataFrame:
    """List each day's largest score gains and losses."""
    return score_reports.find_top_movers(open_dataset(spark, folder).segments(), places)


def score_by_branch_cohort(
    spark: SparkSession, folder: str, snapshot_day: Day | None = None
) -> DataFrame:
    """Compare the latest published scores across branches and onboarding years, with subtotals."""
    dataset = open_dataset(spark, folder)
    snapshot_df = curated(dataset, "customers").filter(
        DayRange.of(resolve_start_day(dataset, snapshot_day)).covers()
    )
    return branches.score_by_branch_cohort(
        filter_latest_day(dataset.segments()), snapshot_df
    )
