"""Queries that build customer features and profile their distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import Day, DayRange
from adoptgauge.operators import behaviour, sketches
from adoptgauge.operators.feature_audit import audit_features
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.operators.periods import get_day_range
from adoptgauge.plans import stages
from adoptgauge.plans.importing import import_curated
from adoptgauge.queries.common import (
    resolve_end_day,
    curated,
    resolve_start_day,
    scratch_store,
)
from adoptgauge.sources.dataset import open_dataset


def build_features(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Curate one day's delivery and write the features built from it, regardless of event time."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    days = DayRange.of(resolve_start_day(dataset, as_of))
    import_curated(dataset, store, FEATURE_TABLES, days)
    stages.build_features(store, days)
    return store.features.read().drop("dt")


def rolling_features(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Write one day's features over trailing 90-day and 30-day event-time windows."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    days = DayRange.of(resolve_end_day(dataset, as_of))
    store.features.write(
        build_features_from_raw(
            dataset.raw_tables(FEATURE_TABLES), days, Scope.TRAILING
        ),
        days,
    )
    return store.features.read().drop("dt")


def rolling_features_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill point-in-time correct trailing-window features for every snapshot day."""
    raw_tables = open_dataset(spark, folder).raw_tables(FEATURE_TABLES)
    store = scratch_store(spark)
    if days := get_day_range(raw_tables["customers"], "ingest_date"):
        store.features.write(
            build_features_from_raw(raw_tables, days, Scope.TRAILING), days
        )
    return store.features.read().drop("dt")


def auth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's authentication methods and success rate."""
    return behaviour.build_auth_features(
        curated(open_dataset(spark, folder), "auth_events")
    )


def feature_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's stored feature rows that fail consistency checks, ahead of scoring or training."""
    return audit_features(open_dataset(spark, folder).features())


def approx_feature_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate daily quantiles of the model features, to check the score's caps against observed values."""
    return sketches.estimate_feature_quantiles(
        open_dataset(spark, folder).features(), percents
    )
