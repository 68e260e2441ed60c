"""Shared defaults and input helpers for the predefined queries."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import Day, DayRange, parse_day
from adoptgauge.errors import MissingInputError
from adoptgauge.model.training import DEFAULT_TRAINING_DAYS
from adoptgauge.operators.curation import curate, curate_timed
from adoptgauge.operators.periods import (
    get_day_range,
    collect_distinct_days,
    get_trailing_day_range,
)
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources.dataset import Dataset
from adoptgauge.sources.scratch import make_scratch_path
from adoptgauge.sources.store import Store

# Lets a scheduler set the default query period, as 'YYYY-MM-DD' or 'YYYY-MM-DD/YYYY-MM-DD'.
PERIOD_VARIABLE = "ADOPTGAUGE_PERIOD"


def resolve_start_day(dataset: Dataset, day: Day | None) -> date:
    """Return `day`, falling back to the configured period's start, then the latest customer snapshot date."""
    return parse_day(
        day or _get_configured_period()[0] or _get_snapshot_range(dataset).last
    )


def resolve_end_day(dataset: Dataset, day: Day | None) -> date:
    """Return `day`, falling back to the configured period's end, then the latest customer snapshot date."""
    return parse_day(
        day or _get_configured_period()[-1] or _get_snapshot_range(dataset).last
    )


def resolve_first_delivery_day(dataset: Dataset, day: Day | None) -> date:
    """Return `day`, falling back to the configured period's start, then the first snapshot date (the backlog load)."""
    return parse_day(
        day or _get_configured_period()[0] or _get_snapshot_range(dataset).first
    )


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty scratch store."""
    return Store(spark, make_scratch_path(spark, "store"))


def make_scratch_database_name(store: Store) -> str:
    """Return a database name for a scratch store, unique to this run."""
    return "adoptgauge_" + store.root.rsplit("/", 1)[-1]


def curated(dataset: Dataset, name: str) -> DataFrame:
    """Read and curate a raw table."""
    return curate(dataset.raw(name), RAW_TABLES[name])


def read_curated_events(dataset: Dataset, name: str) -> DataFrame:
    """Read and curate an event table for queries that filter on event time."""
    return curate_timed(dataset.raw(name), RAW_TABLES[name])


def load_training_window(
    dataset: Dataset, as_of: Day | None
) -> tuple[DataFrame, DayRange]:
    """Return the stored features and date range of the training window up to `resolve_start_day`."""
    training_days = get_trailing_day_range(
        collect_distinct_days(dataset.features()),
        resolve_start_day(dataset, as_of),
        DEFAULT_TRAINING_DAYS,
    )
    return dataset.features().filter(training_days.covers()), training_days


def _get_configured_period() -> list[str]:
    return os.environ.get(PERIOD_VARIABLE, "").split("/")


def _get_snapshot_range(dataset: Dataset) -> DayRange:
    if (days := get_day_range(dataset.raw("customers"), "ingest_date")) is None:
        raise MissingInputError(
            "there is no customer snapshot to take the day from; name the day"
        )
    return days
