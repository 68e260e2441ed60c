"""End-to-end pipeline runs against a store seeded with the dataset's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import Day, DayRange, find_contiguous_ranges
from adoptgauge.frames import run_in_parallel
from adoptgauge.model.segment_model import load_latest_model
from adoptgauge.operators.features import Scope
from adoptgauge.operators.periods import collect_distinct_days
from adoptgauge.operators.run_reports import build_run_overview, with_centroid
from adoptgauge.plans import stages, upkeep
from adoptgauge.plans.daily import RunSettings, backfill, run_daily
from adoptgauge.plans.importing import (
    get_cumulative_delivery_range,
    import_prior_state,
    land_deliveries,
)
from adoptgauge.queries.common import (
    resolve_end_day,
    resolve_first_delivery_day,
    resolve_start_day,
    make_scratch_database_name,
    scratch_store,
)
from adoptgauge.sources.dataset import Dataset, open_dataset
from adoptgauge.sources.store import Store


def run_daily_pipeline(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Run one day's pipeline from CSV files to served segments and metrics; return each customer's assignment."""
    dataset = open_dataset(spark, folder)
    day = DayRange.of(resolve_start_day(dataset, as_of))
    store = _create_store_with_history(dataset, day)
    run_daily(
        store,
        store.landing,
        day.first,
        RunSettings(database=make_scratch_database_name(store)),
    )
    return with_centroid(
        store.assignments.require(day),
        load_latest_model(store.models.require(day)).centroids,
    )


def backfill_days(
    spark: SparkSession,
    folder: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Backfill a date range with the latest model, computing each day from all rows delivered as of that day."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    first_day = resolve_first_delivery_day(dataset, first_day)
    last_day = resolve_end_day(dataset, last_day)
    model_as_of = import_prior_state(dataset, store, first_day)
    backfill(
        store,
        dataset,
        first_day,
        last_day,
        RunSettings(Scope.CUMULATIVE, model_as_of, database=None, monitor=False),
    )
    return store.assignments.read().select(
        "customer_id", "dt", "score", "new_label", "segment"
    )


def backfill_with_refit(
    spark: SparkSession, folder: str, last_day: Day | None = None
) -> DataFrame:
    """Run the full pipeline for every delivery day, refitting the model daily; return daily metrics and alarms.

    Days without a customer snapshot are skipped, but their events are included in subsequent runs.
    """
    dataset = open_dataset(spark, folder)
    days = get_cumulative_delivery_range(
        dataset, DayRange.of(resolve_end_day(dataset, last_day))
    )
    store = _create_store_with_history(dataset, days)
    stages.curate(store, store.landing, days)
    settings = RunSettings(Scope.CUMULATIVE, database=make_scratch_database_name(store))
    for day_range in find_contiguous_ranges(
        collect_distinct_days(store.curated("customers").read())
    ):
        backfill(store, None, day_range.first, day_range.last, settings)
    metrics_df = store.metrics.read()
    alarm_states_df = upkeep.evaluate_and_store_alarms(
        store, dataset.metric_points().unionByName(metrics_df)
    )
    return build_run_overview(
        store.assignments.read(),
        store.training_records.read(),
        metrics_df,
        alarm_states_df,
    )


def _create_store_with_history(data: Dataset, days: DayRange) -> Store:
    """Create a store with the dataset's features and segments, and the CSV files for `days` in its landing folder."""
    store = scratch_store(data.spark)
    import_tasks = [
        lambda: store.features.write(data.features()),
        lambda: store.segments.write(data.segments()),
        lambda: land_deliveries(data, store.landing, days),
    ]
    run_in_parallel(data.spark, import_tasks)
    return store
