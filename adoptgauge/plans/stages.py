"""Stages of the daily pipeline.

Each stage reads and writes stored tables for a date range. The daily run passes a single day, while a
backfill processes many days in the same few Spark jobs. Rerunning a stage overwrites only the
partitions in its range.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when
from pyspark.sql.types import StructField, StructType

from adoptgauge.days import ONE_DAY, DayRange, build_days_filter
from adoptgauge.errors import MissingInputError
from adoptgauge.frames import cached, run_in_parallel, create_small_df, union_by_name
from adoptgauge.functions.text import is_present
from adoptgauge.model.geometry import (
    assign_clusters,
    assign_clusters_by_day,
    select_model_inputs,
)
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.segment_model import (
    SegmentModel,
    load_models,
    models_to_dataframe,
    get_effective_models,
    load_latest_model,
)
from adoptgauge.model.training import DEFAULT_TRAINING_DAYS, fit_models
from adoptgauge.operators import curation
from adoptgauge.operators.features import (
    SNAPSHOT_TABLES,
    WINDOW_DAYS,
    Scope,
    build_features_from_counts,
    build_customer_features,
    event_counts,
)
from adoptgauge.operators.hysteresis import DEFAULT_DELTA, apply_hysteresis
from adoptgauge.operators.metrics import completion_points, compute_monitoring_points
from adoptgauge.operators.periods import collect_distinct_days, get_trailing_day_range
from adoptgauge.operators.score_reports import count_scores
from adoptgauge.operators.scoring import with_score
from adoptgauge.operators.segments import deduplicate_customer_days
from adoptgauge.plans.numbering import align_segment_labels
from adoptgauge.schemas import (
    DATE,
    DOUBLE,
    FEATURES,
    RAW_TABLES,
    TRAINING_RECORDS,
    RawTable,
    build_schema,
)
from adoptgauge.sources.deliveries import Deliveries, format_errors
from adoptgauge.sources.files import overwrite_partitions
from adoptgauge.sources.store import ACCEPTED, QUARANTINED, Store

# Scoring also uses an optional flag that other feature producers may add. It is null for files without the column.
SCORED_FEATURES_SCHEMA = StructType(
    [*FEATURES, StructField("alerts_enabled_flag", DOUBLE)]
)


def curate(store: Store, deliveries: Deliveries, days: DayRange) -> None:
    """Curate the seven CSV deliveries of each day. Nothing is written if any delivery is missing."""
    tables = list(RAW_TABLES.values())
    raw_dfs = run_in_parallel(
        store.spark,
        [partial(deliveries.read, table, days, malformed=True) for table in tables],
    )
    run_in_parallel(
        store.spark,
        [partial(curate_table, store, *pair, days) for pair in zip(tables, raw_dfs)],
    )


def curate_table(
    store: Store, table: RawTable, delivered: DataFrame, days: DayRange
) -> None:
    """Curate one table's delivered rows and write them to the store."""
    with format_errors(table.name, table.columns):
        store_curated(store, table, curation.curate(delivered, table), days)


def store_curated(
    store: Store, table: RawTable, curated: DataFrame, days: Collection[date]
) -> None:
    """Write typed rows as accepted, or as quarantined if they are malformed or have no customer ID.

    Both outcomes share a single write with no shuffle, so each delivery is read and parsed once.
    """
    outcome = when(isnull("reason"), ACCEPTED).otherwise(QUARANTINED)
    classified_df = curation.with_rejection_reason(
        curated.filter(build_days_filter(days))
    ).withColumn("outcome", outcome)
    with store.curated(table.name).replacing(days), store.curated(
        table.name, QUARANTINED
    ).replacing(days):
        overwrite_partitions(
            classified_df, store.curated_root(table.name), ["outcome", "dt"]
        )


def build_features(store: Store, days: DayRange, scope: Scope = Scope.DELIVERY) -> None:
    """Write each day's features. Scopes with a lookback sum stored counts instead of rescanning old event files."""
    snapshot_dfs = _read_curated(store, SNAPSHOT_TABLES, days)
    late_counts_df = late_counts(store, days)
    if scope == Scope.DELIVERY:
        features_df = build_customer_features(
            snapshot_dfs | _read_curated(store, WINDOW_DAYS, days),
            days,
            scope,
            late_counts_df,
        )
    else:
        features_df = build_features_from_counts(
            snapshot_dfs, _ensure_event_counts(store, days), days, scope, late_counts_df
        )
    store.features.write(features_df, days)


def late_counts(store: Store, days: DayRange) -> DataFrame | None:
    """Return the late-arriving event counts that restatements added to these days, or None if none were restated."""
    restated_days = store.late_counts.finished(days)
    return store.late_counts.require(restated_days) if restated_days else None


def score(store: Store, days: DayRange) -> None:
    """Compute and publish a score for every feature row."""
    features_df = replace(store.features, schema=SCORED_FEATURES_SCHEMA).require(days)
    store.scores.write(
        with_score(_require_non_empty(features_df, "features", days)),
        days,
        regroup=False,
    )


def train(
    store: Store,
    days: DayRange,
    training_days: int = DEFAULT_TRAINING_DAYS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit and store a model for each day, using the latest `training_days` feature partitions up to that day."""
    feature_days = store.features.finished()
    windows = {
        day: get_trailing_day_range(feature_days, day, training_days) for day in days
    }
    features_df = store.features.read(DayRange(windows[days.first].first, days.last))
    fits = align_segment_labels(store, fit_models(features_df, windows, seed))
    records_df = create_small_df(
        store.spark,
        [record for fit in fits for record in fit.records()],
        TRAINING_RECORDS,
    )
    store.training_records.write(records_df, days)
    store.models.write(
        models_to_dataframe(store.spark, [fit.model for fit in fits]), days
    )


def assign(
    store: Store,
    days: DayRange,
    delta: float = DEFAULT_DELTA,
    model_as_of: date | None = None,
) -> None:
    """Assign each day's customers to clusters, apply hysteresis against the previous day, and publish the segments.

    Each day uses the latest model dated on or before it, unless `model_as_of` pins one model for all days.
    """
    features_df = _require_non_empty(store.features.require(days), "features", days)
    scores_df = _require_non_empty(store.scores.require(days), "scores", days)
    inputs_df = select_model_inputs(features_df, "customer_id", "dt")
    if model_as_of is None:
        clustered_df = assign_clusters_by_day(
            inputs_df, _load_effective_models(store, days)
        )
    else:
        clustered_df = assign_clusters(
            inputs_df, load_latest_model(store.models.require([model_as_of]))
        )
    # Union and aggregate instead of joining, so duplicate keys in either input cannot cause fan-out.
    labelled_df = (
        union_by_name(
            [
                clustered_df.select("customer_id", "dt", "label"),
                scores_df.select("customer_id", "dt", "score"),
            ]
        )
        .filter(is_present("customer_id"))
        .groupBy("customer_id", "dt")
        .agg(
            expr("coalesce(max(score), 0) AS score"), F.min("label").alias("new_label")
        )
        .dropna(subset="new_label")
    )
    previous_segments_df = deduplicate_customer_days(
        store.segments.read([days.first - ONE_DAY])
    )
    store.assignments.write(
        apply_hysteresis(labelled_df, delta, carried=previous_segments_df), days
    )
    store.segments.write(store.assignments.require(days), days, regroup=False)


def monitor(store: Store, days: DayRange) -> None:
    """Append each day's monitoring points, then append its completion point only after they are written."""
    publish_times = store.segments.finished_at(days)
    segments_df = store.segments.read(days.with_day_before())
    with cached(count_scores(segments_df, "segment")) as score_counts_df:
        if missing_days := sorted(
            set(days) - set(collect_distinct_days(score_counts_df))
        ):
            raise MissingInputError(
                f"there are no published segments for {', '.join(map(str, missing_days))}"
            )
        points_df = compute_monitoring_points(segments_df, score_counts_df).filter(
            days.covers("as_of")
        )
        store.metrics.append(
            points_df, {day: f"{publish_times[day]}-measured" for day in days}
        )
    completed_days_df = create_small_df(
        store.spark, [(day,) for day in days], build_schema(dt=DATE)
    )
    store.metrics.append(
        completion_points(completed_days_df),
        {day: _completion_id(publish_times[day]) for day in days},
    )


def get_monitoring_times(store: Store, days: DayRange) -> dict[date, int]:
    """Return the completion point's emission time for each of `days` whose currently published segments have one."""
    emission_times = store.metrics.emissions(days)
    expected_keys = {
        day: (day, _completion_id(time))
        for day, time in store.segments.finished_at(days).items()
    }
    return {
        day: emission_times[key]
        for day, key in expected_keys.items()
        if key in emission_times
    }


def get_curation_times(store: Store, days: DayRange) -> dict[date, int]:
    """Return the latest curation time for each of `days` on which all seven tables are curated."""
    table_times = [store.curated(name).finished_at(days) for name in RAW_TABLES]
    return {
        day: max(times[day] for times in table_times)
        for day in days
        if all(day in times for times in table_times)
    }


def get_event_curation_times(store: Store) -> dict[date, int]:
    """Return the latest curation time across the event tables for every day with curated events."""
    return dict(
        sorted(
            pair
            for name in WINDOW_DAYS
            for pair in store.curated(name).finished_at().items()
        )
    )


def _read_curated(
    store: Store, table_names: Iterable[str], days: Collection[date]
) -> dict[str, DataFrame]:
    return {name: store.curated(name).require(days) for name in table_names}


def _ensure_event_counts(store: Store, days: DayRange) -> DataFrame:
    """Return event counts for `days` and all earlier deliveries, computing and storing any that are missing or stale."""
    curation_times = get_event_curation_times(store)
    count_times = store.event_counts.finished_at()
    delivery_days = {*days, *(day for day in curation_times if day < days.first)}
    if stale_days := [
        day
        for day in delivery_days
        if count_times.get(day, -1) < curation_times.get(day, 0)
    ]:
        counts_df = event_counts(_read_curated(store, WINDOW_DAYS, stale_days))
        # A delivery with a backlog causes skew: repartitioning by day would leave few tasks to write it and read it back.
        store.event_counts.write(
            counts_df.repartition("customer_id") if len(stale_days) > 1 else counts_df,
            stale_days,
            regroup=False,
        )
    return store.event_counts.require(delivery_days)


def _completion_id(published_at: int) -> str:
    return f"{published_at}-completed"


def _require_non_empty(df: DataFrame, input_name: str, days: DayRange) -> DataFrame:
    if df.isEmpty():
        raise MissingInputError(f"there are no {input_name} for {days}")
    return df


def _load_effective_models(store: Store, days: DayRange) -> Mapping[date, SegmentModel]:
    model_days = [day for day in store.models.finished() if day <= days.first]
    if not model_days:
        raise MissingInputError(f"there is no segment model on or before {days.first}")
    return get_effective_models(
        load_models(store.models.read(DayRange(model_days[-1], days.last))), days
    )
