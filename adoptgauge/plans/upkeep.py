"""Maintenance jobs outside the daily run: upserts, restatements, metric recomputation and alarm evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from adoptgauge.days import DayRange
from adoptgauge.frames import cached, run_in_parallel
from adoptgauge.functions.text import is_present
from adoptgauge.operators import metrics, registers
from adoptgauge.operators.alarms import DEFAULT_RULES, AlarmRule, alarm_states
from adoptgauge.operators.curation import curate
from adoptgauge.operators.features import (
    FEATURE_TABLES,
    WINDOW_DAYS,
    Scope,
    build_features_from_raw,
    event_counts,
)
from adoptgauge.operators.restatement import late_records, build_restatement_report
from adoptgauge.operators.score_reports import count_scores
from adoptgauge.operators.scoring import with_score
from adoptgauge.operators.segments import compute_daily_changes
from adoptgauge.plans import stages
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.merge_table import MergeTable
from adoptgauge.sources.store import Store


def segment_register(store: Store) -> MergeTable:
    """Return the table of each customer's latest score and segment. Most rows change daily, so merges rewrite it."""
    root = store.path("current_segments")
    return MergeTable(
        store.spark,
        root,
        registers.CURRENT_SEGMENTS_SCHEMA,
        registers.combine_segments,
        max_changes=0,
    )


def customer_register(store: Store) -> MergeTable:
    """Return the table of each customer's latest attributes. Snapshots update most rows, so merges rewrite it."""
    root = store.path("customer_master")
    return MergeTable(
        store.spark,
        root,
        registers.CUSTOMER_MASTER_SCHEMA,
        registers.combine_customers,
        max_changes=0,
    )


def order_register(store: Store) -> MergeTable:
    """Return the table of each order's latest version. Deliveries update few rows, so merges write only changes."""
    return MergeTable(
        store.spark,
        store.path("orders"),
        registers.ORDERS_SCHEMA,
        registers.combine_orders,
    )


def point_register(store: Store) -> MergeTable:
    """Return the table holding one value per metric data point."""
    return MergeTable(
        store.spark,
        store.path("latest_points"),
        metrics.LATEST_POINTS_SCHEMA,
        metrics.combine_points,
    )


def trades_without_order(store: Store) -> DayPartitionedTable:
    """Return the table of raw trades that could not be merged because they have no order id."""
    return DayPartitionedTable(
        store.spark,
        store.path("trades_without_order"),
        RAW_TABLES["trades"].delivered,
        "ingest_date",
    )


def merge_segments(store: Store, segments: DataFrame) -> None:
    """Upsert published days into the current segments table. An older day never overwrites a newer one."""
    segment_register(store).merge(registers.segment_changes(segments))


def merge_customers(store: Store, customers: DataFrame, statements: DataFrame) -> None:
    """Upsert raw snapshots into the customer master table."""
    customer_register(store).merge(
        registers.build_customer_updates(customers, statements)
    )


def merge_trades(store: Store, trades: DataFrame) -> None:
    """Upsert complete trade deliveries into the orders table, and quarantine rows without an order id."""
    trades_without_order(store).write(
        trades.filter(~is_present("order_id")), regroup=False
    )
    order_register(store).merge(registers.build_order_updates(trades))


def merge_emitted_points(store: Store, points: DataFrame) -> None:
    """Upsert the data points emitted by pipeline runs into the latest points table."""
    point_register(store).merge(metrics.build_point_updates(points, recomputed=False))


def recompute_points(store: Store, segments: DataFrame) -> None:
    """Recompute the data points for every day in `segments` and upsert them into the latest points table."""
    with cached(count_scores(segments, "segment")) as score_counts:
        completion_points = metrics.completion_points(
            score_counts.select("dt").distinct()
        )
        points = metrics.compute_monitoring_points(segments, score_counts).union(
            completion_points
        )
        timestamped_points = points.withColumn("emitted_at", current_timestamp())
        point_register(store).merge(
            metrics.build_point_updates(timestamped_points, recomputed=True)
        )


def evaluate_and_store_alarms(
    store: Store,
    points: DataFrame,
    rules: Sequence[AlarmRule] = DEFAULT_RULES,
    through: date | None = None,
) -> DataFrame:
    """Evaluate the alarm rules for every day, then save and return the alarm table."""
    return store.save_report("alarms", alarm_states(points, rules, through))


def restate_day(
    store: Store,
    raw_tables: Mapping[str, DataFrame],
    day: date,
    scope: Scope = Scope.DELIVERY,
) -> None:
    """Add a published day's late-arriving records to its delivery, and overwrite its features and scores.

    `scope` must match the day's original run. `raw_tables` holds the raw rows in that scope plus those delivered
    later. Late records are persisted as counts, so they survive a rebuild of the day's features.
    `store.restatements` records the originally published score and the new one, even after repeated runs.
    If the day's own delivery is corrected later, restate it again, as it may now contain some of the late records.
    The next run for that day detects the newer scores and reassigns its segments.
    """
    days = DayRange.of(day)
    if store.restatements.finished(days):
        published_scores = store.restatements.require(days).withColumnRenamed(
            "published_score", "score"
        )
    else:
        published_scores = store.scores.require(days)
    tasks = [
        partial(late_records, raw_tables[name], RAW_TABLES[name], day, scope)
        for name in WINDOW_DAYS
    ]
    results = run_in_parallel(store.spark, tasks)
    with ExitStack() as stack:
        late_dfs = {
            name: stack.enter_context(cached(df))
            for name, df in zip(WINDOW_DAYS, results)
        }
        store.late_counts.write(
            event_counts(
                {name: curate(late_dfs[name], RAW_TABLES[name]) for name in late_dfs}
            ),
            days,
        )
        store.features.write(
            build_features_from_raw(
                raw_tables, days, scope, store.late_counts.require(days)
            ),
            days,
        )
        store.restatements.write(
            build_restatement_report(
                published_scores, with_score(store.features.require(days)), late_dfs
            ),
            days,
        )
    stages.score(store, days)


def restate_from_landing(
    store: Store, deliveries: Deliveries, days: DayRange, scope: Scope = Scope.DELIVERY
) -> None:
    """Run `restate_day` for `days.first` using deliveries through `days.last`, all of which must still exist."""

    def read_raw_table(name: str) -> DataFrame:
        curated_days = (
            store.curated(name).finished()
            if scope != Scope.DELIVERY and name in WINDOW_DAYS
            else []
        )
        return deliveries.read(
            RAW_TABLES[name],
            [*(day for day in curated_days if day < days.first), *days],
        )

    restate_day(
        store,
        {name: read_raw_table(name) for name in FEATURE_TABLES},
        days.first,
        scope,
    )


def export_changes(store: Store, days: DayRange | None = None) -> None:
    """Write each published day in `days` (default all) as changes since the last earlier day with customers."""
    published_days = store.segments.finished()
    if not (
        export_days := [
            day
            for day in published_days
            if days is None or days.first <= day <= days.last
        ]
    ):
        return
    earlier_days = (day for day in reversed(published_days) if day < export_days[0])
    baseline_days = (
        day
        for day in earlier_days
        if not store.segments.require([day]).filter(is_present("customer_id")).isEmpty()
    )
    store.segment_changes.write(
        compute_daily_changes(
            store.segments.require([*islice(baseline_days, 1), *export_days])
        ),
        export_days,
    )
