"""Daily run and backfill orchestration: run the stages in order, resuming from the first incomplete one."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from adoptgauge.days import ONE_DAY, Day, DayRange
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.training import DEFAULT_TRAINING_DAYS
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.operators.hysteresis import DEFAULT_DELTA
from adoptgauge.plans import stages
from adoptgauge.sources.catalog import Catalog
from adoptgauge.sources.dataset import Dataset
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.store import Store

DEFAULT_DATABASE = "adoptgauge"
DEFAULT_CHUNK_DAYS = 14

Source = Deliveries | Dataset | None
"""Input of a run: CSV deliveries to curate, an archived dataset to read directly, or None if already curated."""

CompletionTimes = Mapping[date, int]
"""Completion timestamp of each day partition of a table, in milliseconds."""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run."""

    scope: Scope = Scope.DELIVERY
    """Which event rows are included in a day's features."""
    model_as_of: date | None = None
    """Date of the stored model to use for assignment. If None, a new model is fitted for every day."""
    training_days: int = DEFAULT_TRAINING_DAYS
    seed: int = DEFAULT_SEED
    delta: float = DEFAULT_DELTA
    """Minimum score change required for a customer to change segment."""
    database: str | None = DEFAULT_DATABASE
    """Catalog database that exposes the published partitions to SQL. None skips registration."""
    monitor: bool = True


def run_daily(
    store: Store,
    source: Source,
    as_of: Day | None = None,
    settings: RunSettings = RunSettings(),
    redo: bool = False,
) -> None:
    """Run the pipeline for one day (default today), from deliveries to published segments and monitoring points.

    A failed stage stops all downstream stages. A rerun skips the completed stages and runs the rest;
    `redo` forces all of them to run again.
    """
    _run_stages(store, source, DayRange.of(as_of), settings, _ProgressTracker(redo))


def backfill(
    store: Store,
    source: Source,
    first_day: Day,
    last_day: Day,
    settings: RunSettings = RunSettings(),
    redo: bool = False,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> None:
    """Run the pipeline for a date range, with the same result as calling `run_daily` for each day in order.

    The days in a chunk share their Spark jobs, and an interruption loses at most one stage of one chunk.
    """
    progress = _ProgressTracker(redo)
    for days in DayRange.of(first_day, last_day).chunks(chunk_days):
        _run_stages(store, source, days, settings, progress)


def _run_stages(
    store: Store,
    source: Source,
    days: DayRange,
    settings: RunSettings,
    progress: _ProgressTracker,
) -> None:
    def build_features(pending_days: DayRange) -> None:
        if isinstance(source, Dataset):
            raw_dfs = source.raw_tables(FEATURE_TABLES)
            late_counts_df = stages.late_counts(store, pending_days)
            store.features.write(
                build_features_from_raw(
                    raw_dfs, pending_days, settings.scope, late_counts_df
                ),
                pending_days,
            )
        else:
            stages.build_features(store, pending_days, settings.scope)

    train = partial(
        stages.train, store, training_days=settings.training_days, seed=settings.seed
    )
    assign = partial(
        stages.assign, store, delta=settings.delta, model_as_of=settings.model_as_of
    )
    catch_up = partial(progress.catch_up, days)

    if isinstance(source, Deliveries):
        catch_up(
            "curate",
            partial(stages.curate, store, source),
            stages.get_curation_times(store, days),
        )
    catch_up(
        "features",
        build_features,
        store.features.finished_at(days),
        *_iter_feature_input_times(store, days, settings),
    )
    catch_up(
        "score",
        partial(stages.score, store),
        store.scores.finished_at(days),
        store.features.finished_at(days),
    )
    if settings.model_as_of is None:
        catch_up(
            "train",
            train,
            store.models.finished_at(days),
            *_iter_model_input_times(store, days, settings),
        )
    catch_up(
        "assign",
        assign,
        store.segments.finished_at(days),
        *_iter_segment_input_times(store, days, settings),
    )
    if settings.database is not None:
        catalog = Catalog(store, settings.database)
        catalog.serve_scores()
        catalog.serve_segments()
    if settings.monitor:
        catch_up(
            "monitor",
            partial(stages.monitor, store),
            stages.get_monitoring_times(store, days),
        )


def _iter_feature_input_times(
    store: Store, days: DayRange, settings: RunSettings
) -> Iterator[CompletionTimes]:
    """Yield completion times of each day's feature inputs: its delivery, late rows and earlier deliveries in scope."""
    yield stages.get_curation_times(store, days)
    yield store.late_counts.finished_at(days)
    if settings.scope != Scope.DELIVERY:
        curation_times = stages.get_event_curation_times(store)
        yield {
            day: max(_get_times_through(curation_times, day), default=0) for day in days
        }


def _iter_model_input_times(
    store: Store, days: DayRange, settings: RunSettings
) -> Iterator[CompletionTimes]:
    """Yield completion times of each model's inputs: its training window and the previous model (for label alignment)."""
    model_times = store.models.finished_at()
    if fitted_days := [day for day in days if day in model_times]:
        feature_times = store.features.finished_at()
        yield {
            day: max(
                _get_times_through(feature_times, day)[-settings.training_days :],
                default=0,
            )
            for day in fitted_days
        }
        yield {
            day: max(_get_times_through(model_times, day - ONE_DAY)[-1:], default=0)
            for day in fitted_days
        }


def _iter_segment_input_times(
    store: Store, days: DayRange, settings: RunSettings
) -> Iterator[CompletionTimes]:
    """Yield completion times of each day's segment inputs: scores, assignments, model and the previous day's segments."""
    yield store.scores.finished_at(days)
    yield store.assignments.finished_at(days)
    model_times = store.models.finished_at(
        {settings.model_as_of or day for day in days}
    )
    yield {day: model_times.get(settings.model_as_of or day, 0) for day in days}
    yield {
        day + ONE_DAY: time
        for day, time in store.segments.finished_at(days.with_day_before()).items()
    }


def _get_times_through(times: CompletionTimes, last_day: date) -> list[int]:
    return [time for day, time in sorted(times.items()) if day <= last_day]


class _ProgressTracker:
    """Determines which days each stage still has to process, based on partition completion times.

    One instance spans a whole backfill, so a stage that is rerun in one chunk is also rerun in later chunks.
    """

    def __init__(self, redo: bool) -> None:
        self.redo_from: dict[str, date] = {}
        self.requested = date.min if redo else date.max

    def catch_up(
        self,
        days: DayRange,
        stage: str,
        run: Callable[[DayRange], None],
        output: CompletionTimes,
        *inputs: CompletionTimes,
    ) -> None:
        """Run a stage from the first day whose output is incomplete, older than an input, or recomputed upstream."""
        stale_days = [
            day
            for day in days
            if output.get(day, -1) < max([0, *(times.get(day, 0) for times in inputs)])
        ]
        self.redo_from[stage] = min(
            [self.redo_from.get(stage, self.requested), *stale_days]
        )
        start_day = min(
            list(self.redo_from.values())[: list(self.redo_from).index(stage) + 1]
        )
        if start_day > days.last:
            log.info("%s: %s is finished already", stage, days)
            return
        pending_days = DayRange(max(start_day, days.first), days.last)
        log.info("%s: running %s", stage, pending_days)
        run(pending_days)
