"""Keep segment labels stable across model refits.

Each fit labels its clusters arbitrarily. Without alignment, hysteresis would keep customers on a label whose
meaning has changed, and every refit would look like churn.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from adoptgauge.days import ONE_DAY
from adoptgauge.model.comparison import (
    align_with_predecessors,
    find_best_label_mapping,
    count_label_pairs,
)
from adoptgauge.model.geometry import assign_clusters, select_model_inputs
from adoptgauge.model.segment_model import N_SEGMENTS, SegmentModel, load_models
from adoptgauge.model.training import FitResult
from adoptgauge.operators.segments import deduplicate_customer_days
from adoptgauge.sources.store import Store


def align_segment_labels(store: Store, fits: Sequence[FitResult]) -> list[FitResult]:
    """Relabel the fits of consecutive days so that each fit's segment labels match those of its predecessor."""
    previous_labels = _match_with_previous_models(store, [fit.model for fit in fits])
    aligned_fits = []
    label_mapping = list(range(N_SEGMENTS))
    for fit in fits:
        label_mapping = [
            label_mapping[previous_labels.get((fit.model.as_of, label), label)]
            for label in range(N_SEGMENTS)
        ]
        aligned_fits.append(fit.renumbered(label_mapping))
    return aligned_fits


def _match_with_previous_models(
    store: Store, models: Sequence[SegmentModel]
) -> dict[tuple[date, int], int]:
    """Map each new model's (day, label) to the label that the previous model assigns to the same customers.

    A store's first model is matched against the previous day's published segments, if any.
    """
    first_day = models[0].as_of
    prior_model_days = [day for day in store.models.finished() if day < first_day][-1:]
    model_history = [
        *(
            load_models(store.models.require(prior_model_days))
            if prior_model_days
            else []
        ),
        *models,
    ]
    mapping_dfs = []
    if len(model_history) > 1:
        mapping_dfs.append(
            align_with_predecessors(
                store.features.read(model.as_of for model in models), model_history
            )
        )
    if not prior_model_days and store.segments.finished([first_day - ONE_DAY]):
        mapping_dfs.append(_match_with_published(store, models[0]))
    return {
        (row.as_of, row.segment): row.previous_segment
        for df in mapping_dfs
        for row in df.collect()
    }


def _match_with_published(store: Store, model: SegmentModel) -> DataFrame:
    published_df = deduplicate_customer_days(
        store.segments.require([model.as_of - ONE_DAY])
    )
    clustered_df = assign_clusters(
        select_model_inputs(store.features.read([model.as_of]), "customer_id", "dt"),
        model,
    )
    labels_df = clustered_df.select("customer_id", "dt", "label").distinct()
    joined_df = labels_df.join(
        published_df.selectExpr("customer_id", "segment AS previous_label"),
        "customer_id",
    )
    return find_best_label_mapping(count_label_pairs(joined_df))
