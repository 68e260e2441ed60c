"""Compare cluster assignments across models. Each fit numbers its segments arbitrarily."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, permutations, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from adoptgauge.errors import MissingInputError
from adoptgauge.model.geometry import label_by_day, select_model_inputs
from adoptgauge.model.segment_model import N_SEGMENTS, SegmentModel
from adoptgauge.operators.periods import with_day_before
from adoptgauge.operators.segments import deduplicate_customer_days


def count_label_pairs(labelled: DataFrame) -> DataFrame:
    """Return the row count `n` per day, `label` and `previous_label`."""
    return labelled.groupBy("dt", "label", "previous_label").agg(count("*").alias("n"))


def find_best_label_mapping(pair_counts: DataFrame) -> DataFrame:
    """Find each day's one-to-one mapping from current to previous labels that maximises row agreement.

    Takes the output of `count_label_pairs`. All 24 permutations are evaluated on the day's 4x4 contingency table;
    ties go to the lexicographically smallest.
    """
    segments = range(N_SEGMENTS)
    cell_exprs = [
        f"sum(if(label = {a} AND previous_label = {b}, n, 0))"
        for a, b in product(segments, segments)
    ]
    tables = pair_counts.groupBy(col("dt").alias("as_of")).agg(
        expr(f"array({', '.join(cell_exprs)}) AS cells")
    )
    mappings = ", ".join(f"array{targets}" for targets in permutations(segments))
    agreement = " + ".join(f"cells[{a * N_SEGMENTS} + targets[{a}]]" for a in segments)
    best = f"array_min(transform(array({mappings}), targets -> struct(-({agreement}) AS cost, targets AS targets))).targets"
    return tables.selectExpr(
        "*", f"posexplode({best}) AS (segment, previous_segment)"
    ).selectExpr(
        "as_of",
        "segment",
        "previous_segment",
        " + ".join(f"cells[segment * {N_SEGMENTS} + {b}]" for b in segments)
        + " AS n_rows",
        f"cells[segment * {N_SEGMENTS} + previous_segment] AS n_agreeing",
    )


def align_with_predecessors(
    features: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Run `find_best_label_mapping` between each model (oldest first) and its predecessor, on its `as_of` day."""
    predecessors = {model.as_of: predecessor for predecessor, model in pairwise(models)}
    labelled = label_by_day(
        select_model_inputs(features, "dt"), predecessors, "previous_label"
    )
    return find_best_label_mapping(
        count_label_pairs(
            label_by_day(labelled, {model.as_of: model for model in models})
        )
    )


def aligned_churn(segments: DataFrame) -> DataFrame:
    """Compute the daily share of customers whose segment changed, before and after label alignment.

    `renumbered` flags days where a permutation of the labels matches the previous day better than the published ones.
    """
    pairs = with_day_before(deduplicate_customer_days(segments), "segment")
    pair_counts = count_label_pairs(
        pairs.selectExpr("dt", "segment AS label", "previous_segment AS previous_label")
    )
    mapping = find_best_label_mapping(pair_counts).selectExpr(
        "as_of AS dt", "segment AS label", "previous_segment AS aligned"
    )
    return (
        pair_counts.join(mapping, ["dt", "label"], "left")
        .groupBy("dt")
        .agg(
            F.sum("n").alias("customers"),
            expr("sum(if(label = previous_label, 0, n)) / sum(n) AS churn"),
            expr(
                "sum(if(coalesce(aligned, label) = previous_label, 0, n)) / sum(n) AS aligned_churn"
            ),
        )
        .withColumn("renumbered", col("aligned_churn") < col("churn"))
    )


def agreement_with_latest(
    features: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Compute the label agreement rate and adjusted Rand index of each model (oldest first) against the latest.

    Each task labels its partition with every model and emits only a 4x4 contingency table per model, so the
    rows are scanned once and never replicated.
    """
    if not models:
        raise MissingInputError("there is no stored segment model")
    rules = [(model.as_of, *model.decision_rule()) for model in models]
    count_partition = _make_contingency_counter(
        features.sparkSession.sparkContext.broadcast(rules)
    )
    contingency = (
        select_model_inputs(features)
        .mapInArrow(
            count_partition, "as_of date, label long, newest_label long, n long"
        )
        .groupBy("as_of", "label", "newest_label")
        .agg(expr("CAST(sum(n) AS DECIMAL(18)) AS n"))
    )
    marginals = contingency.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY as_of) AS total",
        "sum(n) OVER (PARTITION BY as_of, label) AS with_label",
        "sum(n) OVER (PARTITION BY as_of, newest_label) AS with_newest_label",
    )
    # Pair confusion matrix: ordered row pairs assigned to the same segment by both models, only one, or neither.
    pair_confusion = marginals.groupBy("as_of").agg(
        expr("bigint(sum(n)) AS n_rows"),
        expr("double(sum(if(label = newest_label, n, 0))) AS same_label"),
        expr("double(sum(n * (n - 1))) AS in_both"),
        expr("double(sum(n * (with_label - n))) AS in_older"),
        expr("double(sum(n * (with_newest_label - n))) AS in_newest"),
        expr(
            "double(sum(n * (total - with_label - with_newest_label + n))) AS in_neither"
        ),
    )
    adjusted_rand = """try_divide(
        2 * (in_both * in_neither - in_older * in_newest),
        (in_both + in_older) * (in_older + in_neither) + (in_both + in_newest) * (in_newest + in_neither))"""
    return pair_confusion.selectExpr(
        "as_of",
        "n_rows",
        "same_label / n_rows AS same_label_share",
        f"coalesce({adjusted_rand}, 1D) AS adjusted_rand",
    )


def _make_contingency_counter(rules: Broadcast):
    """Build the `mapInArrow` function. It references nothing in this package, so executors need not install it."""
    k = N_SEGMENTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        days, slopes, intercepts = zip(*rules.value)
        tables = np.zeros((len(days), k * k), np.int64)
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            latest_labels = (rows @ slopes[-1] + intercepts[-1]).argmin(axis=1)
            for table, slope, intercept in zip(tables, slopes, intercepts):
                table += np.bincount(
                    (rows @ slope + intercept).argmin(axis=1) * k + latest_labels,
                    minlength=k * k,
                )
        model_idx, cell = np.nonzero(tables)
        as_of = pa.array(days, pa.date32()).take(model_idx)
        yield pa.record_batch(
            {
                "as_of": as_of,
                "label": cell // k,
                "newest_label": cell % k,
                "n": tables[model_idx, cell],
            }
        )

    return count_partition
