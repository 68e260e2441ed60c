"""Interpretable segment rules extracted from a shallow surrogate decision tree."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from adoptgauge.errors import MissingInputError
from adoptgauge.frames import cached
from adoptgauge.functions.numbers import sql
from adoptgauge.model.geometry import assign_clusters, select_model_inputs
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.segment_model import SegmentModel
from adoptgauge.schemas import MODEL_FEATURES

THRESHOLDS_PER_FEATURE = 128
CONDITIONS_TYPE = "array<struct<feature: string, op: string, threshold: double>>"


class Condition(NamedTuple):
    """A threshold condition on one feature, in unscaled units."""

    feature: str
    op: str
    threshold: float


def learn_rules(
    features: DataFrame,
    model: SegmentModel,
    max_conditions: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a surrogate tree and return one rule per leaf. Every row matches exactly one rule.

    Each rule includes its majority segment, row count and number of correctly classified rows.
    """
    labelled = assign_clusters(select_model_inputs(features), model).select(
        *MODEL_FEATURES, "label"
    )
    # Declaring the number of classes saves a pass over the data and allows training on a day with a single label.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(model.centroids)}}
    vector = array_to_vector(array(*MODEL_FEATURES)).alias("features")
    with cached(labelled):
        if labelled.isEmpty():
            raise MissingInputError("there are no feature rows to learn rules from")
        classifier = DecisionTreeClassifier(
            maxDepth=max_conditions, maxBins=THRESHOLDS_PER_FEATURE, seed=seed
        )
        rules = _parse_leaf_conditions(
            classifier.fit(
                labelled.select(vector, col("label").alias("label", metadata=metadata))
            )
        )

    predicates = [
        " AND ".join(f"{c.feature} {c.op} {sql(c.threshold)}" for c in rule) or "true"
        for rule in rules
    ]
    rule_id = (
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        + " END AS rule_id"
    )
    rule_structs = [
        ", ".join(f"struct('{c.feature}', '{c.op}', {sql(c.threshold)})" for c in rule)
        for rule in rules
    ]
    conditions = (
        "array("
        + ", ".join(f"array({structs})" for structs in rule_structs)
        + ")[rule_id]"
    )
    return (
        labelled.groupBy(expr(rule_id), "label")
        .agg(count("*").alias("n"))
        .groupBy("rule_id")
        .agg(
            expr(f"CAST({conditions} AS {CONDITIONS_TYPE}) AS conditions"),
            expr("min(struct(-n, label)).label AS segment"),
            F.sum("n").alias("n_rows"),
            F.max("n").alias("n_correct"),
        )
    )


def _parse_leaf_conditions(
    tree: DecisionTreeClassificationModel,
) -> list[list[Condition]]:
    """Parse the conditions on each root-to-leaf path. PySpark exposes tree nodes only as indented text."""
    leaves: list[list[Condition]] = []
    path: list[tuple[int, Condition]] = []
    for line in tree.toDebugString.splitlines():
        if branch := re.fullmatch(
            r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line
        ):
            indent, feature, op, threshold = branch.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append(
                (
                    len(indent),
                    Condition(MODEL_FEATURES[int(feature)], op, float(threshold)),
                )
            )
        elif line.lstrip().startswith("Predict:"):
            leaves.append([condition for _, condition in path])
    return leaves
