"""Apply a model to feature rows using arithmetic expressions that Spark compiles into the scan stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from adoptgauge.frames import create_lookup_df
from adoptgauge.functions.numbers import (
    Term,
    finite_or_zero,
    sql,
    squared_distance,
    weighted_sum,
)
from adoptgauge.model.segment_model import N_COMPONENTS, N_SEGMENTS, SegmentModel
from adoptgauge.schemas import DATE, DOUBLE, MODEL_FEATURES, build_schema

# Vectors are stored as one column per coordinate to avoid allocating an array per row.
STANDARDISED_COLUMNS = tuple(f"z{i}" for i in range(len(MODEL_FEATURES)))
POINT_COLUMNS = tuple(f"p{j}" for j in range(N_COMPONENTS))

# A model whose parameters are column references instead of literals.
_MODEL_IN_COLUMNS = SegmentModel(
    as_of=None,
    means=[f"mean_{z}" for z in STANDARDISED_COLUMNS],
    scales=[f"scale_{z}" for z in STANDARDISED_COLUMNS],
    components=[
        [f"loading_{p}_{z}" for z in STANDARDISED_COLUMNS] for p in POINT_COLUMNS
    ],
    centroids=[
        [f"centroid_{label}_{p}" for p in POINT_COLUMNS] for label in range(N_SEGMENTS)
    ],
)


def select_model_inputs(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and the model features as doubles. Training and labelling both treat missing values as 0."""
    return features.selectExpr(
        *keep_cols, *[f"{finite_or_zero(name)} AS {name}" for name in MODEL_FEATURES]
    )


def standardise(
    inputs: DataFrame, means: Sequence[Term], scales: Sequence[Term]
) -> DataFrame:
    """Add `STANDARDISED_COLUMNS` by centring and scaling the model inputs."""
    terms = zip(MODEL_FEATURES, means, scales, STANDARDISED_COLUMNS, strict=True)
    # The divisor is never 0. The coalesce marks the result as non-nullable, so downstream steps skip null checks.
    z_scores = [
        f"coalesce(({name} - {sql(mean)}) / {sql(scale)}, 0D) AS {z}"
        for name, mean, scale, z in terms
    ]
    return inputs.selectExpr("*", *z_scores)


def project(inputs: DataFrame, model: SegmentModel) -> DataFrame:
    """Add `POINT_COLUMNS` by standardising the inputs and projecting them onto the model's components."""
    projections = [
        f"{weighted_sum(loadings, STANDARDISED_COLUMNS)} AS {p}"
        for loadings, p in zip(model.components, POINT_COLUMNS)
    ]
    return standardise(inputs, model.means, model.scales).selectExpr("*", *projections)


def assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[Term]], *keep_cols: str
) -> DataFrame:
    """Return `keep_cols`, the point, and the nearest centroid's `label` (lowest on ties) and `sq_distance`."""
    distances = [squared_distance(POINT_COLUMNS, centroid) for centroid in centroids]
    return select_argmin(
        points, [*keep_cols, *POINT_COLUMNS], distances, "label", "sq_distance"
    )


def assign_clusters(inputs: DataFrame, model: SegmentModel) -> DataFrame:
    """Apply a model to the inputs, adding each row's projected point, `label` and `sq_distance`."""
    return assign_nearest_centroid(
        project(inputs, model), model.centroids, *inputs.columns
    )


def assign_clusters_by_day(
    inputs: DataFrame, models: Mapping[date, SegmentModel]
) -> DataFrame:
    """Like `assign_clusters`, with one model per `dt`, recorded in `model_as_of`. Days without a model are dropped."""
    rows = [
        (day, model.as_of, *_flatten_model_parameters(model))
        for day, model in models.items()
    ]
    joined = join_parameters(
        inputs,
        build_schema(dt=DATE, model_as_of=DATE),
        _flatten_model_parameters(_MODEL_IN_COLUMNS),
        rows,
    )
    return assign_nearest_centroid(
        project(joined, _MODEL_IN_COLUMNS),
        _MODEL_IN_COLUMNS.centroids,
        *inputs.columns,
        "model_as_of",
    )


def label_by_day(
    inputs: DataFrame, models: Mapping[date, SegmentModel], label_col: str = "label"
) -> DataFrame:
    """Add only the label that `assign_clusters_by_day` would assign, using a much cheaper linear decision rule."""
    terms = [*MODEL_FEATURES, 1.0]
    weight_cols = [
        [f"weight_{label}_{i}" for i in range(len(terms))]
        for label in range(N_SEGMENTS)
    ]
    rows = [
        (day, *np.vstack(model.decision_rule()).T.ravel().tolist())
        for day, model in models.items()
    ]
    joined = join_parameters(
        inputs, build_schema(dt=DATE), list(chain(*weight_cols)), rows
    )
    return select_argmin(
        joined,
        inputs.columns,
        [weighted_sum(cols, terms) for cols in weight_cols],
        label_col,
        "cost",
    ).drop("cost")


def join_parameters(
    df: DataFrame,
    base_schema: StructType,
    param_cols: Sequence[str],
    rows: Sequence[Sequence],
) -> DataFrame:
    """Inner join `df` to a parameter lookup table built from `rows`.

    Each row holds the `base_schema` fields, the first of which is the join key, followed by `param_cols` as doubles.
    """
    schema = StructType(
        [
            *base_schema,
            *(StructField(name, DOUBLE, nullable=False) for name in param_cols),
        ]
    )
    return df.join(
        create_lookup_df(df.sparkSession, rows, schema), base_schema.names[0]
    )


def select_argmin(
    df: DataFrame,
    keep_cols: Sequence[str],
    costs: Sequence[str],
    index_col: str,
    min_col: str,
) -> DataFrame:
    """Select `keep_cols`, the index of the minimum of `costs` (the first on ties), and that minimum."""
    cost_cols = [f"cost_{i}" for i in range(len(costs))]
    when_clauses = " ".join(
        f"WHEN {name} THEN {i}" for i, name in enumerate(cost_cols[:-1])
    )
    return (
        df.selectExpr(
            *keep_cols, *[f"{cost} AS {name}" for cost, name in zip(costs, cost_cols)]
        )
        .selectExpr("*", f"least({', '.join(cost_cols)}) AS {min_col}")
        .selectExpr(
            *keep_cols,
            f"CASE {min_col} {when_clauses} ELSE {len(cost_cols) - 1} END AS {index_col}",
            min_col,
        )
    )


def _flatten_model_parameters(model: SegmentModel) -> list[Term]:
    return list(chain(model.means, model.scales, *model.components, *model.centroids))
