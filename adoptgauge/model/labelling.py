"""Label feature rows with stored models and evaluate how well those models still fit."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from adoptgauge.frames import union_by_name, top_n_per_key
from adoptgauge.functions.numbers import select_by_index, sql, squared_distance
from adoptgauge.functions.text import is_present
from adoptgauge.model import kmeans
from adoptgauge.model.geometry import (
    POINT_COLUMNS,
    assign_clusters,
    assign_clusters_by_day,
    select_model_inputs,
    assign_nearest_centroid,
    project,
    select_argmin,
)
from adoptgauge.model.segment_model import SegmentModel, get_effective_models
from adoptgauge.model.silhouette import (
    compute_daily_squared_silhouette,
    compute_euclidean_silhouette,
)
from adoptgauge.operators.periods import collect_distinct_days
from adoptgauge.operators.scoring import with_score
from adoptgauge.operators.segments import deduplicate_customer_days


def daily_labels(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Return one row (customer_id, dt, score, new_label) per identified customer and day, as input to hysteresis."""
    scored = select_model_inputs(
        with_score(features), "customer_id", "dt", "coalesce(score, 0) AS score"
    )
    return deduplicate_customer_days(
        assign_clusters(scored, model).withColumnRenamed("label", "new_label"),
        "new_label",
    )


def relabel(features: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Compute each row's point, label and distance with the model effective on its date.

    Rows that predate the first model get nulls.
    """
    days = collect_distinct_days(features)
    effective_models = get_effective_models(models, days)
    point_expr = f"array({', '.join(POINT_COLUMNS)}) AS point"
    labelled = assign_clusters_by_day(
        select_model_inputs(features, "customer_id", "dt"), effective_models
    ).selectExpr(
        "customer_id",
        "dt",
        "model_as_of",
        point_expr,
        "label",
        "sqrt(sq_distance) AS distance",
    )
    if days_without_model := [day for day in days if day not in effective_models]:
        return union_by_name(
            [
                labelled,
                features.filter(col("dt") <= days_without_model[-1]).select(
                    "customer_id", "dt"
                ),
            ]
        )
    return labelled


def find_outliers(features: DataFrame, model: SegmentModel, top_n: int) -> DataFrame:
    """Return the `top_n` customers furthest from the centroid in each segment, using each customer's furthest row."""
    labelled = assign_clusters(
        select_model_inputs(features.filter(is_present("customer_id")), "customer_id"),
        model,
    )
    furthest = (
        labelled.groupBy("customer_id")
        .agg(
            expr(
                "max(struct(sqrt(sq_distance) AS distance, -label AS preference)) AS worst"
            )
        )
        .selectExpr("customer_id", "worst.distance", "-worst.preference AS segment")
    )
    ranked = top_n_per_key(
        furthest, ["segment"], [desc("distance"), "customer_id"], top_n
    )
    return ranked.select("segment", "place", "customer_id", "distance")


def summarise_boundaries(
    features: DataFrame, model: SegmentModel, margin: float
) -> DataFrame:
    """Count rows per segment and nearest `neighbour`, in total and within `margin` of their decision boundary.

    The boundary between two segments is the hyperplane midway between their centroids. A point's distance to it is
    the difference of its squared distances to the two centroids, divided by twice the distance between them.
    """
    distances = []
    for centroid in model.centroids:
        centroid_distance = select_by_index(
            "label", [math.dist(centroid, assigned) for assigned in model.centroids]
        )
        sq_distance_diff = f"{squared_distance(POINT_COLUMNS, centroid)} - sq_distance"
        distances.append(
            f"coalesce(try_divide({sq_distance_diff}, 2 * {centroid_distance}), {sql(math.inf)})"
        )
    closest = select_argmin(
        assign_clusters(select_model_inputs(features), model),
        ["label"],
        distances,
        "neighbour",
        "distance",
    )
    return closest.groupBy(col("label").alias("segment"), "neighbour").agg(
        count("*").alias("n_rows"),
        count_if(col("distance") < margin).alias("n_borderline"),
        avg("distance").alias("mean_distance"),
    )


def model_silhouette(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the Euclidean silhouette score of a model's labels, per segment and overall."""
    points = project(select_model_inputs(features), model)
    label_means = kmeans.refine_centroids(points, model.centroids, iterations=0).means
    return compute_euclidean_silhouette(
        assign_nearest_centroid(points, model.centroids), label_means
    )


def daily_silhouette(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the exact squared Euclidean silhouette score of a model's labels, separately for each day."""
    return compute_daily_squared_silhouette(
        assign_clusters(select_model_inputs(features, "dt"), model),
        len(model.centroids),
    )
