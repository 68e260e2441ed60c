"""Adoption scoring of feature rows, with score breakdowns and change attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    inline,
    lit,
)

from adoptgauge.functions.score import PILLARS, Pillar, adoption_score, pillar_points
from adoptgauge.functions.text import is_present
from adoptgauge.operators.periods import with_day_before

# Points within this tolerance are treated as equal, to absorb floating-point error.
POINT_DECIMALS = 6
POINT_TOLERANCE = 1e-6


def with_score(features_df: DataFrame) -> DataFrame:
    """Add the `score` column to feature rows."""
    return features_df.withColumn("score", adoption_score(features_df.columns))


def compute_score_breakdown(features_df: DataFrame) -> DataFrame:
    """Compute each row's score, the points of its four pillars, and the pillar furthest below its maximum."""
    points_cols = {
        f"{pillar.name}_points": pillar_points(pillar, features_df.columns)
        for pillar in PILLARS
    }
    scored_df = (
        with_score(features_df)
        .withColumns(points_cols)
        .select("customer_id", "score", *points_cols)
    )
    shortfalls = array(
        *[
            F.round(pillar.points - col(f"{pillar.name}_points"), POINT_DECIMALS)
            for pillar in PILLARS
        ]
    )
    weakest_index = array_position(shortfalls, array_max(shortfalls)).cast("int")
    return scored_df.withColumn(
        "weakest_pillar",
        element_at(lit([pillar.name for pillar in PILLARS]), weakest_index),
    )


def compare_formulas(
    features_df: DataFrame, candidate_pillars: Sequence[Pillar], band_width: int
) -> DataFrame:
    """Rescore rows with candidate pillars and summarise score and band changes per current score band."""
    scored_df = with_score(features_df).withColumn(
        "candidate", adoption_score(features_df.columns, candidate_pillars)
    )
    return _summarise_band_changes(scored_df, band_width)


def compare_features(
    features_df: DataFrame, candidate_features_df: DataFrame, band_width: int
) -> DataFrame:
    """Like `compare_formulas`, but vary the features instead. Both inputs must have one row per customer and day."""
    candidate_df = with_score(candidate_features_df).selectExpr(
        "customer_id", "dt", "score AS candidate"
    )
    return _summarise_band_changes(
        with_score(features_df).join(candidate_df, ["customer_id", "dt"]), band_width
    )


def _summarise_band_changes(scored_df: DataFrame, band_width: int) -> DataFrame:
    band, candidate_band = (
        floor(col(name) / band_width) * band_width for name in ("score", "candidate")
    )
    return scored_df.groupBy(band.alias("band")).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("candidate").alias("mean_candidate"),
        count_if(candidate_band > band).alias("moved_up"),
        count_if(candidate_band < band).alias("moved_down"),
        expr("max(abs(bigint(candidate) - score)) AS largest_change"),
    )


def attribute_score_changes(features_df: DataFrame) -> DataFrame:
    """Summarise day-over-day point changes per pillar, for customers present on both days."""
    daily_points_df = (
        features_df.filter(is_present("customer_id"))
        .groupBy("customer_id", "dt")
        .agg(
            *[
                F.max(pillar_points(pillar, features_df.columns)).alias(pillar.name)
                for pillar in PILLARS
            ]
        )
    )
    pillar_names = [pillar.name for pillar in PILLARS]
    summaries_sql = ", ".join(
        f"""struct('{name}' AS pillar, count(*) AS customers,
                   avg(previous_{name}) AS mean_before, avg({name}) AS mean_now,
                   count_if({name} - previous_{name} > {POINT_TOLERANCE}) AS risen,
                   count_if(previous_{name} - {name} > {POINT_TOLERANCE}) AS fallen)"""
        for name in pillar_names
    )
    summary_df = (
        with_day_before(daily_points_df, *pillar_names)
        .groupBy("dt")
        .agg(expr(f"array({summaries_sql}) AS pillars"))
    )
    return summary_df.select("dt", inline("pillars"))
