"""Metric data points for monitoring, stored as rows of (as_of, name, value, unit, dims)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, expr, lit, size

from adoptgauge.frames import max_row_per_key, union_by_name
from adoptgauge.operators.drift import (
    count_memberships,
    compute_score_psi,
    compute_segment_churn,
)
from adoptgauge.operators.periods import get_latest_day
from adoptgauge.operators.score_reports import compute_score_statistics
from adoptgauge.schemas import (
    BOOLEAN,
    DATE,
    DIMENSIONS,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    build_schema,
)

# Metric names and unit used for stored points.
SCORE_MEAN = "Score_Mean"
SCORE_STDDEV = "Score_StdDev"
SEGMENT_SIZE = "Segment_Size"
SCORE_PSI = "PSI_Score"
SEGMENT_CHURN = "Segment_Churn"
RUN_COMPLETED = "RunCompleted"
UNIT = "None"

LATEST_POINTS_SCHEMA = build_schema(
    as_of=DATE,
    name=TEXT,
    dimension=TEXT,
    recomputed=BOOLEAN,
    emitted_at=TIMESTAMP,
    value=DOUBLE,
    emitted=BOOLEAN,
)


def compute_monitoring_points(
    segments: DataFrame, score_counts: DataFrame
) -> DataFrame:
    """Compute metric points for each day in `segments`. `score_counts` is their `count_scores` output by segment.

    Only churn reads the row-level data. Each metric is computed independently, so a day without
    a PSI value still gets its churn metric.
    """
    statistics = compute_score_statistics(score_counts).filter("n_scored > 0")
    unpivot_expr = f"stack(2, '{SCORE_MEAN}', mean_score, '{SCORE_STDDEV}', std_score) AS (name, value)"
    segment_sizes = (
        score_counts.dropna(subset="segment")
        .groupBy("dt", "segment")
        .agg(F.sum("n").alias("n"))
    )
    segment_dims = "array(struct('segment' AS name, string(segment) AS value)) AS dims"
    churn = compute_segment_churn(count_memberships(segments)).dropna(subset="churn")
    return _to_metric_points(
        union_by_name(
            [
                statistics.selectExpr("dt", unpivot_expr),
                segment_sizes.selectExpr(
                    "dt",
                    f"'{SEGMENT_SIZE}' AS name",
                    "double(n) AS value",
                    segment_dims,
                ),
                compute_score_psi(score_counts).selectExpr(
                    "dt", f"'{SCORE_PSI}' AS name", "psi AS value"
                ),
                churn.selectExpr("dt", f"'{SEGMENT_CHURN}' AS name", "churn AS value"),
            ]
        )
    )


def completion_points(days: DataFrame) -> DataFrame:
    """Build a point marking a completed run for each `dt`."""
    return _to_metric_points(
        days.selectExpr(
            "dt", f"'{RUN_COMPLETED}' AS name", "1D AS value", "NULL AS dims"
        )
    )


def _to_metric_points(metrics: DataFrame) -> DataFrame:
    dims = f"CAST(coalesce(dims, array()) AS {DIMENSIONS.simpleString()}) AS dims"
    return metrics.selectExpr("dt AS as_of", "name", "value", f"'{UNIT}' AS unit", dims)


def with_dimension_text(points: DataFrame) -> DataFrame:
    """Add a `dimension` column with `dims` as comma-separated 'name=value' pairs, in array order."""
    pairs = "transform(dims, dim -> concat(coalesce(dim.name, ''), '=', coalesce(dim.value, '')))"
    return points.withColumn("dimension", expr(f"array_join({pairs}, ',')"))


def flatten_points(points: DataFrame) -> DataFrame:
    """Flatten metric points into human-readable rows."""
    return with_dimension_text(points).select(
        "as_of", "name", "dimension", "value", "unit"
    )


def build_dashboard_series(points: DataFrame, n_days: int) -> DataFrame:
    """Average the score mean and standard deviation points per day over the table's last `n_days` calendar days."""
    is_recent = col("as_of") > date_sub(lit(get_latest_day(points, "as_of")), n_days)
    score_points = points.filter(
        is_recent & col("name").isin(SCORE_MEAN, SCORE_STDDEV) & (size("dims") == 0)
    )
    return score_points.groupBy("name", col("as_of").alias("day")).agg(
        avg("value").alias("value"), count("*").alias("n_points")
    )


def build_point_updates(points: DataFrame, recomputed: bool) -> DataFrame:
    """Convert timestamped points to `LATEST_POINTS_SCHEMA` rows, flagged as emitted by a run or recomputed later."""
    origin_flags = {"recomputed": lit(recomputed), "emitted": lit(not recomputed)}
    return with_dimension_text(points).withColumns(origin_flags)


def combine_points(rows: DataFrame) -> DataFrame:
    """Deduplicate points, preferring recomputed over emitted, then the latest timestamp, then the highest value."""
    order_cols = ["recomputed", "emitted_at", "value"]
    return max_row_per_key(
        rows,
        ["as_of", "name", "dimension"],
        order_cols,
        F.max("emitted").alias("emitted"),
    )


def with_recompute_status(rows: DataFrame) -> DataFrame:
    """Label each `LATEST_POINTS_SCHEMA` row with its recompute `action`: kept, updated or inserted."""
    action = "CASE WHEN NOT recomputed THEN 'kept' WHEN emitted THEN 'updated' ELSE 'inserted' END AS action"
    return rows.selectExpr("as_of", "name", "dimension", "value", action)
