"""Reports on completed runs, built from their output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    when,
)

from adoptgauge.operators import metrics
from adoptgauge.operators.alarms import STATE_ALARM

OVERVIEW_METRICS = {
    "mean_score": metrics.SCORE_MEAN,
    "std_score": metrics.SCORE_STDDEV,
    "psi": metrics.SCORE_PSI,
    "churn": metrics.SEGMENT_CHURN,
}


def with_centroid(
    assignments_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the centroid of each row's `new_label` cluster to one day's assignments."""
    centroid = lit([list(coordinates) for coordinates in centroids])[
        col("new_label")
    ].alias("centroid")
    return assignments_df.select(
        "customer_id", "score", "new_label", centroid, "segment", "dt"
    )


def build_run_overview(
    assignments_df: DataFrame,
    training_records_df: DataFrame,
    metrics_df: DataFrame,
    alarm_states_df: DataFrame,
) -> DataFrame:
    """Summarise each day with assignments: customers, moves suppressed by damping, model quality, metrics, alarms."""
    daily_counts_df = assignments_df.groupBy("dt").agg(
        count("*").alias("customers"), expr("count_if(segment != new_label) AS held")
    )
    daily_training_df = training_records_df.groupBy(col("as_of").alias("dt")).agg(
        F.sum("n_rows").alias("training_rows"), F.max("silhouette").alias("silhouette")
    )
    metric_values = {
        column: when(col("name") == name, col("value"))
        for column, name in OVERVIEW_METRICS.items()
    }
    daily_metrics_df = metrics_df.groupBy(col("as_of").alias("dt")).agg(
        *[avg(value).alias(column) for column, value in metric_values.items()]
    )
    # Each day has one state per alarm rule, so collect_list is bounded by the number of rules.
    firing_alarms = sort_array(
        collect_list(when(col("state") == STATE_ALARM, col("alarm")))
    )
    daily_alarms_df = alarm_states_df.groupBy(col("day").alias("dt")).agg(
        array_join(firing_alarms, ",").alias("alarms")
    )
    return (
        daily_counts_df.join(daily_training_df, "dt", "left")
        .join(daily_metrics_df, "dt", "left")
        .join(daily_alarms_df, "dt", "left")
    )
