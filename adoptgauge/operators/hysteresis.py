"""Apply hysteresis to stabilise segment assignments.

A customer keeps the previous day's final segment while their score changes by less than `delta` between
consecutive calendar days. This looks recursive, but whether the segment resets on a given day depends
only on the scores. The final segment is therefore the model's label forward-filled from the latest
reset, so a single window per customer handles any number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, inline, lag, last, lit, when

# Minimum score change, in points, that allows a segment change.
DEFAULT_DELTA = 10.0


def apply_hysteresis(
    labelled_df: DataFrame,
    delta: float = DEFAULT_DELTA,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add the final `segment`, given one row (customer_id, dt, score, new_label) per customer and day.

    `carried` is the prior state: at most one earlier row (customer_id, dt, score, segment) per customer.
    `switched` indicates whether the segment differs from the previous day, and is null if that day is missing.
    """
    df = labelled_df.selectExpr(
        "customer_id", "dt", "score", "new_label", "false AS is_carried"
    )
    if carried is not None:
        df = df.union(
            carried.selectExpr("customer_id", "dt", "score", "segment", "true")
        )
    segments = (
        _with_score_changes(df)
        .withColumn("segment", _final_segment(delta))
        .withColumn("switched", _is_segment_changed("segment"))
    )
    out_of_order_error = "raise_error(concat('a day on or before ', string(dt), ' came after that day was assigned'))"
    is_new = f"CASE WHEN NOT is_carried THEN true WHEN days_since IS NULL THEN false ELSE {out_of_order_error} END"
    return segments.filter(is_new).select(
        "customer_id", "dt", "score", "new_label", "segment", "switched"
    )


def sweep_deltas(labelled_df: DataFrame, deltas: Sequence[int]) -> DataFrame:
    """Compute churn and customer-days spent in a stale segment for each delta. All deltas share one sort."""
    df = _with_score_changes(labelled_df.withColumn("is_carried", lit(False)))
    df = df.withColumns(
        {f"segment_{i}": _final_segment(delta) for i, delta in enumerate(deltas)}
    )
    df = df.withColumns(
        {
            f"switched_{i}": _is_segment_changed(f"segment_{i}")
            for i in range(len(deltas))
        }
    )
    summaries = ", ".join(
        f"""struct({delta} AS delta, count(*) AS customer_days, count(switched_{i}) AS pairs,
                   count_if(switched_{i}) AS switches, avg(int(switched_{i})) AS churn,
                   count_if(segment_{i} != new_label) AS held_days)"""
        for i, delta in enumerate(deltas)
    )
    return df.agg(expr(f"array({summaries}) AS summaries")).select(inline("summaries"))


def _customer_window() -> Window:
    return Window.partitionBy("customer_id").orderBy("dt", "is_carried")


def _with_score_changes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "days_since": datediff("dt", lag("dt").over(_customer_window())),
            "move": F.abs(
                col("score").cast("long") - lag("score").over(_customer_window())
            ),
        }
    )


def _final_segment(delta: float) -> Column:
    reset_label = expr(
        f"if(days_since = 1 AND move < double('{delta}'), NULL, new_label)"
    )
    running_window = _customer_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(reset_label, ignorenulls=True).over(running_window)


def _is_segment_changed(segment_col: str) -> Column:
    return when(
        expr("days_since = 1"),
        col(segment_col) != lag(segment_col).over(_customer_window()),
    )
