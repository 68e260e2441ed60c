"""Evaluate a day's drift and churn alarms on the parts received so far.

A partial day differs from the previous day through sampling error alone. Each reading therefore includes
`at_least`, a 95 percent lower confidence bound on the full-day value, assuming the parts are a random sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    expr,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from adoptgauge.frames import union_by_name
from adoptgauge.operators.alarms import CHURN_HIGH, COMPARISON_DECIMALS, PSI_HIGH
from adoptgauge.operators.drift import compute_score_psi

# The 95th percentiles of the normal distribution and of chi-square with nine degrees of freedom (ten bins).
NORMAL_95 = 1.645
CHI_SQUARE_95 = 16.92


def count_part_pairs(membership_counts: DataFrame) -> DataFrame:
    """Count same-customer row pairs between each part and each part of the previous day.

    Takes the output of `count_memberships` by `part_no`. Only pairs with `is_new` set on either side are counted.
    """
    baseline = membership_counts.selectExpr(
        "customer_id",
        "date_add(dt, 1) AS dt",
        "part_no AS baseline_part",
        "struct(segment, n, is_new) AS before",
    )
    return (
        membership_counts.join(baseline, ["customer_id", "dt"])
        .filter("is_new OR before.is_new")
        .groupBy("dt", "part_no", "baseline_part")
        .agg(
            expr("sum(double(n) * before.n) AS pairs"),
            expr(
                "sum(if(segment <=> before.segment, 0D, double(n) * before.n)) AS changed"
            ),
        )
    )


def evaluate_part_alarms(score_counts: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Evaluate the PSI and churn alarms after each part, in `part_no` order, against the whole previous day.

    `score_counts` comes from `count_scores` by `part_no` and `n_parts`, and `pair_counts` from `count_part_pairs`.
    """
    day_window = Window.partitionBy("dt")
    running_window = day_window.orderBy("part_no")
    parts = score_counts.groupBy("dt", "part_no").agg(
        F.sum("n").alias("n"), F.max("n_parts").alias("n_parts")
    )
    progress = parts.select(
        "dt",
        "part_no",
        count("*").over(running_window).alias("parts"),
        (count("*").over(running_window) >= F.max("n_parts").over(day_window)).alias(
            "complete"
        ),
        F.sum("n").over(running_window).alias("n_rows"),
    )
    baselines = progress.groupBy(date_add("dt", 1).alias("dt")).agg(
        F.max("complete").alias("baseline_complete"),
        F.max("n_rows").alias("n_baseline"),
    )
    churn_counts = pair_counts.groupBy("dt", "part_no").agg(
        F.sum("pairs").alias("pairs"), F.sum("changed").alias("changed")
    )
    metrics = (
        progress.join(baselines, "dt")
        .join(
            _compute_running_psi(score_counts, parts.select("dt", "part_no")),
            ["dt", "part_no"],
            "left",
        )
        .join(churn_counts, ["dt", "part_no"], "left")
        .withColumn(
            "churn",
            try_divide(
                F.sum("changed").over(running_window),
                F.sum("pairs").over(running_window),
            ),
        )
    )

    # Standard error at unit variance, with a finite population correction based on the previous day's row count.
    std_error = sqrt(expr("if(complete, 0, greatest(1 / n_rows - 1 / n_baseline, 0))"))
    distance_lower_bound = greatest(
        col("distance") - CHI_SQUARE_95**0.5 * std_error, lit(0)
    )
    psi_lower_bound = when(col("complete"), col("psi")).otherwise(
        distance_lower_bound**2
    )
    churn_lower_bound = greatest(col("churn") - NORMAL_95 * std_error / 2, lit(0))
    readings = [
        struct(
            lit(rule.name).alias("alarm"),
            col(metric_col).alias("value"),
            lower_bound.alias("at_least"),
            rule.is_breached(F.round(metric_col, COMPARISON_DECIMALS)).alias(
                "breached"
            ),
            rule.is_breached(F.round(lower_bound, COMPARISON_DECIMALS)).alias(
                "beyond_chance"
            ),
        )
        for rule, metric_col, lower_bound in (
            (PSI_HIGH, "psi", psi_lower_bound),
            (CHURN_HIGH, "churn", churn_lower_bound),
        )
    ]
    return metrics.select(
        *progress.columns, "baseline_complete", inline(array(*readings))
    ).dropna(subset="value")


def compute_daily_statuses(readings: DataFrame) -> DataFrame:
    """Return the latest reading per day and alarm, with the first warning's part and value, and a `status`.

    - 'confirmed': the complete day breaches the threshold;
    - 'warning': the partial day breaches it, and the breach is statistically significant;
    - 'uncertain': the partial day breaches it, but within sampling error;
    - 'withdrawn': a warning was raised, but the value is back within the threshold;
    - 'clear': none of the above.
    """
    latest_cols = [
        "part_no",
        "parts",
        "complete",
        "baseline_complete",
        "n_rows",
        "value",
        "at_least",
    ]
    warning = when(col("beyond_chance") & ~col("complete"), struct("part_no", "value"))
    daily_readings = readings.groupBy("dt", "alarm").agg(
        F.max(struct(*latest_cols, "breached", "beyond_chance")).alias("latest"),
        F.min(warning).alias("warning"),
    )
    return daily_readings.selectExpr(
        "dt",
        "alarm",
        """CASE WHEN NOT latest.breached THEN if(warning IS NULL, 'clear', 'withdrawn')
                WHEN latest.complete THEN 'confirmed'
                ELSE if(latest.beyond_chance, 'warning', 'uncertain') END AS status""",
        *[f"latest.{name}" for name in latest_cols[1:]],
        "warning.part_no AS warned_at_part",
        "warning.value AS value_at_warning",
    )


def _compute_running_psi(score_counts: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each day's running `psi` after each part, and the Freeman-Tukey `distance` of its bin proportions.

    The squared distance is a lower bound on the PSI. Unlike the PSI, the distance barely changes when a
    small sample leaves a bin empty by chance.
    """
    daily_totals = (
        score_counts.dropna(subset="score")
        .groupBy("dt", "score")
        .agg(F.sum("n").alias("n"))
    )
    part_score_grid = parts.join(daily_totals.drop("n"), "dt")
    running_window = Window.partitionBy("dt", "score").orderBy("part_no")
    running_counts = union_by_name(
        [
            score_counts.select("dt", "part_no", "score", "n"),
            part_score_grid.withColumn("wanted", lit(True)),
        ]
    )
    running_counts = (
        running_counts.withColumn("n", F.sum("n").over(running_window))
        .filter("wanted AND n > 0")
        .drop("wanted")
    )
    baselines = daily_totals.withColumn("day", date_add("dt", 1)).join(
        parts.withColumnRenamed("dt", "day"), "day"
    )
    distance = expr("2 * sqrt(sum(pow(sqrt(actual) - sqrt(expected), 2))) AS distance")
    psi_df = compute_score_psi(
        union_by_name([running_counts.withColumn("day", col("dt")), baselines]),
        "day",
        "part_no",
        also=[distance],
    )
    return psi_df.select("dt", "part_no", "psi", "distance")
