"""Reports on the distribution of published scores.

Scores are small integers, so the table of counts per day and score stays small for any number of customers.
Exact medians, ranks and histograms are computed from those counts, so no window spans a full day's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from adoptgauge.frames import broadcast_if_small, top_n_per_key
from adoptgauge.functions.bins import N_BINS, bin_edge, bin_index, bin_range
from adoptgauge.operators.periods import with_day_before
from adoptgauge.operators.segments import deduplicate_customer_days


def count_scores(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Count rows as `n` by day, score and any extra keys. Null scores form their own group."""
    return segments_df.groupBy(*keys, "dt", "score").agg(count("*").alias("n"))


def compute_score_statistics(score_counts_df: DataFrame) -> DataFrame:
    """Compute daily row counts, mean, population standard deviation, min, max and lower median."""
    day_window = Window.partitionBy("dt")
    scored_count = expr("if(score IS NULL, 0, n)")
    cumulative_df = score_counts_df.withColumns(
        {
            "n_scored": F.sum(scored_count).over(day_window),
            "up_to_here": F.sum(scored_count).over(day_window.orderBy("score")),
            "mean": try_divide(
                F.sum(expr("double(score) * n")).over(day_window),
                F.sum(scored_count).over(day_window),
            ),
        }
    )
    return cumulative_df.groupBy("dt").agg(
        F.sum("n").alias("n_rows"),
        F.max("n_scored").alias("n_scored"),
        F.max("mean").alias("mean_score"),
        expr(
            "sqrt(try_divide(sum(n * pow(score - mean, 2)), max(n_scored))) AS std_score"
        ),
        F.min("score").alias("min_score"),
        expr("min(score) FILTER (WHERE 2 * up_to_here >= n_scored) AS median_score"),
        F.max("score").alias("max_score"),
    )


def compute_score_histogram(score_counts_df: DataFrame) -> DataFrame:
    """Count each day's scores in ten equal-width bins over that day's range, including empty bins."""
    low, high = bin_range(
        "min(score) OVER (PARTITION BY dt)", "max(score) OVER (PARTITION BY dt)"
    )
    bounds_df = score_counts_df.dropna(subset="score").selectExpr(
        "*", f"{low} AS low", f"{high} AS high"
    )
    binned_df = bounds_df.selectExpr(
        "*", f"{bin_index('score', 'low', 'high')} AS own_bin"
    )
    bin_counts_df = (
        binned_df.selectExpr("*", f"explode(sequence(0, {N_BINS - 1})) AS bin")
        .groupBy("dt", "bin", "low", "high")
        .agg(expr("sum(if(bin = own_bin, n, 0)) AS n_rows"), F.sum("n").alias("n_day"))
    )
    return bin_counts_df.selectExpr(
        "dt",
        "bin",
        f"{bin_edge('bin', 'low', 'high')} AS lower_edge",
        f"{bin_edge('bin + 1', 'low', 'high')} AS upper_edge",
        "n_rows",
        "n_rows / n_day AS share",
    )


def compute_percentile_ranks(segments_df: DataFrame) -> DataFrame:
    """Compute each scored customer's daily rank, percentile and decile. Tied scores get the same values."""
    scored_df = deduplicate_customer_days(segments_df).dropna(subset="score")
    day_window = Window.partitionBy("dt")
    cumulative_df = count_scores(scored_df).withColumns(
        {
            "total": F.sum("n").over(day_window),
            "below": F.sum("n").over(day_window.orderBy("score")) - col("n"),
        }
    )
    return scored_df.join(
        broadcast_if_small(cumulative_df, _estimate_max_score_groups(segments_df)),
        ["dt", "score"],
    ).selectExpr(
        "customer_id",
        "dt",
        "score",
        "total - below - n + 1 AS score_rank",
        "below / total AS percentile",
        "int(10 * below DIV total) + 1 AS decile",
    )


def _estimate_max_score_groups(segments_df: DataFrame) -> int:
    """Return an upper bound on the number of (dt, score) groups: the date span times the score span."""
    spans_df = segments_df.selectExpr(
        "datediff(max(dt), min(dt))", "bigint(max(score)) - min(score)"
    )
    n_days, n_scores = (1 + (span or 0) for span in spans_df.collect()[0])
    return n_days * n_scores


def find_top_movers(segments_df: DataFrame, top_n: int) -> DataFrame:
    """Find the largest day-over-day score gains and losses for each day."""
    changes_df = (
        with_day_before(deduplicate_customer_days(segments_df), "score")
        .withColumn("change", expr("bigint(score) - previous_score"))
        .filter("change != 0")
        .withColumn("direction", expr("if(change > 0, 'up', 'down')"))
    )
    ranked_df = top_n_per_key(
        changes_df, ["dt", "direction"], [F.abs("change").desc(), "customer_id"], top_n
    )
    return ranked_df.select(
        "dt", "direction", "place", "customer_id", "previous_score", "score", "change"
    )
