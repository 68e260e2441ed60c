"""Summary reports built from fixed-size sketches. Only sketches are shuffled, never the raw rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import broadcast_if_small, union_by_name
from adoptgauge.functions.numbers import finite_or_zero
from adoptgauge.functions.text import is_present
from adoptgauge.functions.times import utc_date
from adoptgauge.operators.behaviour import filter_logins
from adoptgauge.operators.quality import extract_customer_references
from adoptgauge.schemas import MODEL_FEATURES

ACTIVE_WINDOWS = (1, 7, 30)

# 2^14 registers give a standard error of 0.8 percent on distinct counts.
HLL_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# Minimum heavy-hitter threshold, as a percentage of table rows. Limits candidate ids to 10,000 per table.
MIN_HEAVY_PERCENT = 0.02


def estimate_active_customers(channel_events_df: DataFrame) -> DataFrame:
    """For each day with a login, count logins exactly and estimate distinct customers over each trailing window."""
    daily_df = (
        filter_logins(channel_events_df)
        .groupBy(utc_date("ts").alias("login_day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVE_WINDOWS) - 1})) AS age"
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS active_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    return (
        exploded_df.groupBy(date_add("login_day", "age").alias("day"))
        .agg(expr("sum(n) FILTER (WHERE age = 0) AS logins"), *estimates)
        .dropna(subset="logins")
    )


def estimate_feature_quantiles(
    features_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each model feature per day."""
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches_sql = ", ".join(
        f"'{name}', percentile_approx({finite_or_zero(name)}, array({probabilities_sql}), {QUANTILE_ACCURACY})"
        for name in MODEL_FEATURES
    )
    daily_df = features_df.groupBy("dt").agg(
        count("*").alias("n_rows"), expr(f"map({sketches_sql}) AS by_feature")
    )
    per_feature_df = daily_df.select(
        "dt", "n_rows", explode("by_feature").alias("feature", "quantiles")
    )
    percentile_values = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("percent", "value")
    return per_feature_df.select("*", percentile_values).select(
        "dt", "feature", "percent", "n_rows", "value"
    )


def find_heavy_hitters(raw_dfs: Mapping[str, DataFrame], percent: float) -> DataFrame:
    """Find customer ids that account for at least `percent` of a table's rows.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan counts
    only those candidates, so the result is exact without shuffling all distinct ids.
    """
    if not MIN_HEAVY_PERCENT <= percent <= 100:
        raise InvalidSettingError(
            f"the share must lie between {MIN_HEAVY_PERCENT} and 100 percent, not {percent}"
        )
    support = percent / 100 / 2
    max_candidates = len(raw_dfs) * math.ceil(1 / support)
    candidates_df = union_by_name(
        df.filter(is_present("customer_id"))
        .freqItems(["customer_id"], support)
        .selectExpr(
            f"'{name}' AS table_name", "explode(customer_id_freqItems) AS customer_id"
        )
        for name, df in raw_dfs.items()
    ).withColumn("candidate", col("customer_id"))
    counts_df = (
        extract_customer_references(raw_dfs)
        .join(
            broadcast_if_small(candidates_df, max_candidates),
            ["table_name", "customer_id"],
            "left",
        )
        .groupBy("table_name", col("candidate").alias("customer_id"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "table_rows", F.sum("estimated_rows").over(Window.partitionBy("table_name"))
        )
    )
    return counts_df.dropna(subset="customer_id").filter(
        col("estimated_rows") * 100 >= col("table_rows") * percent
    )
