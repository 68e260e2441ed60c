"""Day-over-day drift metrics: the population stability index (PSI) and segment churn.

Each day is compared only with the previous calendar day, never across a gap in the dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, lit

from adoptgauge.frames import create_lookup_df
from adoptgauge.functions.bins import OUT_OF_RANGE_BIN, bin_index, bin_range
from adoptgauge.functions.numbers import finite_or_zero, sql
from adoptgauge.functions.text import is_present
from adoptgauge.operators.periods import explode_with_baseline
from adoptgauge.schemas import MODEL_FEATURES

# Added to both proportions inside the logarithm to keep the PSI finite when a bin is empty.
PSI_SMOOTHING = 1e-6


def compute_score_psi(
    score_counts: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the daily score PSI from counts (keys, dt, score, n), with separate bins for each key.

    `also` lists extra aggregates over the bins' `actual` and `expected` proportions.
    """
    over_clause = f"OVER (PARTITION BY {', '.join([*keys, 'dt'])})"
    baseline_score = "if(is_baseline, score, NULL)"
    low, high = bin_range(
        f"min({baseline_score}) {over_clause}", f"max({baseline_score}) {over_clause}"
    )
    with_bounds = explode_with_baseline(score_counts.dropna(subset="score")).selectExpr(
        "*", f"{low} AS low", f"{high} AS high"
    )
    return _compute_psi(
        with_bounds.withColumnRenamed("score", "value"), *keys, also=also
    )


def compute_feature_psi(features: DataFrame) -> DataFrame:
    """Compute the daily PSI of each model feature.

    Features are continuous, so counting by value would barely reduce the data. One scan finds each
    day's bin ranges and a second counts rows per bin; only those counts are shuffled.
    """
    values = features.selectExpr(
        "dt", *[f"{finite_or_zero(name)} AS {name}" for name in MODEL_FEATURES]
    )
    bound_exprs = [
        expr(f"{bound} AS {prefix}_{name}")
        for name in MODEL_FEATURES
        for prefix, bound in zip(
            ("low", "high"), bin_range(f"min({name})", f"max({name})")
        )
    ]
    # Safe to collect: one row per calendar day, regardless of the number of customers.
    bounds = values.groupBy(date_add("dt", 1).alias("dt")).agg(*bound_exprs)
    with_bounds = explode_with_baseline(values).join(
        create_lookup_df(features.sparkSession, bounds.collect(), bounds.schema), "dt"
    )
    stack_args = ", ".join(
        f"{index}, {name}, low_{name}, high_{name}"
        for index, name in enumerate(MODEL_FEATURES)
    )
    unpivot_expr = (
        f"stack({len(MODEL_FEATURES)}, {stack_args}) AS (feature, value, low, high)"
    )
    psi_by_index = _compute_psi(
        with_bounds.selectExpr("dt", "is_baseline", "1 AS n", unpivot_expr), "feature"
    )
    return psi_by_index.withColumn("feature", lit(list(MODEL_FEATURES))[col("feature")])


def _compute_psi(df: DataFrame, *keys: str, also: Sequence[Column] = ()) -> DataFrame:
    """Compute the PSI per key and day from rows (keys, dt, is_baseline, value, n) with bin bounds `low` and `high`."""
    bin_counts = df.groupBy(
        *keys, "dt", expr(f"{bin_index('value', 'low', 'high')} AS bin")
    ).agg(
        expr("sum(if(is_baseline, n, 0)) AS before"),
        expr("sum(if(is_baseline, 0, n)) AS now"),
    )
    over_clause = f"OVER (PARTITION BY {', '.join([*keys, 'dt'])})"
    in_range_count = f"if(bin = {OUT_OF_RANGE_BIN}, 0, now)"
    proportions = bin_counts.selectExpr(
        "*",
        f"{in_range_count} AS inside",
        f"before / greatest(sum(before) {over_clause}, 1) AS expected",
        f"{in_range_count} / greatest(sum({in_range_count}) {over_clause}, 1) AS actual",
    )
    smoothing = sql(PSI_SMOOTHING)
    daily_psi = proportions.groupBy(*keys, "dt").agg(
        F.sum("before").alias("n_baseline"),
        F.sum("inside").alias("n_inside"),
        expr("sum(now - inside) AS n_outside"),
        expr(
            f"sum((actual - expected) * ln((actual + {smoothing}) / (expected + {smoothing}))) AS psi"
        ),
        *also,
    )
    return daily_psi.filter("n_baseline > 0 AND n_inside + n_outside > 0")


def count_memberships(segments: DataFrame, *keys: str) -> DataFrame:
    """Count rows as `n` per customer, day, segment and any extra keys, skipping rows without a customer ID."""
    valid_df = segments.filter(is_present("customer_id"))
    return valid_df.groupBy(*keys, "customer_id", "dt", "segment").agg(
        count("*").alias("n")
    )


def compute_segment_churn(membership_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute churn per key and day: the fraction of same-customer, day-over-day row pairs whose segments differ.

    The pairs are never materialised. A customer with a rows yesterday and b today has a*b pairs, and the
    same product per segment gives the unchanged pairs. Products use decimals, so churn stays correct
    even if a hot key's pair count overflows a long; only the output counts become null in that case.
    """
    pair_count_expr = "sum(CAST(before AS DECIMAL(18)) * CAST(now AS DECIMAL(18)))"
    by_segment = (
        explode_with_baseline(membership_counts.repartition("customer_id"))
        .groupBy(*keys, "customer_id", "dt", "segment")
        .agg(
            expr("sum(if(is_baseline, n, 0)) AS before"),
            expr("sum(if(is_baseline, 0, n)) AS now"),
        )
    )
    by_customer = by_segment.groupBy(*keys, "customer_id", "dt").agg(
        F.sum("before").alias("before"),
        F.sum("now").alias("now"),
        expr(f"{pair_count_expr} AS unchanged"),
    )
    by_day = by_customer.groupBy(*keys, "dt").agg(
        F.sum("before").alias("n_baseline"),
        F.sum("now").alias("n_rows"),
        expr(f"{pair_count_expr} AS pairs"),
        F.sum("unchanged").alias("unchanged"),
        expr("count_if(before = 0) AS arrived"),
        expr("count_if(now = 0) AS departed"),
    )
    return by_day.filter("n_baseline > 0 AND n_rows > 0").selectExpr(
        *keys,
        "dt",
        "n_rows",
        "try_cast(pairs AS BIGINT) AS pairs",
        "try_cast(pairs - unchanged AS BIGINT) AS changed",
        "try_divide(double(pairs - unchanged), double(pairs)) AS churn",
        "arrived",
        "departed",
    )
