"""Branch-level aggregations of published scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_format, expr

from adoptgauge.functions.text import is_present, empty_to_null, parse_time
from adoptgauge.functions.times import utc_date
from adoptgauge.operators.alarms import CHURN_HIGH, PSI_HIGH
from adoptgauge.operators.drift import (
    count_memberships,
    compute_score_psi,
    compute_segment_churn,
)
from adoptgauge.operators.segments import deduplicate_customer_days

UNKNOWN = "unknown"


def with_branch_and_cohort(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add each customer's `branch` and onboarding year (`cohort`) from one customer snapshot.

    The snapshot is deduplicated to the maximum branch ID and earliest date per customer to avoid join fan-out.
    """
    customer_lookup = (
        snapshot.filter(is_present("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max(empty_to_null("primary_branch_id")).alias("branch"),
            F.min(parse_time("onboard_date")).alias("joined"),
        )
        .select(
            "customer_id",
            "branch",
            date_format(utc_date("joined"), "yyyy").alias("cohort"),
        )
    )
    return df.join(customer_lookup, "customer_id", "left").fillna(
        UNKNOWN, ["branch", "cohort"]
    )


def score_by_branch_cohort(segments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Aggregate one day's scores by branch and cohort, including both subtotals and the grand total."""
    return (
        with_branch_and_cohort(deduplicate_customer_days(segments), snapshot)
        .cube("branch", "cohort")
        .agg(
            expr(
                "array('branch_cohort', 'branch', 'cohort', 'all')[int(grouping_id())] AS level"
            ),
            count("*").alias("customers"),
            avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .select(
            "level",
            "branch",
            "cohort",
            "customers",
            "mean_score",
            "min_score",
            "max_score",
        )
    )


def count_branch_memberships(segments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Run `count_memberships` by score and add each customer's branch."""
    return with_branch_and_cohort(count_memberships(segments, "score"), snapshot).drop(
        "cohort"
    )


def compute_branch_drift(membership_counts: DataFrame) -> DataFrame:
    """Compute score PSI and segment churn per branch, and apply the default alarm rules.

    Takes the output of `count_branch_memberships`. Both metrics read it, so persist it first to avoid recomputation.
    """
    churn = compute_segment_churn(membership_counts, "branch")
    psi = compute_score_psi(
        membership_counts.groupBy("branch", "dt", "score").agg(F.sum("n").alias("n")),
        "branch",
    )
    return churn.join(psi, ["branch", "dt"], "left").select(
        "branch",
        "dt",
        "n_rows",
        "psi",
        "churn",
        PSI_HIGH.is_breached(col("psi")).alias("psi_alarm"),
        CHURN_HIGH.is_breached(col("churn")).alias("churn_alarm"),
    )
