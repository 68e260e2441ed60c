"""Reports on published segments: rows of (customer_id, score, segment, dt)."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    try_divide,
    unix_date,
    xxhash64,
)

from adoptgauge.days import DayRange
from adoptgauge.frames import (
    create_lookup_df,
    create_small_df,
    union_by_name,
    top_n_per_key,
)
from adoptgauge.functions.numbers import finite_or_zero
from adoptgauge.functions.text import is_present, empty_to_null
from adoptgauge.operators.periods import (
    build_date_spine,
    collect_distinct_days,
    with_day_before,
)
from adoptgauge.schemas import (
    BOOLEAN,
    DATE,
    MODEL_FEATURES,
    SEGMENT_CHANGES,
    TEXT,
    build_schema,
)

_MAX_INT = 2**31 - 1
_LOW_BITS = 2**32 - 1


def deduplicate_customer_days(df: DataFrame, label_col: str = "segment") -> DataFrame:
    """Keep one row per non-missing customer id and day: highest score (nulls last), then lowest `label_col`.

    Score and label are packed into one long so Spark can use hash aggregation; taking the maximum of a
    struct would force it to sort every row.
    """
    packed_sql = f"shiftleft(bigint(score), 32) + ({_MAX_INT}L - {label_col})"
    deduped_df = (
        df.filter(is_present("customer_id"))
        .groupBy("customer_id", "dt")
        .agg(expr(f"max({packed_sql}) AS best"), F.min(label_col).alias("lowest"))
    )
    return deduped_df.selectExpr(
        "customer_id",
        "dt",
        "int(shiftright(best, 32)) AS score",
        f"coalesce(int({_MAX_INT} - (best & {_LOW_BITS})), lowest) AS {label_col}",
    )


def count_transitions(segments_df: DataFrame) -> DataFrame:
    """Count day-over-day segment transitions, including customers who stay in the same segment."""
    pairs_df = with_day_before(
        deduplicate_customer_days(segments_df), "score", "segment"
    )
    transitions_df = pairs_df.groupBy(
        "dt",
        col("previous_segment").alias("from_segment"),
        col("segment").alias("to_segment"),
    ).agg(
        count("*").alias("customers"),
        expr("avg(bigint(score) - previous_score) AS mean_score_change"),
    )
    share = col("customers") / F.sum("customers").over(
        Window.partitionBy("dt", "from_segment")
    )
    return transitions_df.select(
        "dt",
        "from_segment",
        "to_segment",
        "customers",
        share.alias("share"),
        "mean_score_change",
    )


def compute_spells(segments_df: DataFrame) -> DataFrame:
    """Compute customer spells (consecutive days in one segment), flagging a one-day B in A-B-A as a flip-flop."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_dt")
    is_one_day_between = (
        datediff(
            lead("first_dt").over(customer_window), lag("last_dt").over(customer_window)
        )
        == 2
    )
    segment_reverts = lead("segment").over(customer_window) == lag("segment").over(
        customer_window
    )
    return _group_consecutive_days(segments_df).withColumn(
        "flip_flop", (is_one_day_between & segment_reverts).eqNullSafe(True)
    )


def estimate_retention(segments_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier retention per segment: the estimated share of spells lasting longer than each duration.

    Only a move to another segment on the next day counts as an event. A spell that ends at a gap or on the
    last day is right-censored, so it is `at_risk` only at durations shorter than its own.
    """
    next_start = lead("first_dt").over(
        Window.partitionBy("customer_id").orderBy("first_dt")
    )
    spell_counts_df = (
        _group_consecutive_days(segments_df)
        .withColumn("has_moved", datediff(next_start, "last_dt") == 1)
        .groupBy("segment", "days")
        .agg(count("*").alias("stays"), count_if("has_moved").alias("moved"))
    )
    segment_window = Window.partitionBy("segment")
    n_longer_spells = F.sum("stays").over(segment_window.orderBy(desc("days"))) - col(
        "stays"
    )
    hazard = coalesce(try_divide("moved", "at_risk"), lit(0.0))
    return (
        spell_counts_df.withColumn("at_risk", n_longer_spells + col("moved"))
        .withColumn(
            "retention", product(1 - hazard).over(segment_window.orderBy("days"))
        )
        .select("segment", "days", "at_risk", "moved", "retention")
    )


def compute_daily_changes(segments_df: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between successive daily snapshots that contain customers.

    Each row is mapped to both its own snapshot date and the next, so a single group-by compares the two.
    """
    days = collect_distinct_days(segments_df.filter(is_present("customer_id")))
    date_mappings = [
        (day, day, previous_day, True) for previous_day, day in pairwise([None, *days])
    ]
    date_mappings += [
        (previous_day, day, previous_day, False) for previous_day, day in pairwise(days)
    ]
    date_lookup_df = create_lookup_df(
        segments_df.sparkSession,
        date_mappings,
        build_schema(own=DATE, dt=DATE, previous_dt=DATE, is_now=BOOLEAN),
    )
    expanded_df = (
        deduplicate_customer_days(segments_df)
        .withColumnRenamed("dt", "own")
        .join(date_lookup_df, "own")
    )
    diff_df = expanded_df.groupBy("dt", "previous_dt", "customer_id").agg(
        expr(
            "CASE WHEN every(is_now) THEN 'insert' WHEN any(is_now) THEN 'update' ELSE 'delete' END AS action"
        ),
        *[
            expr(f"max(if(is_now, {name}, NULL)) AS {name}")
            for name in ("score", "segment")
        ],
        *[
            expr(f"max(if(is_now, NULL, {name})) AS previous_{name}")
            for name in ("score", "segment")
        ],
    )
    has_changed = "action != 'update' OR NOT (score <=> previous_score AND segment <=> previous_segment)"
    return diff_df.filter(has_changed).select(*SEGMENT_CHANGES.names)


def _group_consecutive_days(segments_df: DataFrame) -> DataFrame:
    spell_window = Window.partitionBy("customer_id", "segment").orderBy("dt")
    # Gaps and islands: date minus row number is constant across consecutive days in a segment.
    daily_df = deduplicate_customer_days(segments_df).repartition("customer_id")
    return (
        daily_df.withColumn("stay", unix_date("dt") - row_number().over(spell_window))
        .groupBy("customer_id", "segment", "stay")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").cast("int").alias("days"),
            avg("score").alias("mean_score"),
        )
        .select("customer_id", "first_dt", "last_dt", "segment", "days", "mean_score")
    )


def build_segment_profiles(segments_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compare each segment's daily model feature means with the means over all matched rows."""
    per_customer_df = features_df.groupBy("customer_id", "dt").agg(
        count("*").alias("n_rows"),
        *[expr(f"sum({finite_or_zero(name)}) AS {name}") for name in MODEL_FEATURES],
    )
    per_segment_df = (
        per_customer_df.join(
            deduplicate_customer_days(segments_df), ["customer_id", "dt"]
        )
        .groupBy("dt", "segment")
        .agg(*[expr(f"sum({name}) AS {name}") for name in ("n_rows", *MODEL_FEATURES)])
        .unpivot(["dt", "segment", "n_rows"], list(MODEL_FEATURES), "feature", "total")
    )
    day_feature_window = Window.partitionBy("dt", "feature")
    means_df = per_segment_df.select(
        "dt",
        "segment",
        "feature",
        "n_rows",
        (col("total") / col("n_rows")).alias("segment_mean"),
        (
            F.sum("total").over(day_feature_window)
            / F.sum("n_rows").over(day_feature_window)
        ).alias("overall_mean"),
    )
    return means_df.withColumn("lift", try_divide("segment_mean", "overall_mean"))


def draw_stratified_sample(
    segments_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` customers per segment for one day, with inverse-probability weights.

    Customers are selected by a seeded hash of their id, so the sample does not depend on row order.
    """
    customers_df = deduplicate_customer_days(segments_df)
    sample_df = top_n_per_key(
        customers_df,
        ["segment"],
        [xxhash64(lit(seed), "customer_id"), "customer_id"],
        sample_size,
    )
    sizes_df = customers_df.groupBy("segment").agg(count("*").alias("segment_size"))
    weight = (col("segment_size") / least("segment_size", lit(sample_size))).alias(
        "weight"
    )
    return sample_df.join(sizes_df, "segment").select(
        "customer_id", "segment", "score", "segment_size", weight
    )


def check_completeness(features_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Check that both stages ran on each calendar day, and count customers missing or duplicated in either."""
    combined_df = union_by_name(
        [
            features_df.selectExpr("dt", "customer_id", "true AS in_features"),
            segments_df.selectExpr("dt", "customer_id", "true AS in_segments"),
        ]
    )
    per_customer_df = combined_df.groupBy("dt", "customer_id").agg(
        count("in_features").alias("features"), count("in_segments").alias("segments")
    )
    has_customer_id = is_present("customer_id")
    per_day_df = per_customer_df.groupBy("dt").agg(
        F.sum("features").alias("feature_rows"),
        F.sum("segments").alias("segment_rows"),
        count_if(has_customer_id & expr("segments = 0")).alias("unassigned"),
        count_if(has_customer_id & expr("features = 0")).alias("without_features"),
        count_if(has_customer_id & expr("greatest(features, segments) > 1")).alias(
            "doubled"
        ),
    )
    status = """CASE WHEN feature_rows + segment_rows = 0 THEN 'no_run'
                     WHEN segment_rows = 0 THEN 'no_segments'
                     WHEN feature_rows = 0 THEN 'no_features'
                     WHEN unassigned + without_features + doubled > 0 THEN 'mismatch'
                     ELSE 'complete' END"""
    return (
        build_date_spine(combined_df)
        .join(per_day_df, "dt", "left")
        .fillna(0)
        .withColumn("status", expr(status))
    )


def build_folder_inventory(
    segments_df: DataFrame, formats: Mapping[date, str]
) -> DataFrame:
    """List the loaded file format (or 'none') and control totals for each calendar day of a published folder."""
    days = DayRange(min(formats), max(formats)) if formats else ()
    format_rows = [(day, formats.get(day, "none")) for day in days]
    formats_df = create_small_df(
        segments_df.sparkSession, format_rows, build_schema(dt=DATE, format=TEXT)
    )
    totals_df = segments_df.groupBy("dt").agg(
        count("*").alias("n_rows"),
        count_distinct(empty_to_null("customer_id")).alias("customers"),
        F.sum("score").alias("score_sum"),
    )
    return formats_df.join(totals_df, "dt", "left").fillna(0)
