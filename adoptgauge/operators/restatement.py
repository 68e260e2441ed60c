"""Restatement of a day's features and scores to account for late-arriving or duplicate records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adoptgauge.days import ONE_DAY
from adoptgauge.frames import prefilter_by_keys, union_by_name
from adoptgauge.functions.text import is_present, parse_time
from adoptgauge.functions.times import midnight
from adoptgauge.operators import registers
from adoptgauge.operators.features import WINDOW_DAYS, Scope
from adoptgauge.operators.scoring import with_score
from adoptgauge.schemas import RAW_TABLES, RawTable


def late_records(
    delivered: DataFrame, table: RawTable, day: date, scope: Scope = Scope.DELIVERY
) -> DataFrame:
    """Return records that occurred by the end of `day`, arrived later, and were in no delivery in scope for it.

    Records are compared as raw strings, deduplicated, and returned with `ingest_date` set to `day`.
    A group-by replaces the anti-join here because it also collapses large numbers of duplicate rows.
    """
    is_on_time = (
        col("ingest_date") == day
        if scope == Scope.DELIVERY
        else col("ingest_date") <= day
    )
    is_before_cutoff = parse_time(table.time_column) < midnight(day + ONE_DAY)
    late_df = delivered.filter(
        (col("ingest_date") > day) & is_present("customer_id") & is_before_cutoff
    )
    candidate_matches_df = prefilter_by_keys(
        delivered.filter(is_on_time), late_df.select(*table.columns), late_df.count()
    )
    first_seen_df = (
        late_df.union(candidate_matches_df)
        .groupBy(*table.columns)
        .agg(F.min("ingest_date").alias("ingest_date"))
    )
    return first_seen_df.filter(~is_on_time).withColumn("ingest_date", lit(day))


def deduplicate_events_as_of(
    delivered: Mapping[str, DataFrame], day: date
) -> dict[str, DataFrame]:
    """Deduplicate event tables as of `day` into one delivery, keeping each order's and ticket's current state.

    Trades and tickets without an id cannot be matched by key, so they are deduplicated by full row like other events.
    """
    as_of_dfs = {
        name: delivered[name].filter(col("ingest_date") <= day) for name in WINDOW_DAYS
    }
    current_state = {
        "trades": (
            "order_id",
            registers.combine_orders(
                registers.build_order_updates(as_of_dfs["trades"])
            ),
        ),
        "tickets": (
            "ticket_id",
            registers.deduplicate_tickets(
                registers.build_ticket_updates(as_of_dfs["tickets"])
            ),
        ),
    }
    deduped_dfs = {
        name: df.select(*RAW_TABLES[name].columns).distinct()
        for name, df in as_of_dfs.items()
    }
    for name, (key, df) in current_state.items():
        deduped_dfs[name] = (
            deduped_dfs[name]
            .filter(~is_present(key))
            .union(df.select(*RAW_TABLES[name].columns))
        )
    return {
        name: df.withColumn("ingest_date", lit(day)) for name, df in deduped_dfs.items()
    }


def compute_score_inflation(
    features_df: DataFrame, clean_features_df: DataFrame
) -> DataFrame:
    """Compare one day's customer scores before and after `deduplicate_events_as_of`, and count surplus rows."""
    count_cols = (
        "app_logins_30d",
        "webinars_90d",
        "trades_total_90d",
        "tickets_total_90d",
    )
    total_sql = " + ".join(f"coalesce({name}, 0)" for name in count_cols)
    original_df = with_score(features_df).selectExpr(
        "customer_id", "score", f"{total_sql} AS n"
    )
    clean_df = with_score(clean_features_df).selectExpr(
        "customer_id", "score AS clean_score", f"{total_sql} AS n_clean"
    )
    joined_df = original_df.join(clean_df, "customer_id")
    return joined_df.selectExpr(
        "customer_id", "score", "clean_score", "n - n_clean AS surplus_rows"
    )


def build_restatement_report(
    published_df: DataFrame, restated_df: DataFrame, late_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each customer's published score, restated score and late record count for one day."""
    input_dfs = [
        published_df.selectExpr("customer_id", "score AS published_score", "dt"),
        restated_df.selectExpr("customer_id", "score AS restated_score"),
        *(df.selectExpr("customer_id", "true AS is_late") for df in late_dfs.values()),
    ]
    report_df = (
        union_by_name(input_dfs)
        .groupBy("customer_id")
        .agg(
            F.max("published_score").alias("published_score"),
            F.max("restated_score").alias("restated_score"),
            count("is_late").alias("late_rows"),
            F.max("dt").alias("dt"),
        )
    )
    return report_df.dropna(subset="dt")
