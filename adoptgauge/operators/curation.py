"""Transform raw text data into curated tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from adoptgauge.frames import union_by_name
from adoptgauge.functions.text import is_present, parse_number, parse_time
from adoptgauge.schemas import MALFORMED_LINE, RAW_TABLES, RawTable

# Source columns in each event table for the timeline's kind, via, ref_id and amount.
TIMELINE_SOURCES = {
    "channel_events": ("event", "channel", "session_id", None),
    "trades": ("product", "channel", "order_id", "notional"),
    "tickets": ("resolved_via", "opened_via", "ticket_id", "resolve_secs"),
    "marketing": ("event", None, "campaign_id", None),
    "auth_events": ("status", "method", None, None),
}


def curate(delivered: DataFrame, table: RawTable) -> DataFrame:
    """Convert all raw rows to the curated schema. Invalid timestamps become null; other text is unchanged."""
    df = delivered.withColumnRenamed("ingest_date", "dt")
    return (
        df.withColumn(table.time_column, parse_time(table.time_column))
        if table.time_column
        else df
    )


def curate_timed(delivered: DataFrame, table: RawTable) -> DataFrame:
    """Apply `curate` to an event table that will immediately be filtered by timestamp.

    Predicate pushdown would copy the parsing expression into each filter. A generator acts as an
    optimisation barrier, so passing the timestamp through one ensures each row is parsed only once.
    """
    return curate(delivered, table).withColumn(
        table.time_column, expr(f"explode(array({table.time_column}))")
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add a rejection `reason`, null for valid rows. Non-file sources have no malformed-line column."""
    if MALFORMED_LINE not in df.columns:
        df = df.withColumn(MALFORMED_LINE, lit(None).cast("string"))
    reason = when(col(MALFORMED_LINE).isNotNull(), "malformed").when(
        ~is_present("customer_id"), "no_customer"
    )
    return df.withColumn("reason", reason)


def build_curation_report(
    accepted: Mapping[str, DataFrame], quarantined: Mapping[str, DataFrame]
) -> DataFrame:
    """Report accepted and rejected row counts and the accepted event time range per table and ingest date."""
    dfs = []
    for name, df in accepted.items():
        time_col = RAW_TABLES[name].time_column
        time_exprs = (
            (f"{time_col} AS time", f"{time_col} IS NULL AS untimed")
            if time_col
            else ("NULL AS time", "false AS untimed")
        )
        dfs.append(
            df.selectExpr(
                f"'{name}' AS table_name", "dt", "true AS written", *time_exprs
            )
        )
        dfs.append(
            quarantined[name].selectExpr(
                f"'{name}' AS table_name", "dt", "false AS written"
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("table_name", "dt")
        .agg(
            count("*").alias("rows_read"),
            count_if("written").alias("rows_written"),
            count_if(~col("written")).alias("rows_rejected"),
            count_if("untimed").alias("null_times"),
            F.min("time").cast("timestamp").alias("first_time"),
            F.max("time").cast("timestamp").alias("last_time"),
        )
    )


def build_activity_timeline(event_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the curated event tables into one typed customer activity table, keeping duplicates."""
    dfs = []
    for name, df in event_tables.items():
        *text_cols, amount_col = TIMELINE_SOURCES[name]
        kind, via, ref_id = (
            col(col_name) if col_name else lit(None).cast("string")
            for col_name in text_cols
        )
        dfs.append(
            df.filter(is_present("customer_id")).select(
                lit(name).alias("source"),
                "customer_id",
                col(RAW_TABLES[name].time_column).alias("event_time"),
                kind.alias("kind"),
                via.alias("via"),
                ref_id.alias("ref_id"),
                (
                    parse_number(amount_col) if amount_col else lit(None).cast("double")
                ).alias("amount"),
                "dt",
            )
        )
    return union_by_name(dfs)
