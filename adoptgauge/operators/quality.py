"""Data quality reports on raw deliveries: missing, malformed, orphaned, duplicate and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    expr,
    length,
    lit,
    percentile,
    posexplode,
    when,
)

from adoptgauge.frames import union_by_name
from adoptgauge.functions.text import is_present, parse_number, parse_time
from adoptgauge.functions.times import utc_date
from adoptgauge.operators.curation import curate_timed
from adoptgauge.operators.periods import build_date_spine, collect_distinct_days
from adoptgauge.schemas import (
    NUMBER_TEXT_COLUMNS,
    RAW_TABLES,
    TIME_TEXT_COLUMNS,
    RawTable,
)

# Days per 64-bit mask. Bit 0 is reserved for days that the mask does not cover.
DAYS_PER_LONG = 63

MIN_BASELINE_DAYS = 3


def profile_columns(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: missing, invalid and padded counts, exact distinct count and max length.

    Values are aggregated first, so each table is scanned once and each distinct string is parsed once.
    """
    table_columns = [
        (name, column) for name in raw_dfs for column in RAW_TABLES[name].columns
    ]
    unpivoted_dfs = []
    for name, df in raw_dfs.items():
        stack_args = [
            f"{table_columns.index((name, column))}, {column}"
            for column in RAW_TABLES[name].columns
        ]
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)",
                "1L AS n",
            )
        )
    # Add a zero-count placeholder row per column so empty tables still appear in the report.
    unpivoted_dfs.append(
        unpivoted_dfs[0]
        .sparkSession.range(0, len(table_columns), 1, 1)
        .selectExpr("int(id) AS number", "0L AS n")
    )
    table_name_col, column_name_col = (
        lit(list(names))[col("number")] for names in zip(*table_columns)
    )
    value_counts_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("number", "value")
        .agg(F.sum("n").alias("n"))
    )
    labelled_df = value_counts_df.withColumns(
        {"table_name": table_name_col, "column_name": column_name_col}
    )

    column = col("column_name")
    value = col("value")
    parse_failed = when(
        column.isin(*TIME_TEXT_COLUMNS), parse_time("value").isNull()
    ).when(column.isin(*NUMBER_TEXT_COLUMNS), parse_number("value").isNull())
    quality_checks = {
        "missing": ~is_present("value"),
        "invalid": is_present("value") & parse_failed,
        "padded": value.startswith(" ") | value.endswith(" "),
    }
    return labelled_df.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        *[
            F.sum(when(condition, col("n")).otherwise(0)).alias(name)
            for name, condition in quality_checks.items()
        ],
        count_if(is_present("value")).alias("distinct_values"),
        coalesce(F.max(length(value)), lit(0)).alias("max_length"),
    )


def extract_customer_references(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, customer_id, ingest_date) for each raw row that has a customer id."""
    return _union_tables(raw_dfs, "customer_id", "ingest_date").filter(
        is_present("customer_id")
    )


def find_orphan_ids(
    customers_df: DataFrame, raw_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find each table's customer ids that are in no customer snapshot and so contribute to no feature."""
    references_df = (
        extract_customer_references(raw_dfs)
        .groupBy("table_name", "customer_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("ingest_date").alias("first_dt"),
            F.max("ingest_date").alias("last_dt"),
        )
    )
    known_ids_df = customers_df.select("customer_id").distinct()
    return references_df.join(known_ids_df, "customer_id", "left_anti").select(
        *references_df.columns
    )


def count_resent_rows(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each delivery's new records, resent records and within-delivery duplicates."""
    arrivals_df = _union_tables(raw_dfs, "ingest_date AS dt")
    days = collect_distinct_days(arrivals_df)
    patterns_df = union_by_name(
        _count_delivery_patterns(df, RAW_TABLES[name], days).withColumn(
            "table_name", lit(name)
        )
        for name, df in raw_dfs.items()
    )
    exploded_df = patterns_df.select(
        "table_name", "records", posexplode("days").alias("nth", "dt")
    )
    return (
        union_by_name([exploded_df, arrivals_df.withColumn("is_row", lit(True))])
        .groupBy("table_name", "dt")
        .agg(
            count("is_row").alias("n_rows"),
            expr("sum(if(nth = 0, records, 0)) AS new_records"),
            expr("sum(if(nth > 0, records, 0)) AS resent_records"),
            expr("count(is_row) - sum(records) AS extra_copies"),
        )
    )


def _union_tables(raw_dfs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given shared columns across tables, tagging each row with its `table_name`."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", *columns)
        for name, df in raw_dfs.items()
    )


def _count_delivery_patterns(
    df: DataFrame, table: RawTable, days: Sequence[date]
) -> DataFrame:
    """Count the distinct `records` for each exact set of delivery `days`.

    Each record's delivery days are encoded as a bitmask, so the records are shuffled once. Grouping
    by day and then comparing the days would shuffle them twice.
    """
    bitmask_aggs, day_arrays = {}, []
    for start in range(0, len(days) or 1, DAYS_PER_LONG):
        name = f"bits_{start}"
        date_literals = ", ".join(
            f"DATE'{day}'" for day in days[start : start + DAYS_PER_LONG]
        )
        dates_sql = f"CAST(array({date_literals}) AS array<date>)"
        bitmask_aggs[name] = expr(
            f"bit_or(shiftleft(1L, array_position({dates_sql}, ingest_date))) AS {name}"
        )
        day_arrays.append(
            expr(f"filter({dates_sql}, (day, i) -> getbit({name}, i + 1) = 1)")
        )
    patterns_df = (
        df.groupBy(*table.columns)
        .agg(*bitmask_aggs.values())
        .groupBy(*bitmask_aggs)
        .count()
    )
    return patterns_df.select(
        col("count").alias("records"), concat(*day_arrays).alias("days")
    )


def check_delivery_volumes(
    raw_dfs: Mapping[str, DataFrame], n_days: int, factor: float
) -> DataFrame:
    """Check each table's row count per calendar day against the median of the previous `n_days`.

    The status is 'low' or 'high' when the count is off by more than `factor`, 'missing' with no rows, and
    'unjudged' with fewer than three baseline days. The median is robust to a backlog or a single outlier day.
    """
    arrivals_df = _union_tables(raw_dfs, "ingest_date AS dt")
    counts_df = arrivals_df.groupBy("table_name", "dt").agg(count("*").alias("n_rows"))
    spine_df = build_date_spine(counts_df).withColumn(
        "table_name", explode(lit(list(raw_dfs)))
    )
    lookback = Window.partitionBy("table_name").orderBy("dt").rowsBetween(-n_days, -1)
    median = when(
        count("n_rows").over(lookback) >= MIN_BASELINE_DAYS,
        percentile("n_rows", 0.5).over(lookback),
    )
    daily_df = spine_df.join(counts_df, ["table_name", "dt"], "left").withColumn(
        "usual_rows", median
    )
    row_count = col("n_rows")
    baseline = col("usual_rows")
    status = (
        when(row_count.isNull(), "missing")
        .when(baseline.isNull(), "unjudged")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return daily_df.withColumn("status", status).fillna(0, "n_rows")


def compute_arrival_delays(
    raw_dfs: Mapping[str, DataFrame], backlog_day: date
) -> DataFrame:
    """Compute the distribution of event-to-ingestion delay in days, for deliveries after `backlog_day`."""
    delay_dfs = []
    for name, df in raw_dfs.items():
        table = RAW_TABLES[name]
        events_df = curate_timed(
            df.filter(col("ingest_date") > backlog_day), table
        ).dropna(subset=table.time_column)
        delay = datediff("dt", utc_date(table.time_column))
        delay_dfs.append(
            events_df.select(lit(name).alias("table_name"), delay.alias("delay_days"))
        )
    counts_df = (
        union_by_name(delay_dfs)
        .groupBy("table_name", "delay_days")
        .agg(count("*").alias("n_rows"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("n_rows").over(table_window.orderBy("delay_days"))
    return counts_df.withColumn(
        "cumulative_share", cumulative_count / F.sum("n_rows").over(table_window)
    )
