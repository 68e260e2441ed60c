"""Build per-customer behaviour features from the curated tables.

Each statement and event row contributes to a few additive counters. All contributions go through
one aggregation, and one join attaches the totals to the customer snapshot. The same counters are
used for single-day runs, multi-day runs, restatements and streaming.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, greatest, least, lit

from adoptgauge.days import ONE_DAY, DayRange
from adoptgauge.frames import union_by_name
from adoptgauge.functions import codes
from adoptgauge.functions.text import is_present, parse_number
from adoptgauge.functions.times import midnight, utc_date
from adoptgauge.operators.curation import curate, curate_timed
from adoptgauge.operators.periods import spread_over_days
from adoptgauge.schemas import FEATURES, RAW_TABLES


class Scope(StrEnum):
    """Which event rows are included in a day's features."""

    DELIVERY = "delivery"
    """Rows ingested on that day, for sources that resend the full window every day."""
    CUMULATIVE = "cumulative"
    """All rows ingested on or before that day."""
    TRAILING = "trailing"
    """Rows ingested on or before that day whose event time is in the lookback window ending on it."""


# Lookback window in days for each event table under `Scope.TRAILING`.
WINDOW_DAYS = {"channel_events": 30, "trades": 90, "tickets": 90, "marketing": 90}
SNAPSHOT_TABLES = ("customers", "statements")
FEATURE_TABLES = (*SNAPSHOT_TABLES, *WINDOW_DAYS)

COUNTERS = (
    "electronic_statements",
    "logins",
    "trades",
    "digital_trades",
    "notional_sum",
    "notional_count",
    "tickets",
    "digital_tickets",
    "webinars",
)


def _with_statement_counters(rows: DataFrame) -> DataFrame:
    return rows.filter(col("delivery_mode") == codes.ELECTRONIC_DELIVERY).withColumn(
        "electronic_statements", lit(1)
    )


def _with_login_counters(rows: DataFrame) -> DataFrame:
    return rows.filter(col("event") == codes.LOGIN).withColumn("logins", lit(1))


def _with_trade_counters(rows: DataFrame) -> DataFrame:
    is_digital = codes.is_one_of("channel", codes.DIGITAL_CHANNELS).cast("int")
    rows = rows.withColumns(
        {
            "trades": lit(1),
            "digital_trades": is_digital,
            "notional_sum": parse_number("notional"),
        }
    )
    return rows.withColumn("notional_count", expr("int(notional_sum IS NOT NULL)"))


def _with_ticket_counters(rows: DataFrame) -> DataFrame:
    is_digital = codes.is_one_of("resolved_via", codes.DIGITAL_SERVICE_ROUTES).cast(
        "int"
    )
    return rows.withColumns({"tickets": lit(1), "digital_tickets": is_digital})


def _with_webinar_counters(rows: DataFrame) -> DataFrame:
    return rows.filter(col("event") == codes.WEBINAR_ATTENDED).withColumn(
        "webinars", lit(1)
    )


_COUNTER_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "statements": _with_statement_counters,
    "channel_events": _with_login_counters,
    "trades": _with_trade_counters,
    "tickets": _with_ticket_counters,
    "marketing": _with_webinar_counters,
}


def extract_contributions(
    table_name: str, curated_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select customer_id, `extra_cols` and the counters for the contributing rows of a curated table."""
    counters_df = _COUNTER_TRANSFORMS[table_name](
        curated_df.filter(is_present("customer_id"))
    )
    return counters_df.selectExpr(
        "customer_id", *extra_cols, *[c for c in COUNTERS if c in counters_df.columns]
    )


def build_counter_sums(rows: DataFrame) -> list[Column]:
    """Build a sum aggregate for each counter in `rows`. A counter without contributions stays null."""
    return [expr(f"sum({name}) AS {name}") for name in COUNTERS if name in rows.columns]


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer and snapshot day, taking the lexicographic maximum of conflicting advice flags."""
    valid_df = customers.filter(is_present("customer_id"))
    return valid_df.groupBy("customer_id", "dt").agg(
        F.max("has_robo_advice").alias("has_robo_advice")
    )


def build_features_from_totals(totals: DataFrame) -> DataFrame:
    """Add the feature columns to customer snapshot rows joined with their counter totals.

    Trade and ticket counts stay null when there are none, to distinguish 'no activity' from 'no digital activity'.
    """
    return totals.withColumns(
        {
            "robo_advice_flag": coalesce(parse_number("has_robo_advice"), lit(0.0)),
            "trades_total_90d": col("trades"),
            "trades_digital_90d": col("digital_trades"),
            "avg_notional_90d": expr("try_divide(notional_sum, notional_count)"),
            "pct_trades_digital_90d": expr(
                "coalesce(try_divide(digital_trades, trades), 0D)"
            ),
            "app_logins_30d": expr("coalesce(logins, 0)"),
            "webinars_90d": expr("coalesce(webinars, 0)"),
            "e_statement_flag": expr("if(electronic_statements > 0, 1D, 0D)"),
            "tickets_resolved_digital_90d": col("digital_tickets"),
            "tickets_total_90d": col("tickets"),
            "pct_tickets_resolved_digital_90d": expr(
                "coalesce(try_divide(digital_tickets, tickets), 0D)"
            ),
            "asof_date": expr("string(dt)"),
        }
    )


def build_customer_features(
    curated_tables: Mapping[str, DataFrame],
    days: DayRange,
    scope: Scope = Scope.DELIVERY,
    late_counts: DataFrame | None = None,
) -> DataFrame:
    """Build one point-in-time feature row per customer in each day's snapshot, from data ingested by that day.

    `late_counts` holds `event_counts` added by a restatement. They apply only to their own `dt`.
    """
    interval_dfs = [
        _rows_to_intervals(name, curated_tables[name], days, Scope(scope))
        for name in _COUNTER_TRANSFORMS
    ]
    return _aggregate_features(
        curated_tables["customers"], interval_dfs, days, scope, late_counts
    )


def build_features_from_raw(
    raw_tables: Mapping[str, DataFrame],
    days: DayRange,
    scope: Scope = Scope.DELIVERY,
    late_counts: DataFrame | None = None,
) -> DataFrame:
    """Curate the raw tables on read and pass them to `build_customer_features`."""
    time_filtered_tables = WINDOW_DAYS if scope == Scope.TRAILING else ()
    curated_tables = {
        n: (curate_timed if n in time_filtered_tables else curate)(
            raw_tables[n], RAW_TABLES[n]
        )
        for n in FEATURE_TABLES
    }
    return build_customer_features(curated_tables, days, scope, late_counts)


def event_counts(curated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pre-aggregate curated events into counters per customer, ingest date and trailing window, usable by any scope."""
    dfs = []
    for name, n_days in WINDOW_DAYS.items():
        events = curated_tables[name].withColumn(
            "happened", utc_date(RAW_TABLES[name].time_column)
        )
        with_expiry = events.withColumn("expires", date_add("happened", n_days - 1))
        dfs.append(
            extract_contributions(name, with_expiry, "dt", "happened", "expires")
        )
    contributions = union_by_name(dfs)
    return contributions.groupBy("customer_id", "dt", "happened", "expires").agg(
        *build_counter_sums(contributions)
    )


def build_features_from_counts(
    snapshots: Mapping[str, DataFrame],
    counts: DataFrame,
    days: DayRange,
    scope: Scope,
    late_counts: DataFrame | None = None,
) -> DataFrame:
    """Build the `build_customer_features` output from curated snapshots and stored `event_counts`, without reading events."""
    statement_intervals = _rows_to_intervals(
        "statements", snapshots["statements"], days, scope
    )
    event_intervals = _counts_to_intervals(
        counts, days, scope, own_day_only=scope == Scope.DELIVERY
    )
    return _aggregate_features(
        snapshots["customers"],
        [statement_intervals, event_intervals],
        days,
        scope,
        late_counts,
    )


def _aggregate_features(
    customers: DataFrame,
    interval_dfs: list[DataFrame],
    days: DayRange,
    scope: Scope,
    late_counts: DataFrame | None,
) -> DataFrame:
    """Aggregate contributions, each valid from `first_day` through `last_day`, into daily features."""
    unique_customers = deduplicate_customers(customers.filter(days.covers()))
    intervals = union_by_name(
        interval_dfs
        if late_counts is None
        else [
            *interval_dfs,
            _counts_to_intervals(late_counts, days, scope, own_day_only=True),
        ]
    )
    if len(days) == 1 or scope == Scope.DELIVERY:
        daily_df = intervals.withColumnRenamed("first_day", "dt")
    else:
        daily_df = spread_over_days(
            intervals.groupBy("customer_id", "first_day", "last_day").agg(
                *build_counter_sums(intervals)
            )
        )
    totals = daily_df.groupBy("customer_id", "dt").agg(*build_counter_sums(daily_df))
    return build_features_from_totals(
        unique_customers.join(totals, ["customer_id", "dt"], "left")
    ).selectExpr(*FEATURES.names)


def _counts_to_intervals(
    counts: DataFrame, days: DayRange, scope: Scope, own_day_only: bool
) -> DataFrame:
    start_bounds = [lit(days.first), "dt"]
    end_bounds = [lit(days.last), "dt" if own_day_only else lit(date.max)]
    if scope == Scope.TRAILING:
        # This filter is pushed down to the scan, which uses file statistics to skip expired counts.
        counts = counts.filter(
            (col("expires") >= days.first) & (col("happened") <= days.last)
        )
        start_bounds = [*start_bounds, "happened"]
        end_bounds = [*end_bounds, "expires"]
    intervals = counts.withColumns(
        {"first_day": greatest(*start_bounds), "last_day": least(*end_bounds)}
    )
    return intervals.filter("first_day <= last_day").drop("dt", "happened", "expires")


def _rows_to_intervals(
    table_name: str, curated_df: DataFrame, days: DayRange, scope: Scope
) -> DataFrame:
    return extract_contributions(
        table_name,
        _with_validity_interval(table_name, curated_df, days, scope),
        "first_day",
        "last_day",
    )


def _with_validity_interval(
    table_name: str, curated_df: DataFrame, days: DayRange, scope: Scope
) -> DataFrame:
    """Keep rows that contribute to any of `days` and add their validity interval, clipped to that range."""
    ingest_date = col("dt")
    if scope == Scope.DELIVERY or table_name not in WINDOW_DAYS:
        return curated_df.filter(days.covers()).withColumns(
            {"first_day": ingest_date, "last_day": ingest_date}
        )
    ingested_df = curated_df.filter(ingest_date <= days.last)
    first_day = greatest(ingest_date, lit(days.first))
    last_day = lit(days.last)
    if scope == Scope.CUMULATIVE:
        return ingested_df.withColumns({"first_day": first_day, "last_day": last_day})
    time_col = RAW_TABLES[table_name].time_column
    lookback_days = WINDOW_DAYS[table_name] - 1
    in_window = (col(time_col) >= midnight(days.first - lookback_days * ONE_DAY)) & (
        col(time_col) < midnight(days.last + ONE_DAY)
    )
    event_date = utc_date(time_col)
    interval_cols = {
        "first_day": greatest(first_day, event_date),
        "last_day": least(last_day, date_add(event_date, lookback_days)),
    }
    return (
        ingested_df.filter(in_window)
        .withColumns(interval_cols)
        .filter("first_day <= last_day")
    )
