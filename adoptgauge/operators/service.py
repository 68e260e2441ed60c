"""Reports on digital channel usage in trading and support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    floor,
    lit,
    log1p,
    try_divide,
    when,
)

from adoptgauge.functions import codes
from adoptgauge.functions.text import is_present, empty_to_null, parse_number
from adoptgauge.functions.times import utc_date

ROUTES = ("opened_route", "resolved_route")

# Resolution time percentiles to report, keyed by output column.
RESOLUTION_PERCENTILES = {"median_secs": 50, "p90_secs": 90}

# Durations are banded on a logarithmic scale; a band spans about a thousandth of its value.
BANDS_PER_LOG_UNIT = 1_000


def compute_trade_digital_share(trades_df: DataFrame) -> DataFrame:
    """Compute the digital share of curated trades by month and product, with subtotals and a grand total.

    Trades are pre-aggregated per customer, so the cube expands those aggregates rather than every trade.
    """
    typed_df = trades_df.select(
        date_format(utc_date("ts"), "yyyy-MM").alias("month"),
        "product",
        empty_to_null("customer_id").alias("customer_id"),
        codes.is_one_of("channel", codes.DIGITAL_CHANNELS).alias("digital"),
        coalesce(parse_number("notional"), lit(0.0)).alias("amount"),
    )
    per_customer_df = typed_df.groupBy("month", "product", "customer_id").agg(
        count("*").alias("n_trades"),
        count_if("digital").alias("digital_trades"),
        F.sum("amount").alias("notional"),
        expr("sum(if(digital, amount, 0D)) AS digital_notional"),
    )
    totals_df = per_customer_df.cube("month", "product").agg(
        expr(
            "array('month_product', 'month', 'product', 'all')[int(grouping_id())] AS level"
        ),
        *[
            F.sum(name).alias(name)
            for name in ("n_trades", "digital_trades", "notional", "digital_notional")
        ],
        count_distinct("customer_id").alias("customers"),
    )
    share = "digital_trades / n_trades AS digital_share"
    return totals_df.selectExpr(
        "level",
        "month",
        "product",
        "n_trades",
        "digital_trades",
        share,
        "notional",
        "digital_notional",
        "customers",
    )


def summarise_resolution_routes(tickets_df: DataFrame) -> DataFrame:
    """Summarise current tickets by opening and resolution route, with exact resolution time percentiles.

    Sorting each route's tickets would skew most of the table into one task. Instead, counts per duration
    band locate the band containing each target rank, and only that band's distinct values are sorted.
    """
    secs = when(col("resolve_secs") >= 0, col("resolve_secs")).alias("secs")
    duration_counts_df = (
        tickets_df.groupBy(
            _classify_route("opened_via").alias(ROUTES[0]),
            _classify_route("resolved_via").alias(ROUTES[1]),
            secs,
        )
        .agg(count("*").alias("n"))
        .withColumn("band", floor(log1p("secs") * BANDS_PER_LOG_UNIT))
    )
    route_stats_df = _locate_percentile_ranks(duration_counts_df)
    # Three opening routes by three resolution routes: at most nine rows are broadcast.
    in_target_band = " OR ".join(
        f"band <=> {name}.band" for name in RESOLUTION_PERCENTILES
    )
    candidates_df = duration_counts_df.join(
        broadcast(route_stats_df), list(ROUTES)
    ).filter(in_target_band)
    ranked_df = candidates_df.withColumn(
        "rank", F.sum("n").over(Window.partitionBy(*ROUTES, "band").orderBy("secs"))
    )
    return ranked_df.groupBy(*ROUTES).agg(
        *[F.max(name).alias(name) for name in ("n_tickets", "n_timed", "mean_secs")],
        *[
            expr(
                f"min(secs) FILTER (WHERE band = {name}.band AND rank >= {name}.rank) AS {name}"
            )
            for name in RESOLUTION_PERCENTILES
        ],
    )


def _classify_route(column: str) -> Column:
    is_digital = col(column).isin(*codes.DIGITAL_SERVICE_ROUTES)
    return (
        when(is_digital, "digital")
        .when(is_present(column), "assisted")
        .otherwise("none")
    )


def _locate_percentile_ranks(duration_counts_df: DataFrame) -> DataFrame:
    """Compute per-route totals, plus each percentile's band and its rank within that band."""
    bands_df = duration_counts_df.groupBy(*ROUTES, "band").agg(
        F.sum("n").alias("n"),
        expr("sum(if(secs IS NULL, 0, n)) AS timed"),
        expr("sum(secs * n) AS total_secs"),
    )
    route_window = Window.partitionBy(*ROUTES)
    cumulative_df = bands_df.withColumns(
        {
            "n_timed": F.sum("timed").over(route_window),
            "through": F.sum("timed").over(route_window.orderBy("band")),
        }
    )
    position_aggs = []
    for name, percentile in RESOLUTION_PERCENTILES.items():
        rank_sql = f"((n_timed * {percentile} + 99) DIV 100)"
        position_sql = f"struct(band, {rank_sql} - (through - timed) AS rank)"
        position_aggs.append(
            expr(
                f"min({position_sql}) FILTER (WHERE timed > 0 AND through >= {rank_sql}) AS {name}"
            )
        )
    return cumulative_df.groupBy(*ROUTES).agg(
        F.sum("n").alias("n_tickets"),
        F.sum("timed").alias("n_timed"),
        try_divide(F.sum("total_secs"), F.sum("timed")).alias("mean_secs"),
        *position_aggs,
    )
