"""Registers: current-state tables with one row per customer, order or ticket.

Each register has a stored schema, a function that maps source rows to that schema, a function
that merges those rows by key, and a view for readers. Merging only uses min and max
aggregates, so it is idempotent and order-independent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from adoptgauge.frames import max_row_per_key, union_by_name
from adoptgauge.functions import codes
from adoptgauge.functions.text import is_present, parse_number, parse_time
from adoptgauge.schemas import BOOLEAN, DATE, INT, RAW_TABLES, TEXT, build_schema

# Tie-breakers for rows delivered on the same day: compare as strings in this order and keep the maximum.
CUSTOMER_ATTRIBUTES = (
    "has_robo_advice",
    "primary_branch_id",
    "kyc_completed_digital",
    "onboard_date",
)
ORDER_ATTRIBUTES = ("notional", "ts", "customer_id", "product", "channel")
TICKET_ATTRIBUTES = (
    "resolved_via",
    "resolve_secs",
    "opened_ts",
    "opened_via",
    "customer_id",
)

CURRENT_SEGMENTS_SCHEMA = build_schema(
    customer_id=TEXT, score=INT, segment=INT, first_dt=DATE, last_dt=DATE
)
CUSTOMER_MASTER_SCHEMA = build_schema(
    customer_id=TEXT,
    **dict.fromkeys(CUSTOMER_ATTRIBUTES, TEXT),
    first_seen=DATE,
    last_seen=DATE,
    last_statement=DATE,
    last_electronic_statement=DATE,
)
ORDERS_SCHEMA = build_schema(
    order_id=TEXT, **dict.fromkeys(ORDER_ATTRIBUTES, TEXT), first_dt=DATE, last_dt=DATE
)
TICKETS_SCHEMA = build_schema(
    ticket_id=TEXT,
    **dict.fromkeys(TICKET_ATTRIBUTES, TEXT),
    is_resolved=BOOLEAN,
    last_dt=DATE,
)


def segment_changes(segments_df: DataFrame) -> DataFrame:
    """Map published segments to `CURRENT_SEGMENTS_SCHEMA` rows."""
    return segments_df.filter(is_present("customer_id")).selectExpr(
        "*", "dt AS first_dt", "dt AS last_dt"
    )


def combine_segments(rows: DataFrame) -> DataFrame:
    """Keep each customer's latest row, breaking ties by highest score, then lowest segment."""
    ranked_df = rows.withColumn("preference", bitwise_not("segment"))
    order_cols = ["last_dt", "score", "preference", "segment"]
    return max_row_per_key(
        ranked_df, ["customer_id"], order_cols, F.min("first_dt").alias("first_dt")
    )


def current_segments(rows: DataFrame, latest_day: date | None) -> DataFrame:
    """Return each customer's last published row, flagged as current if it is from `latest_day`."""
    return rows.withColumn("is_current", col("last_dt") == lit(latest_day))


def build_customer_updates(
    customers_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    """Map raw customer and statement snapshots to `CUSTOMER_MASTER_SCHEMA` rows."""
    electronic_date_sql = f"if(delivery_mode = '{codes.ELECTRONIC_DELIVERY}', ingest_date, NULL) AS last_electronic_statement"
    update_dfs = [
        customers_df.selectExpr(
            "*", "ingest_date AS first_seen", "ingest_date AS last_seen"
        ),
        statements_df.selectExpr(
            "customer_id", "ingest_date AS last_statement", electronic_date_sql
        ),
    ]
    return union_by_name(update_dfs).filter(is_present("customer_id"))


def combine_customers(rows: DataFrame) -> DataFrame:
    """Take all of a customer's attributes from the latest snapshot row and aggregate statement dates separately."""
    return max_row_per_key(
        rows,
        ["customer_id"],
        ["last_seen", *CUSTOMER_ATTRIBUTES],
        F.min("first_seen").alias("first_seen"),
        F.max("last_statement").alias("last_statement"),
        F.max("last_electronic_statement").alias("last_electronic_statement"),
    )


def build_customer_master(rows: DataFrame, latest_day: date | None) -> DataFrame:
    """Return all customers seen in any snapshot, marking those absent on `latest_day` as inactive."""
    return rows.dropna(subset="last_seen").select(
        *RAW_TABLES["customers"].columns,
        expr(
            "coalesce(last_electronic_statement = last_statement, false) AS e_statement"
        ),
        "first_seen",
        "last_seen",
        (col("last_seen") == lit(latest_day)).alias("active"),
    )


def build_order_updates(trades_df: DataFrame) -> DataFrame:
    """Map raw trades that have an order id to `ORDERS_SCHEMA` rows."""
    return trades_df.filter(is_present("order_id")).selectExpr(
        "*", "ingest_date AS first_dt", "ingest_date AS last_dt"
    )


def combine_orders(rows: DataFrame) -> DataFrame:
    """Keep the most recently delivered row for each order."""
    return max_row_per_key(
        rows,
        ["order_id"],
        ["last_dt", *ORDER_ATTRIBUTES],
        F.min("first_dt").alias("first_dt"),
    )


def parse_orders(rows: DataFrame) -> DataFrame:
    """Parse each order's timestamp and notional into typed columns."""
    trade_time = parse_time("ts").alias("trade_time")
    notional = parse_number("notional").alias("notional")
    return rows.select(
        "order_id",
        "customer_id",
        trade_time,
        "product",
        notional,
        "channel",
        "first_dt",
        "last_dt",
    )


def build_ticket_updates(tickets_df: DataFrame) -> DataFrame:
    """Map raw tickets that have an id to `TICKETS_SCHEMA` rows."""
    valid_df = tickets_df.filter(is_present("ticket_id"))
    return valid_df.withColumn(
        "is_resolved", is_present("resolved_via")
    ).withColumnRenamed("ingest_date", "last_dt")


def deduplicate_tickets(rows: DataFrame) -> DataFrame:
    """Keep one row per ticket, preferring resolved rows (even over later open ones), then the latest delivery."""
    return max_row_per_key(
        rows, ["ticket_id"], ["is_resolved", "last_dt", *TICKET_ATTRIBUTES]
    )


def parse_tickets(rows: DataFrame) -> DataFrame:
    """Parse each ticket's timestamp and duration into typed columns."""
    return rows.select(
        "ticket_id",
        "customer_id",
        parse_time("opened_ts").alias("opened_time"),
        "opened_via",
        "resolved_via",
        parse_number("resolve_secs").alias("resolve_secs"),
        codes.is_one_of("resolved_via", codes.DIGITAL_SERVICE_ROUTES).alias(
            "resolved_digital"
        ),
        "last_dt",
    )


def build_attribute_history(customers_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each customer's advice flag and branch. A missing day does not close a version."""
    daily_df = (
        customers_df.filter(is_present("customer_id"))
        .groupBy("customer_id", col("ingest_date").alias("valid_from"))
        .agg(F.max(struct("has_robo_advice", "primary_branch_id")).alias("state"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    changes_df = daily_df.withColumn(
        "previous", lag("state").over(customer_window)
    ).filter("NOT state <=> previous")
    return changes_df.select(
        "customer_id",
        row_number().over(customer_window).alias("version"),
        "state.*",
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
    )
