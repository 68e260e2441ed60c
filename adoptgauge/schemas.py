"""Explicit schemas for the raw and stored tables.

Schemas are never inferred: inference costs an extra scan and would parse the ID '007' as the number 7.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(DOUBLE)
MATRIX = ArrayType(VECTOR)

# Corrupt record column: holds any raw line whose field count does not match the header.
MALFORMED_LINE = "malformed_line"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RawTable:
    """A source table delivered as CSV with a header. Event tables have a time column; snapshots do not."""

    name: str
    columns: tuple[str, ...]
    time_column: str | None = None

    @property
    def delivered(self) -> StructType:
        """Raw schema: every source column as a string, plus the file's `ingest_date`."""
        return build_schema(**dict.fromkeys(self.columns, TEXT), ingest_date=DATE)

    @property
    def curated(self) -> StructType:
        """Curated schema: the source columns with event time as a timestamp, partitioned by ingest date (`dt`)."""
        return build_schema(
            **{
                name: TIMESTAMP if name == self.time_column else TEXT
                for name in self.columns
            },
            dt=DATE,
        )

    @property
    def quarantined(self) -> StructType:
        """Quarantine schema: the curated columns, the rejection `reason`, and the raw line if it was malformed."""
        return self.curated.add("reason", TEXT).add(MALFORMED_LINE, TEXT)


RAW_TABLES = {
    table.name: table
    for table in (
        RawTable(
            "customers",
            (
                "customer_id",
                "kyc_completed_digital",
                "onboard_date",
                "primary_branch_id",
                "has_robo_advice",
            ),
        ),
        RawTable("statements", ("customer_id", "delivery_mode")),
        RawTable(
            "channel_events",
            ("customer_id", "ts", "channel", "event", "session_id"),
            "ts",
        ),
        RawTable(
            "trades",
            ("customer_id", "ts", "order_id", "product", "notional", "channel"),
            "ts",
        ),
        RawTable(
            "tickets",
            (
                "ticket_id",
                "customer_id",
                "opened_ts",
                "opened_via",
                "resolved_via",
                "resolve_secs",
            ),
            "opened_ts",
        ),
        RawTable("marketing", ("customer_id", "ts", "event", "campaign_id"), "ts"),
        RawTable("auth_events", ("customer_id", "ts", "method", "status"), "ts"),
    )
}
EVENT_TABLES = tuple(name for name, table in RAW_TABLES.items() if table.time_column)

# Raw string columns that hold date/time or numeric values.
TIME_TEXT_COLUMNS = ("ts", "opened_ts", "onboard_date")
NUMBER_TEXT_COLUMNS = (
    "notional",
    "resolve_secs",
    "kyc_completed_digital",
    "has_robo_advice",
)

# Partial feature aggregates per delivery and customer, keyed by the first and last day of the events' trailing window.
EVENT_COUNTS = build_schema(
    customer_id=TEXT,
    happened=DATE,
    expires=DATE,
    logins=LONG,
    trades=LONG,
    digital_trades=LONG,
    notional_sum=DOUBLE,
    notional_count=LONG,
    tickets=LONG,
    digital_tickets=LONG,
    webinars=LONG,
    dt=DATE,
)

FEATURES = build_schema(
    customer_id=TEXT,
    has_robo_advice=TEXT,
    robo_advice_flag=DOUBLE,
    trades_total_90d=LONG,
    trades_digital_90d=LONG,
    avg_notional_90d=DOUBLE,
    pct_trades_digital_90d=DOUBLE,
    app_logins_30d=LONG,
    webinars_90d=LONG,
    e_statement_flag=DOUBLE,
    tickets_resolved_digital_90d=LONG,
    tickets_total_90d=LONG,
    pct_tickets_resolved_digital_90d=DOUBLE,
    asof_date=TEXT,
    dt=DATE,
)

# Input features of the segmentation model, in the same order as its stored vectors.
MODEL_FEATURES = (
    "pct_trades_digital_90d",
    "app_logins_30d",
    "e_statement_flag",
    "robo_advice_flag",
    "webinars_90d",
    "pct_tickets_resolved_digital_90d",
    "avg_notional_90d",
)

SCORES = build_schema(customer_id=TEXT, asof_date=TEXT, score=INT, dt=DATE)
RESTATEMENTS = build_schema(
    customer_id=TEXT, published_score=INT, restated_score=INT, late_rows=LONG, dt=DATE
)
ASSIGNMENTS = build_schema(
    customer_id=TEXT, score=INT, new_label=INT, segment=INT, dt=DATE
)
SEGMENTS = build_schema(customer_id=TEXT, score=INT, segment=INT, dt=DATE)
SEGMENT_PARTS = build_schema(
    customer_id=TEXT, score=INT, segment=INT, dt=DATE, part_no=INT, n_parts=INT
)
SEGMENT_CHANGES = build_schema(
    dt=DATE,
    customer_id=TEXT,
    action=TEXT,
    score=INT,
    segment=INT,
    previous_dt=DATE,
    previous_score=INT,
    previous_segment=INT,
)

MODELS = build_schema(
    as_of=DATE, means=VECTOR, scales=VECTOR, components=MATRIX, centroids=MATRIX
)
TRAINING_RECORDS = build_schema(
    as_of=DATE,
    segment=INT,
    centroid=VECTOR,
    n_rows=LONG,
    within_ss=DOUBLE,
    k=INT,
    silhouette=DOUBLE,
)

DIMENSIONS = ArrayType(build_schema(name=TEXT, value=TEXT))
METRIC_POINTS = build_schema(
    as_of=DATE,
    emitted_at=TIMESTAMP,
    name=TEXT,
    value=DOUBLE,
    unit=TEXT,
    dims=DIMENSIONS,
)
ALARM_STATES = build_schema(
    alarm=TEXT, day=DATE, n_points=LONG, value=DOUBLE, state=TEXT
)

ACTIVITY = build_schema(
    source=TEXT,
    customer_id=TEXT,
    event_time=TIMESTAMP,
    kind=TEXT,
    via=TEXT,
    ref_id=TEXT,
    amount=DOUBLE,
    dt=DATE,
)
