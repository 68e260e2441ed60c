"""Streaming jobs that maintain one current row per customer or ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from adoptgauge.days import DayRange
from adoptgauge.frames import union_by_name
from adoptgauge.functions.text import parse_number
from adoptgauge.operators import registers
from adoptgauge.operators.curation import curate
from adoptgauge.operators.features import (
    COUNTERS,
    WINDOW_DAYS,
    extract_contributions,
    build_counter_sums,
    deduplicate_customers,
    build_features_from_totals,
)
from adoptgauge.operators.scoring import with_score
from adoptgauge.schemas import DATE, DOUBLE, INT, LONG, RAW_TABLES, TEXT, build_schema
from adoptgauge.sources import files
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.streaming.job import UpsertJob


class LiveScores(UpsertJob):
    """Update the score of each customer in a single-day snapshot as events arrive.

    The inputs are the raw channel events, trades, tickets and marketing events, in that order.
    The state is a few counters per customer. The snapshot is loaded into state once, in the first batch, so later
    batches reread neither old events nor the snapshot, and upsert only the customers whose counters changed.
    """

    output_mode = "update"
    schema = build_schema(
        customer_id=TEXT,
        pct_trades_digital_90d=DOUBLE,
        app_logins_30d=LONG,
        webinars_90d=LONG,
        pct_tickets_resolved_digital_90d=DOUBLE,
        score=INT,
        batch=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        statements: DataFrame,
        snapshot: DayRange,
    ) -> None:
        """Use the curated `customers` and `statements` rows for the `snapshot` day as the static lookup."""
        super().__init__(spark, folder)
        lookup_schema = build_schema(
            customer_id=TEXT, advice_flag=DOUBLE, electronic_statements=LONG, dt=DATE
        )
        self.lookup = DayPartitionedTable(spark, f"{self.folder}/lookup", lookup_schema)
        self.snapshot = snapshot
        self.customers = customers.filter(snapshot.covers())
        self.statements = statements.filter(snapshot.covers())

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self.lookup.finished(self.snapshot):
            self._store_lookup()
        return super().start(*streams, every=every)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        named_streams = zip(WINDOW_DAYS, streams, strict=True)
        contributions_df = union_by_name(
            extract_contributions(name, curate(df, RAW_TABLES[name]))
            for name, df in named_streams
        )
        snapshot_df = files.read_file_stream(
            self.spark, self.lookup.root, self.lookup.schema
        ).drop("dt")
        score_inputs_df = union_by_name(
            [contributions_df.drop("notional_sum", "notional_count"), snapshot_df]
        )
        return score_inputs_df.groupBy("customer_id").agg(
            *build_counter_sums(score_inputs_df),
            F.max("advice_flag").alias("advice_flag"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        missing_counter_exprs = [
            f"bigint(NULL) AS {name}"
            for name in COUNTERS
            if name not in batch_df.columns
        ]
        snapshot_columns = {
            "has_robo_advice": col("advice_flag").cast("string"),
            "dt": lit(self.snapshot.first),
        }
        known_customers_df = batch_df.dropna(subset="advice_flag").withColumns(
            snapshot_columns
        )
        return with_score(
            build_features_from_totals(
                known_customers_df.selectExpr(
                    "*", *missing_counter_exprs, f"bigint({batch_id}) AS batch"
                )
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            *[max_by(name, "batch").alias(name) for name in self.schema.names[1:]]
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _store_lookup(self) -> None:
        """Write one row per snapshot customer. A non-null `advice_flag` distinguishes them from unknown customers."""
        contributions_df = extract_contributions("statements", self.statements, "dt")
        totals_df = contributions_df.groupBy("customer_id", "dt").agg(
            *build_counter_sums(contributions_df)
        )
        advice_flag = coalesce(parse_number("has_robo_advice"), lit(0.0))
        customers_df = deduplicate_customers(self.customers).withColumn(
            "advice_flag", advice_flag
        )
        self.lookup.write(
            customers_df.join(totals_df, ["customer_id", "dt"], "left"), self.snapshot
        )


class CurrentTickets(UpsertJob):
    """Maintain one current row per support ticket from raw open and resolve events, which may arrive out of order."""

    schema = registers.TICKETS_SCHEMA

    def prepare(self, tickets_df: DataFrame) -> DataFrame:
        return registers.build_ticket_updates(tickets_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return registers.deduplicate_tickets(df)

    def result(self) -> DataFrame:
        return registers.parse_tickets(self.table.read())
