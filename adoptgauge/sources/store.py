"""Storage layout for all job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptgauge import schemas
from adoptgauge.sources.day_table import DayPartitionedTable, PublishedTable
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.metric_log import MetricLog

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


class Store:
    """The tables under a shared root. Pipeline stages exchange data only through these tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = Deliveries(spark, self.path("landing"))
        self.activity = DayPartitionedTable(
            spark, self.path("activity"), schemas.ACTIVITY
        )
        self.event_counts = DayPartitionedTable(
            spark, self.path("event_counts"), schemas.EVENT_COUNTS
        )
        self.late_counts = DayPartitionedTable(
            spark, self.path("late_counts"), schemas.EVENT_COUNTS
        )
        self.features = DayPartitionedTable(
            spark, self.path("features"), schemas.FEATURES
        )
        self.scores = PublishedTable(spark, self.path("scores"), schemas.SCORES)
        self.rescored = DayPartitionedTable(
            spark, self.path("rescored"), schemas.SCORES
        )
        self.restatements = DayPartitionedTable(
            spark, self.path("restatements"), schemas.RESTATEMENTS
        )
        self.models = DayPartitionedTable(
            spark, self.path("models"), schemas.MODELS, "as_of"
        )
        self.training_records = DayPartitionedTable(
            spark, self.path("training_records"), schemas.TRAINING_RECORDS, "as_of"
        )
        self.assignments = DayPartitionedTable(
            spark, self.path("assignments"), schemas.ASSIGNMENTS
        )
        self.segments = PublishedTable(spark, self.path("segments"), schemas.SEGMENTS)
        self.segment_changes = DayPartitionedTable(
            spark, self.path("segment_changes"), schemas.SEGMENT_CHANGES
        )
        self.metrics = MetricLog(spark, self.path("metrics"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def curated_root(self, table_name: str) -> str:
        """Return the parent folder of a raw table's accepted and quarantined partitions."""
        return self.path(f"curated/{table_name}")

    def curated(self, table_name: str, outcome: str = ACCEPTED) -> DayPartitionedTable:
        """Return the curated table for a raw table, or its quarantine table if `outcome` is `QUARANTINED`."""
        table = schemas.RAW_TABLES[table_name]
        schema = table.quarantined if outcome == QUARANTINED else table.curated
        return DayPartitionedTable(
            self.spark, f"{self.curated_root(table_name)}/outcome={outcome}", schema
        )

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a full-refresh Parquet table and return the stored rows."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))
