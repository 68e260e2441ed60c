"""Base classes for streaming jobs with an output folder, a checkpoint and an idempotent sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adoptgauge.session import session_settings
from adoptgauge.sources.merge_table import DEFAULT_MAX_CHANGES, MergeTable


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables share a folder, so they are retained or deleted together.

    After a restart, Spark may replay a micro-batch with the same batch ID, so `absorb` must be
    idempotent.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        It processes all available data and stops, unless `every` sets a trigger interval such as '1 minute'.
        """
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return self.run(writer.foreachBatch(self.absorb), every)

    def run(self, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
        """Start a query using this job's checkpoint. The query keeps a copy of the session settings from startup."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, self.settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Put filters and projections here so they are pushed down to the scan."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a keyed table. The table version is the number of batches processed."""

    schema: StructType
    max_changes = DEFAULT_MAX_CHANGES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark, f"{self.folder}/table", self.schema, self.combine, self.max_changes
        )

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows of the table to one per key."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version() > batch_id:
            # This batch is already merged, but Spark commits its state only when the rows are consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.table.merge(self.changes(batch_df, batch_id), version=batch_id + 1)

    def result(self) -> DataFrame:
        return self.table.read()
