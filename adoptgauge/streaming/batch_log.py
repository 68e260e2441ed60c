"""An append-only Parquet sink with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from adoptgauge.schemas import LONG
from adoptgauge.sources import files


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned as `<day_column>=<day>/batch=<id>`. A replayed batch overwrites its own partitions."""

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        output_df = df.selectExpr(*self.schema.names, f"{batch_id} AS batch").hint(
            "rebalance", self.day_column
        )
        files.overwrite_partitions(output_df, self.root, [self.day_column, "batch"])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for `days` (default all), with the batch ID in the `batch` column."""
        partition_days = files.list_partition_days(
            self.spark, self.root, self.day_column, days
        )
        folders = [f"{self.root}/{self.day_column}={day}" for day in partition_days]
        schema = StructType([*self.schema, StructField("batch", LONG)])
        return files.read_folders(self.spark, folders, schema, basePath=self.root)
