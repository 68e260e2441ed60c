"""The log table for monitoring metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from adoptgauge.schemas import METRIC_POINTS
from adoptgauge.sources import files


@dataclass(frozen=True)
class MetricLog:
    """Metric points partitioned as `as_of=<day>/emission=<id>`.

    An emission ID identifies what was measured. Writing the same emission again overwrites its partition, so
    retries are idempotent, while a new measurement for the same day is appended alongside the earlier ones.
    """

    spark: SparkSession
    root: str

    def append(self, points_df: DataFrame, emission_ids: Mapping[date, str]) -> None:
        """Timestamp the points (as_of, name, value, unit, dims) and write them under each day's emission ID."""
        self.append_stamped(
            points_df.withColumn("emitted_at", current_timestamp()), emission_ids
        )

    def append_stamped(
        self, points_df: DataFrame, emission_ids: Mapping[date, str]
    ) -> None:
        """Append points that already have an `emitted_at` timestamp."""
        map_entries = ", ".join(
            f"DATE'{day}', '{emission_id}'" for day, emission_id in emission_ids.items()
        )
        df = points_df.selectExpr(
            *METRIC_POINTS.names, f"map({map_entries})[as_of] AS emission"
        )
        if len(emission_ids) > 1:
            df = df.hint("rebalance", "as_of")
        files.overwrite_partitions(df, self.root, ["as_of", "emission"])
        files.create_files(
            self.spark,
            [
                self._marker(day, emission_id)
                for day, emission_id in emission_ids.items()
            ],
        )

    def emissions(
        self, days: Iterable[date] | None = None
    ) -> dict[tuple[date, str], int]:
        """Return emission completion times in milliseconds for `days` (default all), keyed by (day, emission ID)."""
        return {
            (
                files.parse_partition_day(path, "as_of"),
                path.split("/")[-2].removeprefix("emission="),
            ): completed_at
            for path, completed_at in files.get_modification_times(
                self.spark, self._marker(files.build_day_glob(days), "*")
            ).items()
        }

    def finished_at(self) -> dict[date, int]:
        """Map each day that has points to the completion time of its latest emission."""
        return dict(
            sorted(
                (day, completed_at)
                for (day, _), completed_at in self.emissions().items()
            )
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the points from completed emissions for `days` (default all)."""
        folders = [
            path.rsplit("/", 1)[0]
            for path in files.find(
                self.spark, self._marker(files.build_day_glob(days), "*")
            )
        ]
        return files.read_folders(
            self.spark, folders, METRIC_POINTS, basePath=self.root
        )

    def _marker(self, day: date | str, emission_id: str) -> str:
        return f"{self.root}/as_of={day}/emission={emission_id}/{files.SUCCESS_MARKER}"
