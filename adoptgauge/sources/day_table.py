"""Day-partitioned tables whose partitions become visible only once they are committed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adoptgauge.days import build_days_filter
from adoptgauge.errors import MissingInputError
from adoptgauge.frames import create_small_df, union_by_name
from adoptgauge.sources import files


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table stored in `<root>/<day_column>=YYYY-MM-DD` partition directories.

    A partition is committed once it contains the success marker, which is written last. Reads target
    explicit partition paths, so their cost does not grow with the table's history.
    """

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str = "dt"
    file_format: str = "parquet"

    def folder(self, day: date | str) -> str:
        return f"{self.root}/{self.day_column}={day}"

    def present(self, days: Iterable[date] | None = None) -> list[date]:
        """Return the sorted subset of `days` (default: all) with a partition directory, committed or not."""
        return files.list_partition_days(self.spark, self.root, self.day_column, days)

    def finished(self, days: Iterable[date] | None = None) -> list[date]:
        """Return the sorted subset of `days` (default: all) with a committed partition."""
        marker_paths = files.find(self.spark, self._marker(files.build_day_glob(days)))
        return sorted(
            files.parse_partition_day(path, self.day_column) for path in marker_paths
        )

    def finished_at(self, days: Iterable[date] | None = None) -> dict[date, int]:
        """Map each committed day in `days` (default: all) to its commit time in milliseconds."""
        marker_mtimes = files.get_modification_times(
            self.spark, self._marker(files.build_day_glob(days))
        )
        return {
            files.parse_partition_day(path, self.day_column): mtime
            for path, mtime in marker_mtimes.items()
        }

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all), skipping any that are missing or uncommitted."""
        return self._load(self.finished(days))

    def require(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days`, raising `MissingInputError` if any is missing or uncommitted."""
        required_days = set(days)
        if missing_days := sorted(
            required_days.difference(self.finished(required_days))
        ):
            raise MissingInputError(
                f"{self.root} has no finished day {', '.join(map(str, missing_days))}"
            )
        return self._load(sorted(required_days))

    def read_present(self) -> DataFrame:
        """Read all existing partitions, for tables produced by tools that do not write success markers."""
        if not (days := self.present()):
            raise MissingInputError(f"{self.root} has no day folders")
        return self._load(days)

    def write(
        self, df: DataFrame, days: Collection[date] | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the partitions for `days` (default: the days present in `df`).

        Multi-day writes are rebalanced by day, splitting large days; otherwise every task would write a small
        file to every partition. Set `regroup=False` for data read directly from day partitions or deliveries.
        """
        df = df.selectExpr(*self.schema.names)
        if days is not None:
            df = df.filter(build_days_filter(days, self.day_column))
        if regroup and (days is None or len(days) > 1):
            df = df.hint("rebalance", self.day_column)
        with self.replacing(days):
            files.overwrite_partitions(
                df, self.root, [self.day_column], self.file_format
            )

    @contextmanager
    def replacing(self, days: Collection[date] | None = None) -> Iterator[None]:
        """Commit the partitions overwritten inside this block, and commit the rest of `days` as empty.

        Overwritten partitions have no success marker. Neither do partitions left by an interrupted write,
        but those can be told apart by their unchanged file listing.
        """
        stale_files = {day: self._contents(day) for day in self._unfinished(days)}
        yield
        written_days = {
            d
            for d in self._unfinished(days)
            if d not in stale_files or self._contents(d) != stale_files[d]
        }
        empty_days = set(days or ()) - written_days
        for day in filter(
            self._contents, self.present(empty_days) if empty_days else ()
        ):
            self.discard(day)
        # Commit a run's days in date order: a partition committed before the previous day's is treated as stale.
        marker_paths = [self._marker(day) for day in sorted(written_days | empty_days)]
        for batch in (
            [marker_paths] if days is None else [[path] for path in marker_paths]
        ):
            files.create_files(self.spark, batch)

    def discard(self, day: date) -> None:
        """Truncate a day's partition and leave it uncommitted."""
        options = {
            **files.get_write_options(self.file_format),
            **files.NO_SUCCESS_MARKER_OPTIONS,
        }
        empty_df = create_small_df(self.spark, [], self.schema).drop(self.day_column)
        empty_df.write.save(self.folder(day), self.file_format, "overwrite", **options)

    def _marker(self, day: date | str) -> str:
        return f"{self.folder(day)}/{files.SUCCESS_MARKER}"

    def _unfinished(self, days: Collection[date] | None) -> set[date]:
        existing_days = self.present(days)
        return (
            set(existing_days).difference(self.finished(days))
            if existing_days
            else set()
        )

    def _contents(self, day: date) -> set[str]:
        return set(files.find(self.spark, f"{self.folder(day)}/[^_.]*"))

    def _load(self, days: list[date]) -> DataFrame:
        return self._scan(days, self.file_format)

    def _scan(self, days: list[date], file_format: str) -> DataFrame:
        """Recursively read all files of the given format in the partitions for `days`."""
        paths = [self.folder(day) for day in days]
        glob_options = {"pathGlobFilter": f"*.{file_format}"}
        if not days or not files.exists(
            self.spark, f"{self.folder(files.build_day_glob(days))}/*/*"
        ):
            return files.read_folders(
                self.spark,
                paths,
                self.schema,
                file_format,
                basePath=self.root,
                **glob_options,
            )
        # Partition discovery rejects inconsistent directory depths, so parse the day from each file path instead.
        data_schema = StructType(
            [field for field in self.schema if field.name != self.day_column]
        )
        reader = (
            self.spark.read.format(file_format)
            .schema(data_schema)
            .options(**files.get_read_options(file_format))
        )
        df = reader.load(paths, recursiveFileLookup=True, **glob_options)
        return df.withColumn(
            self.day_column, files.input_file_day(self.day_column)
        ).selectExpr(*self.schema.names)


@dataclass(frozen=True)
class PublishedTable(DayPartitionedTable):
    """A day-partitioned table shared with other tools, written as CSV with a header.

    Reads detect the format per partition: CSV files if there are any, otherwise all Parquet files under it.
    """

    file_format: str = "csv"

    def discover(self) -> tuple[DataFrame, dict[date, str]]:
        """Return the data and detected format of every partition, including those without a success marker."""
        return self._load_found(self.present())

    def _load(self, days: list[date]) -> DataFrame:
        return self._load_found(days)[0]

    def _load_found(self, days: list[date]) -> tuple[DataFrame, dict[date, str]]:
        dfs: list[DataFrame] = []
        format_by_day: dict[date, str] = {}
        for file_format in ("csv", "parquet"):
            df = self._scan(
                [day for day in days if day not in format_by_day], file_format
            )
            dfs.append(df)
            format_by_day |= {
                files.parse_partition_day(path, self.day_column): file_format
                for path in df.inputFiles()
            }
            if len(format_by_day) == len(days):
                break
        return union_by_name(dfs), format_by_day
