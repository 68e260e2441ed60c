"""Read and write daily CSV deliveries in the landing zone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_count
from pyspark.sql.types import StructType

from adoptgauge.days import DayRange
from adoptgauge.errors import DeliveryError
from adoptgauge.frames import create_small_df, union_by_name
from adoptgauge.schemas import MALFORMED_LINE, TEXT, RawTable
from adoptgauge.sources import files


@dataclass(frozen=True)
class Deliveries:
    """CSV files with headers under `root`. A table's daily delivery uses one of two layouts:

    * multiple files, `<table>/ingest_date=<day>/*.csv`;
    * a single file, `ingest_date=<day>/<table>.csv`.

    By default each line is one record, so Spark can split a file across tasks and an unescaped quote corrupts only
    its own row. If quoted fields contain line breaks, the sender enables multiline parsing with an empty marker
    file, `_line_breaks/<table>`. Multiline files are not splittable, so large deliveries should use multiple files.

    A line with too many or too few fields is malformed. These lines are dropped unless `malformed` is set, in which
    case they are returned in the `MALFORMED_LINE` column. Curation uses this to quarantine them.
    """

    spark: SparkSession
    root: str

    def read(
        self, table: RawTable, days: Iterable[date], malformed: bool = False
    ) -> DataFrame:
        """Read a table's rows for the given days as strings. Every day needs a file, even if it is header-only."""
        df, missing_days = self._read(table, days, malformed)
        if missing_days:
            missing_days_str = ", ".join(map(str, sorted(missing_days)))
            raise DeliveryError(
                f"no {table.name} file was delivered to {self.root} on {missing_days_str}"
            )
        return df

    def read_all(self, table: RawTable) -> DataFrame:
        """Read a table's rows for all delivered days."""
        days = [
            day
            for base_path, _ in self._layouts(table)
            for day in files.list_partition_days(self.spark, base_path, "ingest_date")
        ]
        return self._read(table, days, malformed=False)[0]

    def stream(
        self,
        table: RawTable,
        max_batch_bytes: int | None = None,
        malformed: bool = False,
    ) -> DataFrame:
        """Stream a table's files as they arrive, detecting the layout from existing deliveries.

        `max_batch_bytes` splits a backlog into several micro-batches, so a failure loses only the current batch.
        """
        rate_limit_options = (
            {"maxBytesPerTrigger": str(max_batch_bytes)} if max_batch_bytes else {}
        )
        for base_path, pattern in self._layouts(table):
            if files.exists(self.spark, f"{base_path}/ingest_date=*/{pattern}"):
                schema = _get_read_schema(table, malformed)
                options = (
                    self._options(table, base_path, pattern, malformed)
                    | rate_limit_options
                )
                return files.read_file_stream(
                    self.spark, f"{base_path}/ingest_date=*", schema, "csv", **options
                )
        raise DeliveryError(f"no {table.name} file was delivered to {self.root} yet")

    def land(self, table: RawTable, df: DataFrame, days: DayRange) -> None:
        """Write a table's rows for `days` to the landing zone from another source, e.g. to reprocess an archive."""
        base_path = f"{self.root}/{table.name}"
        observation = Observation()
        has_line_break = " OR ".join(
            f"contains({name}, '\\n') OR contains({name}, '\\r')"
            for name in table.columns
        )
        df = df.filter(days.covers("ingest_date")).selectExpr(*table.delivered.names)
        files.overwrite_partitions(
            df.observe(observation, expr(f"any({has_line_break}) AS broken")),
            base_path,
            ["ingest_date"],
            "csv",
        )
        if observation.get.get("broken"):
            self.declare_line_breaks(table)
        landed_days = set(
            files.list_partition_days(self.spark, base_path, "ingest_date")
        )
        header_paths = [
            f"{base_path}/ingest_date={day}/header.csv"
            for day in set(days) - landed_days
        ]
        files.create_files(self.spark, header_paths, ",".join(table.columns) + "\n")

    def declare_line_breaks(self, table: RawTable) -> None:
        """Enable multiline parsing for a table by writing its marker file on the sender's behalf."""
        files.create_files(self.spark, [self._declaration(table)])

    def _read(
        self, table: RawTable, days: Iterable[date], malformed: bool
    ) -> tuple[DataFrame, set[date]]:
        """Return the rows delivered on the given days and the set of days with no delivery."""
        missing_days, schema = set(days), _get_read_schema(table, malformed)
        dfs = []
        for base_path, pattern in self._layouts(table):
            paths_by_day = {
                day: f"{base_path}/ingest_date={day}" for day in sorted(missing_days)
            }
            delivered_days = [
                day
                for day, path in paths_by_day.items()
                if files.exists(self.spark, f"{path}/{pattern}", min_bytes=1)
            ]
            if delivered_days:
                paths = [paths_by_day[day] for day in delivered_days]
                options = self._options(table, base_path, pattern, malformed)
                if options["multiLine"] == "true":
                    self._require_closed_quotes(paths, pattern)
                dfs.append(
                    files.read_folders(self.spark, paths, schema, "csv", **options)
                )
                missing_days -= set(delivered_days)
        return (
            union_by_name(dfs or [create_small_df(self.spark, [], schema)]),
            missing_days,
        )

    def _require_closed_quotes(self, folders: list[str], pattern: str) -> None:
        """Raise on an unclosed quote, which in multiline mode would silently consume the rest of the file."""
        lines_df = self.spark.read.text(folders, pathGlobFilter=pattern)
        quote_counts_df = lines_df.groupBy("_metadata.file_path").agg(
            F.sum(regexp_count("value", lit('"'))).alias("n")
        )
        if unbalanced_files := quote_counts_df.filter("n % 2 = 1").take(1):
            raise DeliveryError(
                f"{unbalanced_files[0].file_path} has a quote that never closes"
            )

    def _declaration(self, table: RawTable) -> str:
        return f"{self.root}/_line_breaks/{table.name}"

    def _layouts(self, table: RawTable) -> list[tuple[str, str]]:
        """Return the partition base path and file glob for each supported layout."""
        return [
            (f"{self.root}/{table.name}", "*.csv"),
            (self.root, f"{table.name}.csv"),
        ]

    def _options(
        self, table: RawTable, base_path: str, pattern: str, malformed: bool
    ) -> dict[str, str]:
        is_multiline = files.exists(self.spark, self._declaration(table))
        return {
            "basePath": base_path,
            "pathGlobFilter": pattern,
            "multiLine": str(is_multiline).lower(),
            "unescapedQuoteHandling": (
                "RAISE_ERROR" if is_multiline else "STOP_AT_DELIMITER"
            ),
            "mode": "PERMISSIVE" if malformed else "DROPMALFORMED",
            "columnNameOfCorruptRecord": MALFORMED_LINE,
            # Spark validates a line's field count only when it parses every column.
            "columnPruning": "false",
        }


@contextmanager
def format_errors(name: str, columns: Sequence[str]) -> Iterator[None]:
    """Re-raise CSV header and quote errors from Spark tasks as `DeliveryError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        message = str(error)
        file_path = "".join(
            re.findall(r"(?:CSV file:|reading file) (\S+)", message)[:1]
        )
        if "CSV header" in message:
            raise DeliveryError(
                f"{name} must have the header {','.join(columns)}: {file_path}"
            ) from error
        if "Unescaped quote" in message:
            raise DeliveryError(f"{name} has a stray quote: {file_path}") from error
        raise


def _get_read_schema(table: RawTable, malformed: bool) -> StructType:
    return table.delivered.add(MALFORMED_LINE, TEXT) if malformed else table.delivered
