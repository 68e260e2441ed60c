"""SQL access to the published files: two external tables and one view."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from adoptgauge.errors import InvalidSettingError
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.files import CSV_DIALECT, qualify_path
from adoptgauge.sources.store import Store

EXTRACT_NAME = "segments_extract"


@dataclass(frozen=True)
class Catalog:
    """A SQL database that exposes one store's scores and segments."""

    store: Store
    database: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", self.database, re.ASCII):
            raise InvalidSettingError(f"{self.database!r} is not a plain database name")

    @property
    def scores_table(self) -> str:
        return f"{self.database}.daily_scores"

    @property
    def segments_table(self) -> str:
        return f"{self.database}.daily_segments"

    @property
    def segments_view(self) -> str:
        return f"{self.database}.customer_segments"

    def serve_scores(self) -> None:
        """Create the scores table if it does not exist, and register all committed partitions."""
        self._serve(self.scores_table, self.store.scores)

    def serve_segments(self) -> None:
        """Create the segments table and its view, and register all committed partitions."""
        self._serve(self.segments_table, self.store.segments)
        self.store.spark.sql(
            f"CREATE OR REPLACE VIEW {self.segments_view} AS "
            f"SELECT customer_id, score, segment, dt FROM {self.segments_table}"
        )

    def export_segments(self) -> DataFrame:
        """Export the full view as typed Parquet for import-based BI tools, and return the extract."""
        return self.store.save_report(
            EXTRACT_NAME, self.store.spark.table(self.segments_view)
        )

    def preview_segments(self, n_rows: int) -> DataFrame:
        """Return the view's first rows with a non-null customer ID, latest day first, pruning unneeded partitions."""
        spark = self.store.spark
        days = self.store.segments.finished()
        query = f"SELECT * FROM {self.segments_view} WHERE customer_id IS NOT NULL"
        n_days = 1
        while n_days < len(days):
            pruned_query = f"{query} AND dt >= '{days[-n_days]}'"
            if len(spark.sql(pruned_query).take(n_rows)) == n_rows:
                query = pruned_query
                break
            n_days *= 2
        return spark.sql(
            f"{query} ORDER BY dt DESC, customer_id, score DESC NULLS LAST, segment LIMIT {n_rows:d}"
        )

    def _serve(self, table_name: str, table: DayPartitionedTable) -> None:
        spark = self.store.spark
        columns_ddl = ", ".join(
            f"{f.name} {f.dataType.simpleString()}"
            for f in table.schema
            if f.name != "dt"
        )
        options_ddl = ", ".join(
            f"{key} {_quote_sql_string(value)}" for key, value in CSV_DIALECT.items()
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.store.path('catalog'))}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, dt string) USING csv OPTIONS ({options_ddl}) "
            f"PARTITIONED BY (dt) LOCATION {_quote_sql_string(table.root)}"
        )
        location = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }["Location"]
        if qualify_path(spark, location) != qualify_path(spark, table.root):
            raise InvalidSettingError(
                f"{table_name} already serves {location}; give this store a database of its own"
            )
        # Add partitions explicitly, because partition recovery would also pick up partially written directories.
        if partition_specs := " ".join(
            f"PARTITION (dt = '{day}')" for day in table.finished()
        ):
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        spark.catalog.refreshTable(table_name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
