"""Erase customers from all day partitions, the registers and the extract.

Overwriting a folder is not atomic, so the retained rows are first written to a staging copy. If an interruption leaves
a folder partially written, rerunning the erasure restores it from that copy. The copy is cleared after the overwrite.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from adoptgauge.frames import (
    cached,
    max_row_per_key,
    run_in_parallel,
    create_small_df,
    union_by_name,
)
from adoptgauge.functions.text import is_present
from adoptgauge.operators.periods import collect_distinct_days
from adoptgauge.plans import upkeep
from adoptgauge.schemas import DATE, LONG, RAW_TABLES, TEXT, build_schema
from adoptgauge.sources import files
from adoptgauge.sources.catalog import EXTRACT_NAME
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.merge_table import MergeTable
from adoptgauge.sources.store import ACCEPTED, QUARANTINED, Store

COUNT_COLUMNS = ("rows_before", "rows_erased", "customers_erased", "rows_after")
AUDIT_RECORD_SCHEMA = build_schema(
    table_name=TEXT, dt=DATE, **dict.fromkeys(COUNT_COLUMNS, LONG)
)

# Store folders that contain no customer identifiers.
ANONYMOUS_TABLES = (
    "alarms",
    "catalog",
    "erasures",
    "latest_points",
    "metrics",
    "models",
    "training_records",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _DayTableTarget:
    """A day-partitioned table with customer rows, its name in the audit record, and its staging path (`spare`)."""

    name: str
    table: DayPartitionedTable
    spare: str

    def customers(self) -> DataFrame | None:
        """Return `customer_id` and `dt` for every stored row, or None if there are no partitions."""
        columns = ("customer_id", f"{self.table.day_column} AS dt")
        return (
            self.table.read_present().selectExpr(*columns)
            if self.table.present()
            else None
        )

    def recover(self) -> None:
        """Restore partitions left incomplete by an interrupted erasure."""
        if files.exists(self.table.spark, f"{self.spare}/{files.SUCCESS_MARKER}"):
            if staged_days := collect_distinct_days(
                self._copy().selectExpr(f"{self.table.day_column} AS dt")
            ):
                self._put_back(
                    sorted(
                        set(staged_days).difference(self.table.finished(staged_days))
                    )
                )

    def erase(self, ids_df: DataFrame, days: Sequence[date]) -> None:
        """Rewrite these partitions without the given IDs. Incomplete partitions from interrupted writes are cleared."""
        completed_days = self.table.finished(days)
        for day in set(days).difference(completed_days):
            self.table.discard(day)
        self.table.require(completed_days).join(
            ids_df, "customer_id", "left_anti"
        ).write.parquet(self.spare, mode="overwrite")
        files.create_files(self.table.spark, [f"{self.spare}/{files.SUCCESS_MARKER}"])
        self._put_back(completed_days)

    def _copy(self) -> DataFrame:
        return files.read_folders(self.table.spark, [self.spare], self.table.schema)

    def _put_back(self, days: Sequence[date]) -> None:
        if days:
            self.table.write(self._copy(), days)
        create_small_df(self.table.spark, [], self.table.schema).write.parquet(
            self.spare, mode="overwrite"
        )


@dataclass(frozen=True)
class _FolderTarget:
    """Like `_DayTableTarget`, for a Parquet folder that is not partitioned by day, such as one merge of a register."""

    name: str
    spark: SparkSession
    folder: str
    spare: str

    def customers(self) -> DataFrame | None:
        """Return `customer_id` and a null `dt` for every stored row, or None if there are no files."""
        if not files.exists(self.spark, f"{self.folder}/*.parquet"):
            return None
        return self.spark.read.parquet(self.folder).selectExpr(
            "customer_id", "date(NULL) AS dt"
        )

    def recover(self) -> None:
        """Restore the folder if an interrupted erasure left it incomplete."""
        if self._is_finished(self.spare):
            if not self._is_finished(self.folder):
                self._replace(self.folder, self.spark.read.parquet(self.spare))
            self._empty(self.spare)

    def erase(self, ids_df: DataFrame, days: Sequence[None]) -> None:
        """Rewrite the folder without the given IDs. An incomplete folder from an interrupted write is cleared."""
        if not self._is_finished(self.folder):
            self._empty(self.folder)
            return
        df = self.spark.read.parquet(self.folder)
        self._replace(
            self.spare, df.join(ids_df, "customer_id", "left_anti").select(df.columns)
        )
        self._replace(self.folder, self.spark.read.parquet(self.spare))
        self._empty(self.spare)

    def _is_finished(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/{files.SUCCESS_MARKER}")

    def _replace(self, folder: str, df: DataFrame) -> None:
        df.write.parquet(folder, mode="overwrite")
        files.create_files(self.spark, [f"{folder}/{files.SUCCESS_MARKER}"])

    def _empty(self, folder: str) -> None:
        empty_df = create_small_df(self.spark, [], build_schema(customer_id=TEXT))
        empty_df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
            folder, mode="overwrite"
        )


def erase_customers(store: Store, ids_df: DataFrame) -> DataFrame:
    """Delete all rows for the given `customer_id`s from the store's tables, and return the stored audit record.

    Folders with no matching rows are not rewritten. The audit record has row counts per table and day, and no IDs.
    The extract and the registers have a null day, and a register's counts include its superseded folders. The record
    is keyed by a digest of the IDs, so a rerun with the same IDs either resumes that erasure or is a no-op.
    Complete an interrupted erasure before any other job writes to the store.

    Source files, streams and any other folders must be erased by their owners. They are listed in a warning.
    """
    targets = _list_erasure_targets(store)
    run_in_parallel(store.spark, [target.recover for target in targets])
    with cached(
        ids_df.filter(is_present("customer_id")).select("customer_id").distinct()
    ) as distinct_ids_df:
        digest = distinct_ids_df.agg(
            expr("hex(coalesce(bit_xor(xxhash64(customer_id)), 0))")
        ).first()[0]
        audit_table = MergeTable(
            store.spark,
            store.path(f"erasures/records/{digest}"),
            AUDIT_RECORD_SCHEMA,
            _deduplicate_audit_records,
            max_changes=0,
        )
        counts = _count_rows_to_erase(targets, distinct_ids_df).collect()
        if audit_table.version() < 0 or any(row.rows_erased for row in counts):
            audit_table.merge(
                create_small_df(
                    store.spark,
                    [row[: len(AUDIT_RECORD_SCHEMA)] for row in counts],
                    AUDIT_RECORD_SCHEMA,
                )
            )
        affected = [
            (target, [row.dt for row in counts if target.spare in row.holders])
            for target in targets
        ]
        run_in_parallel(
            store.spark,
            [
                partial(target.erase, distinct_ids_df, days)
                for target, days in affected
                if days
            ],
        )

    covered_folders = {
        "curated",
        *ANONYMOUS_TABLES,
        *(target.name for target in targets),
    }
    if skipped_folders := sorted(
        {path.rsplit("/", 1)[-1] for path in files.find(store.spark, store.path("*"))}
        - covered_folders
    ):
        log.warning(
            "these folders of %s may still hold erased customers: %s",
            store.root,
            ", ".join(skipped_folders),
        )
    return audit_table.read()


def _list_erasure_targets(store: Store) -> list[_DayTableTarget | _FolderTarget]:
    def get_relative_path(folder: str) -> str:
        return folder.removeprefix(f"{store.root}/")

    def get_staging_path(path: str) -> str:
        return store.path(f"erasures/kept/{path}")

    tables = [
        (name, store.curated(name, outcome))
        for name in RAW_TABLES
        for outcome in (ACCEPTED, QUARANTINED)
    ]
    tables += [
        (name, table)
        for name, table in vars(store).items()
        if isinstance(table, DayPartitionedTable)
    ]
    tables.append(("trades_without_order", upkeep.trades_without_order(store)))
    table_targets = [
        _DayTableTarget(name, table, get_staging_path(get_relative_path(table.root)))
        for name, table in tables
    ]

    paths = {EXTRACT_NAME}
    for register in (
        upkeep.segment_register,
        upkeep.customer_register,
        upkeep.order_register,
    ):
        name = get_relative_path(register(store).root)
        # If an erasure was interrupted while overwriting a folder, only its staging copy may exist.
        merge_folders = [
            folder
            for resolve in (store.path, get_staging_path)
            for folder in files.find(store.spark, f"{resolve(name)}/*-*")
        ]
        paths.update(f"{name}/{folder.rsplit('/', 1)[-1]}" for folder in merge_folders)
    folder_targets = [
        _FolderTarget(
            path.split("/")[0], store.spark, store.path(path), get_staging_path(path)
        )
        for path in sorted(paths)
    ]
    return [
        target for target in table_targets if "customer_id" in target.table.schema.names
    ] + folder_targets


def _count_rows_to_erase(
    targets: Sequence[_DayTableTarget | _FolderTarget], ids_df: DataFrame
) -> DataFrame:
    """Return the `AUDIT_RECORD_SCHEMA` counts per table and day, with the affected targets' staging paths in `holders`."""
    group_columns = ("customer_id", "dt", "table_name", "holder")
    dfs = [
        create_small_df(
            ids_df.sparkSession,
            [],
            build_schema(customer_id=TEXT, dt=DATE, table_name=TEXT, holder=TEXT),
        )
    ]
    for target in targets:
        if (customers_df := target.customers()) is not None:
            dfs.append(
                customers_df.withColumns(
                    {"table_name": lit(target.name), "holder": lit(target.spare)}
                )
            )
    counts_df = (
        union_by_name(dfs)
        .groupBy(*group_columns)
        .count()
        .join(ids_df.withColumn("listed", lit(True)), "customer_id", "left")
    )
    return counts_df.groupBy("table_name", "dt").agg(
        expr("sum(count) AS rows_before"),
        expr("sum(if(listed, count, 0)) AS rows_erased"),
        expr("count(DISTINCT if(listed, customer_id, NULL)) AS customers_erased"),
        expr("sum(if(listed, 0, count)) AS rows_after"),
        expr("collect_set(if(listed, holder, NULL)) AS holders"),
    )


def _deduplicate_audit_records(records: DataFrame) -> DataFrame:
    """Keep the record with the most erased rows per table and day, since a retry cannot count rows already erased."""
    return max_row_per_key(
        records,
        ["table_name", "dt"],
        ["rows_erased", "rows_before", "customers_erased", "rows_after"],
    )
