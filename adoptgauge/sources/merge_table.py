"""A keyed Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adoptgauge.sources import files

DEFAULT_MAX_CHANGES = 16

# Compaction skips an older part while it is more than this many times the total size of the newer parts.
COMPACTION_RATIO = 2


class Part(NamedTuple):
    """A folder containing the combined rows of versions `first` through `last`."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table stored in folders named by version range, `<first>-<last>`.

    `combine` reduces rows of the table's schema to one row per key, and must be commutative and
    associative. A merge only appends a folder, so an interrupted merge leaves the table unchanged, and
    its cost scales with the changes rather than the table size. Reads combine the base folder with at
    most `max_changes` delta folders; to stay within that limit, a merge compacts the newest folders
    with its own rows. Use 0 when most keys change in every merge, so there is only ever one active folder.
    """

    spark: SparkSession
    root: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = DEFAULT_MAX_CHANGES

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_parts = self._live()
        return (
            self._combined(self._rows(active_parts))
            if len(active_parts) > 1
            else self._rows(active_parts)
        )

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 before the first merge."""
        return max((part.last for part in self._finished()), default=-1)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> bool:
        """Upsert rows. Skip the write and return False if the table has already reached `version`."""
        active_parts = self._live()
        current_version = active_parts[-1].last if active_parts else -1
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return False
        df = changes_df.selectExpr(*self.schema.names)
        first_version = version
        if parts_to_compact := self._to_take_in(active_parts):
            df = df.unionByName(self._rows(parts_to_compact))
            first_version = parts_to_compact[0].first
        folder = f"{self.root}/{first_version:09d}-{version:09d}"
        self._combined(df).write.parquet(folder, mode="overwrite")
        files.create_files(self.spark, [f"{folder}/{files.SUCCESS_MARKER}"])
        return True

    def superseded_folders(self) -> list[str]:
        """List folders replaced by compaction. In-flight reads may need them, so a retention job handles deletion."""
        return sorted(part.folder for part in set(self._finished()) - set(self._live()))

    def _to_take_in(self, active_parts: list[Part]) -> list[Part]:
        """Select the newest parts for compaction once there are more than `max_changes`.

        Large older parts are skipped until the newer ones reach a comparable total size.
        """
        if len(active_parts) <= self.max_changes:
            return []
        sizes = [
            files.get_total_bytes(self.spark, part.folder) for part in active_parts
        ]
        start_index = self.max_changes // 2
        while start_index and sizes[start_index - 1] <= COMPACTION_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        return active_parts[start_index:]

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        return files.read_folders(
            self.spark, [part.folder for part in parts], self.schema
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).to(self.schema)

    def _finished(self) -> list[Part]:
        names = [
            path.split("/")[-2]
            for path in files.find(
                self.spark, f"{self.root}/*-*/{files.SUCCESS_MARKER}"
            )
        ]
        return [
            Part(*map(int, name.split("-")), f"{self.root}/{name}") for name in names
        ]

    def _live(self) -> list[Part]:
        """Return the parts not superseded by compaction, oldest first."""
        active_parts: list[Part] = []
        for part in sorted(self._finished(), key=lambda part: part.last):
            active_parts = [
                *(earlier for earlier in active_parts if earlier.last < part.first),
                part,
            ]
        return active_parts
