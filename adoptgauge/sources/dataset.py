"""Full-history tables for reporting: the seven raw tables and the state persisted by pipeline runs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adoptgauge import schemas
from adoptgauge.errors import MissingInputError
from adoptgauge.sources import files
from adoptgauge.sources.store import Store


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open the dataset in `folder`, detecting whether it is an archive or a store."""
    folder = str(folder).rstrip("/")
    if files.exists(spark, f"{folder}/*.parquet"):
        return ArchiveDataset(spark, folder)
    if files.exists(spark, folder):
        return StoreDataset(Store(spark, folder))
    raise MissingInputError(f"there is no folder {folder}")


class Dataset(ABC):
    """Input tables for the built-in queries. Day column filters are pushed down to the scan in both layouts."""

    spark: SparkSession

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Read a raw table as delivered: string columns plus `ingest_date`."""

    def raw_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given raw tables, keyed by name."""
        return {name: self.raw(name) for name in names}

    @abstractmethod
    def features(self) -> DataFrame:
        """Read the features for all days."""

    @abstractmethod
    def segments(self) -> DataFrame:
        """Read the published scores and segments for all days."""

    @abstractmethod
    def segment_parts(self) -> DataFrame:
        """Read the published segments with each row's part file number and the part count for its day."""

    @abstractmethod
    def models(self) -> DataFrame:
        """Read the stored models, one row per model."""

    @abstractmethod
    def metric_points(self) -> DataFrame:
        """Read the monitoring metric points for all runs."""


class ArchiveDataset(Dataset):
    """A dataset that stores each full table as `<name>.parquet`, such as an export from another system."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return self._read(name, schemas.RAW_TABLES[name].delivered)

    def features(self) -> DataFrame:
        return self._read("feature_history", schemas.FEATURES)

    def segments(self) -> DataFrame:
        return self._read("segment_history", schemas.SEGMENTS)

    def segment_parts(self) -> DataFrame:
        return self._read("segment_parts", schemas.SEGMENT_PARTS)

    def models(self) -> DataFrame:
        return self._read("segment_models", schemas.MODELS)

    def metric_points(self) -> DataFrame:
        return self._read("metric_points", schemas.METRIC_POINTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


class StoreDataset(Dataset):
    """A dataset backed by a store's committed partitions and the raw files in its own landing directory."""

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return self.store.landing.read_all(schemas.RAW_TABLES[name])

    def features(self) -> DataFrame:
        return self.store.features.read()

    def segments(self) -> DataFrame:
        return self.store.segments.read()

    def segment_parts(self) -> DataFrame:
        return self.segments().selectExpr("*", "1 AS part_no", "1 AS n_parts")

    def models(self) -> DataFrame:
        return self.store.models.read()

    def metric_points(self) -> DataFrame:
        return self.store.metrics.read()
