"""File utilities for any Spark-supported file system, and the library's shared CSV dialect."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from adoptgauge.frames import create_small_df

SUCCESS_MARKER = "_SUCCESS"
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
ANY_DAY_GLOB = "????-??-??"
HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
MAX_CONCURRENT_FILES = 8

# RFC 4180 with a header. Whitespace and line breaks are preserved, and every file's header is validated.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}

# Cap the rows per output file, because multiline CSV is not splittable and each file is read by a single task.
CSV_ROWS_PER_FILE = 2_000_000


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for 'csv' or 'parquet'."""
    return dict(CSV_DIALECT) if file_format == "csv" else {}


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for 'csv' or 'parquet'."""
    return (
        {**CSV_DIALECT, "maxRecordsPerFile": str(CSV_ROWS_PER_FILE)}
        if file_format == "csv"
        else {}
    )


def build_day_glob(days: Iterable[date] | None) -> str:
    """Build a glob pattern matching the given days, or any day if `days` is None."""
    return ANY_DAY_GLOB if days is None else "{" + ",".join(map(str, days)) + "}"


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern. They are fetched as one string to avoid a Py4J call per path."""
    if not (statuses := _glob_status(spark, pattern)):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its modification time in milliseconds."""
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in _glob_status(spark, pattern)
    }


def exists(spark: SparkSession, pattern: str, min_bytes: int = 0) -> bool:
    """Return whether any path matching a glob pattern has a size of at least `min_bytes`."""
    return any(status.getLen() >= min_bytes for status in _glob_status(spark, pattern))


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    path = _get_java_class(spark, HADOOP_PATH_CLASS)(folder)
    return _get_file_system(spark, path).getContentSummary(path).getLength()


def list_partition_days(
    spark: SparkSession, root: str, column: str, days: Iterable[date] | None = None
) -> list[date]:
    """Return the sorted days that have a `<root>/<column>=YYYY-MM-DD` partition, optionally limited to `days`."""
    return sorted(
        parse_partition_day(path, column)
        for path in find(spark, f"{root}/{column}={build_day_glob(days)}")
    )


def create_files(spark: SparkSession, paths: Sequence[str], text: str = "") -> None:
    """Create small files containing `text`, along with their parent folders. All paths must share a file system."""
    if not paths:
        return
    path_class = _get_java_class(spark, HADOOP_PATH_CLASS)
    file_system = _get_file_system(spark, path_class(paths[0]))

    def create_file(path: str) -> None:
        with closing(file_system.create(path_class(path), True)) as stream:
            stream.write(text.encode())

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        list(pool.map(create_file, paths))


def create_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small file under a hidden name and then rename it, so readers never see a partial write."""
    create_files(spark, [f"{folder}/_{name}"], text)
    temp_path, final_path = (
        _get_java_class(spark, HADOOP_PATH_CLASS)(f"{folder}/{file_name}")
        for file_name in (f"_{name}", name)
    )
    _get_file_system(spark, temp_path).rename(temp_path, final_path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path, including the scheme, so equivalent paths compare equal."""
    path = _get_java_class(spark, HADOOP_PATH_CLASS)(folder)
    return _get_file_system(spark, path).makeQualified(path).toString()


def input_file_day(column: str) -> Column:
    """Extract the partition day from each row's input file path. Column equivalent of `parse_partition_day`."""
    return expr(
        f"date(left(substring_index(_metadata.file_path, '/{column}=', -1), 10))"
    )


def parse_partition_day(path: str, column: str) -> date | None:
    """Parse the day from a path's innermost `column=YYYY-MM-DD` partition, or return None if there is none."""
    days = re.findall(rf"/{column}=(\d{{4}}-\d\d-\d\d)(?=/|$)", path)
    return date.fromisoformat(days[-1]) if days else None


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the given folders with an explicit schema. Return an empty DataFrame if `folders` is empty."""
    if not folders:
        return create_small_df(spark, [], schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**{**get_read_options(file_format), **options})
    )
    return reader.load(list(folders)).selectExpr(*schema.names)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files as they arrive under a folder, oldest first."""
    reader = spark.readStream.format(file_format).schema(schema)
    return (
        reader.options(**{**get_read_options(file_format), **options})
        .load(folder)
        .selectExpr(*schema.names)
    )


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in `df`. A failed job leaves existing partitions unchanged."""
    options = {**get_write_options(file_format), "partitionOverwriteMode": "dynamic"}
    df.write.save(root, file_format, "overwrite", list(partition_columns), **options)


# PySpark has no file system API, so these three helpers use Hadoop's through the session's JVM.
def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    path = _get_java_class(spark, HADOOP_PATH_CLASS)(pattern)
    return _get_file_system(spark, path).globStatus(path) or ()
