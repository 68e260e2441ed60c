"""Utilities for building DataFrames and running Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Broadcast limits for lookup table cells and 64-bit key hashes. Each amounts to tens of megabytes.
MAX_BROADCAST_VALUES = 4_000_000
MAX_BROADCAST_KEYS = 1_000_000

# For rank limits up to this threshold, Spark applies the limit within each task before the shuffle.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
RANKING_SALTS = 1_024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *also: Column
) -> DataFrame:
    """Return the maximum `order_by` tuple per key (nulls sort lowest), plus the extra aggregates in `also`.

    Unlike a ranking window, this uses partial aggregation before the shuffle, so hot keys cause no skew.
    """
    max_df = rows.groupBy(*keys).agg(F.max(struct(*order_by)).alias("winner"), *also)
    return max_df.select(*keys, "winner.*", *max_df.columns[len(keys) + 1 :])


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key by `order_by`, with a 1-based rank in `place`. Expects distinct rows.

    No task receives an entire group. When Spark's window group limit does not apply, rows are first
    ranked within salted subgroups, and only the top `n` of each reach the final ranking.
    """

    def select_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return df.withColumn("place", rank).where(col("place") <= n)

    if n > int(rows.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        rows = select_top_n(
            rows, *keys, pmod(xxhash64(*rows.columns), lit(RANKING_SALTS))
        )
    return select_top_n(rows, *keys)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows` fixed-width rows fit the broadcast limit; otherwise allow a shuffle."""
    return (
        broadcast(rows)
        if max_rows * len(rows.columns) <= MAX_BROADCAST_VALUES
        else rows
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a lookup table with `create_small_df`, adding a broadcast hint if it is small enough."""
    return broadcast_if_small(create_small_df(spark, rows, schema), len(rows))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Return a superset of the `rows` matching any of the `n_keys` keys in `keys_df`. Matching is null-safe.

    Use before an exact join or aggregation. For small key sets, a broadcast semi join on key hashes drops
    nearly all unmatched rows before the shuffle. For larger key sets, `rows` is returned unfiltered.
    """
    if n_keys > MAX_BROADCAST_KEYS:
        return rows
    key_hash = xxhash64(*keys_df.columns)
    return rows.join(
        broadcast(keys_df.select(key_hash.alias("wanted"))),
        key_hash == col("wanted"),
        "left_semi",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs can use task slots left idle by large ones."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(
            pool.map(
                lambda job: job(),
                [inheritable_thread_target(spark)(job) for job in jobs],
            )
        )
