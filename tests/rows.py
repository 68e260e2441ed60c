"""Builders for small test datasets. All customers and events are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adoptgauge import schemas
from adoptgauge.frames import create_small_df
from adoptgauge.model.segment_model import SegmentModel

# Assigns labels by login count only: 0 for up to 5 logins, 1 up to 15, 2 up to 25, and 3 above that.
LOGIN_MODEL = SegmentModel(
    as_of=date(2024, 1, 1),
    means=[0.0] * 7,
    scales=[1.0] * 7,
    components=[[0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]] + [[0.0] * 7] * 5,
    centroids=[[10.0 * label] + [0.0] * 5 for label in range(4)],
)


def march(day: int) -> date:
    return date(2024, 3, day)


def make_features_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a features DataFrame from partial rows, filling unspecified columns with null."""
    return create_small_df(
        spark,
        [[row.get(column) for column in schemas.FEATURES.names] for row in rows],
        schemas.FEATURES,
    )


def make_segments_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a published segments DataFrame from (customer_id, score, segment, dt) rows."""
    return create_small_df(spark, rows, schemas.SEGMENTS)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a raw table DataFrame from rows whose last field is the delivery date."""
    return create_small_df(spark, rows, schemas.RAW_TABLES[table_name].delivered)


def write_delivery(
    landing_dir: Path, day: date, **lines_by_table: Sequence[str]
) -> None:
    """Simulate an upstream delivery by writing one CSV file per raw table. Omitted tables get a header-only file."""
    partition_dir = landing_dir / f"ingest_date={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, table in schemas.RAW_TABLES.items():
        text = (
            "\n".join([",".join(table.columns), *lines_by_table.get(name, ())]) + "\n"
        )
        (partition_dir / f"{name}.csv").write_text(text, encoding="utf-8")


def write_login_delivery(
    landing_dir: Path, day: date, login_counts: Mapping[str, int]
) -> None:
    """Write a delivery with the given number of logins per customer and no other activity."""
    write_delivery(
        landing_dir,
        day,
        customers=[f"{customer_id},1,2020-01-01,B1,0" for customer_id in login_counts],
        channel_events=[
            f"{customer_id},{day}T08:{i:02d}:00Z,app,login,S{i}"
            for customer_id, n in login_counts.items()
            for i in range(n)
        ],
    )


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every file under a local directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
