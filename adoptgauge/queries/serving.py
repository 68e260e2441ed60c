"""Analyst-style SQL queries over the published files, registered as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.queries.common import make_scratch_database_name, scratch_store
from adoptgauge.sources.catalog import Catalog
from adoptgauge.sources.dataset import open_dataset


def serve_scores_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored scores as CSV, register them as a table, and return the daily score distribution."""
    store = scratch_store(spark)
    store.scores.write(
        open_dataset(spark, folder)
        .segments()
        .selectExpr("*", "string(dt) AS asof_date")
    )
    catalog = Catalog(store, make_scratch_database_name(store))
    catalog.serve_scores()
    return spark.sql(f"""
        SELECT dt, score, asof_date, count(*) AS n_rows, count(DISTINCT customer_id) AS customers
        FROM {catalog.scores_table}
        GROUP BY dt, score, asof_date
        """)


def serve_segments_view(spark: SparkSession, folder: str) -> DataFrame:
    """Expose the stored segments as a table, a view and a BI extract, and return the daily segment sizes."""
    catalog = _build_segments_catalog(spark, folder)
    catalog.export_segments()
    return spark.sql(f"""
        SELECT dt, segment, count(*) AS n_rows, count(DISTINCT customer_id) AS customers,
               count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share, avg(score) AS mean_score
        FROM {catalog.segments_view}
        GROUP BY dt, segment
        """)


def segments_preview(spark: SparkSession, folder: str, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` rows of the segments view, latest day first, as a post-run sanity check."""
    return _build_segments_catalog(spark, folder).preview_segments(n_rows)


def _build_segments_catalog(spark: SparkSession, folder: str) -> Catalog:
    store = scratch_store(spark)
    store.segments.write(open_dataset(spark, folder).segments())
    catalog = Catalog(store, make_scratch_database_name(store))
    catalog.serve_segments()
    return catalog
