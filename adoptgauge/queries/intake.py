"""Ingestion queries for raw deliveries: curation, data quality reports and upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adoptgauge.days import Day
from adoptgauge.errors import MissingInputError
from adoptgauge.frames import union_by_name
from adoptgauge.operators import curation, quality, registers, sketches
from adoptgauge.operators.periods import get_day_range, get_latest_day
from adoptgauge.plans import stages, upkeep
from adoptgauge.plans.importing import land_deliveries
from adoptgauge.queries.common import curated, resolve_first_delivery_day, scratch_store
from adoptgauge.schemas import EVENT_TABLES, RAW_TABLES
from adoptgauge.sources.dataset import open_dataset
from adoptgauge.sources.store import QUARANTINED


def curate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery as CSV, curate it to Parquet, and summarise the output by table and day."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    days = get_day_range(
        union_by_name(dataset.raw(name).select("ingest_date") for name in RAW_TABLES),
        "ingest_date",
    )
    if days is None:
        raise MissingInputError(f"{folder} holds no deliveries")
    land_deliveries(dataset, store.landing, days)
    stages.curate(store, store.landing, days)
    accepted = {name: store.curated(name).read() for name in RAW_TABLES}
    return curation.build_curation_report(
        accepted, {name: store.curated(name, QUARANTINED).read() for name in RAW_TABLES}
    )


def activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five event tables as one typed activity table, partitioned by ingest date."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    timeline = curation.build_activity_timeline(
        {name: curated(dataset, name) for name in EVENT_TABLES}
    )
    store.activity.write(timeline, regroup=False)
    return store.activity.read()


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, invalid and padded values of every raw column."""
    return quality.profile_columns(open_dataset(spark, folder).raw_tables(RAW_TABLES))


def orphan_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer ids in statements and events that have no match in the customers table."""
    dataset = open_dataset(spark, folder)
    return quality.find_orphan_ids(
        dataset.raw("customers"), dataset.raw_tables(["statements", *EVENT_TABLES])
    )


def resent_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, resent and duplicate records in each event delivery."""
    return quality.count_resent_rows(
        open_dataset(spark, folder).raw_tables(EVENT_TABLES)
    )


def late_arrival_profile(
    spark: SparkSession, folder: str, backlog_day: Day | None = None
) -> DataFrame:
    """Report each source's arrival delays in days, to determine how far back to restate."""
    dataset = open_dataset(spark, folder)
    return quality.compute_arrival_delays(
        dataset.raw_tables(EVENT_TABLES),
        resolve_first_delivery_day(dataset, backlog_day),
    )


def delivery_volume_check(
    spark: SparkSession, folder: str, n_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag deliveries that are missing or have anomalous row counts, before they cause scores to drop."""
    return quality.check_delivery_volumes(
        open_dataset(spark, folder).raw_tables(RAW_TABLES), n_days, factor
    )


def approx_heavy_customers(
    spark: SparkSession, folder: str, percent: float = 1.0
) -> DataFrame:
    """Find the heavy-hitter customer ids in each event table, such as shared or automated accounts."""
    return sketches.find_heavy_hitters(
        open_dataset(spark, folder).raw_tables(EVENT_TABLES), percent
    )


def customer_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer master table from the earlier snapshots, then upsert the latest one."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    customers = dataset.raw("customers")
    statements = dataset.raw("statements")
    latest_day = get_latest_day(customers, "ingest_date")
    is_earlier = col("ingest_date") < (latest_day or date.max)
    for batch_filter in (is_earlier, ~is_earlier):
        upkeep.merge_customers(
            store, customers.filter(batch_filter), statements.filter(batch_filter)
        )
    return registers.build_customer_master(
        upkeep.customer_register(store).read(), latest_day
    )


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily snapshots as an SCD Type 2 history of each customer's branch and advice flag."""
    versions = registers.build_attribute_history(
        open_dataset(spark, folder).raw("customers")
    )
    return scratch_store(spark).save_report("customer_versions", versions)


def trade_corrections_merge(
    spark: SparkSession, folder: str, backlog_day: Day | None = None
) -> DataFrame:
    """Build the orders table from the backlog, then upsert the later deliveries and their corrections."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    is_backlog = col("ingest_date") <= resolve_first_delivery_day(dataset, backlog_day)
    for batch_filter in (is_backlog, ~is_backlog):
        upkeep.merge_trades(store, dataset.raw("trades").filter(batch_filter))
    return registers.parse_orders(upkeep.order_register(store).read())
