"""Tests for deliveries, date-partitioned tables, merge tables and the catalog. Partial and stale files are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from adoptgauge.days import DayRange
from adoptgauge.errors import DeliveryError, InvalidSettingError
from adoptgauge.operators import registers
from adoptgauge.plans import stages, upkeep
from adoptgauge.queries.common import make_scratch_database_name, scratch_store
from adoptgauge.schemas import LONG, RAW_TABLES, TEXT, build_schema
from adoptgauge.session import session_settings
from adoptgauge.sources.catalog import Catalog
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.files import create_files
from adoptgauge.sources.merge_table import MergeTable
from adoptgauge.sources.scratch import CHECKPOINT_DIR_KEY, make_scratch_path
from adoptgauge.sources.store import QUARANTINED, Store
from tests.compare import collect_sorted_rows
from tests.rows import (
    write_delivery,
    make_raw_df,
    get_file_mtimes,
    march,
    make_segments_df,
)

FIRST_DAY_RANGE = DayRange.of(march(1))
SPARK_JOB_ERRORS = (Py4JJavaError, PySparkException)
EDGE_CASE_IDS = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "#1",
    "null",
    "é\U0001f600",
]


def inject_failure(df):
    return df.withColumn(
        "score",
        expr("if(customer_id = 'b', int(raise_error('made-up failure')), score)"),
    )


def test_curation_parses_timestamps_and_quarantines_rows_without_customer(
    spark, store, tmp_path
):
    lines = [
        '" 01",2024-03-01T01:00:00+01:00,face,"ok, ""twice"""',
        "a,soon,,ok",
        ",2024-03-01,face,ok",
        '"",,,',
    ]
    write_delivery(tmp_path, march(1), auth_events=lines)
    stages.curate(store, Deliveries(spark, str(tmp_path)), FIRST_DAY_RANGE)
    assert collect_sorted_rows(store.curated("auth_events").read().drop("dt")) == [
        (" 01", datetime(2024, 3, 1), "face", 'ok, "twice"'),
        ("a", None, None, "ok"),
    ]
    assert store.curated("auth_events", QUARANTINED).read().count() == 2
    assert store.curated("trades").require(FIRST_DAY_RANGE).isEmpty()


def test_curation_rerun_overwrites_only_target_partition(spark, store, tmp_path):
    deliveries = Deliveries(spark, str(tmp_path))
    statements = store.curated("statements")
    for day in (1, 2):
        write_delivery(tmp_path, march(day), statements=["a,postal", ",postal"])
    stages.curate(store, deliveries, DayRange(march(1), march(2)))
    other_partition_mtimes = get_file_mtimes(statements.folder(march(2)))
    write_delivery(tmp_path, march(1), statements=["b,electronic"])
    stages.curate(store, deliveries, FIRST_DAY_RANGE)
    assert collect_sorted_rows(statements.read()) == [
        ("a", "postal", march(2)),
        ("b", "electronic", march(1)),
    ]
    assert collect_sorted_rows(store.curated("statements", QUARANTINED).read()) == [
        (None, "postal", march(2), "no_customer", None)
    ]
    assert get_file_mtimes(statements.folder(march(2))) == other_partition_mtimes


def test_missing_file_fails_before_any_write(spark, store, tmp_path):
    write_delivery(tmp_path, march(1))
    (tmp_path / f"ingest_date={march(1)}" / "tickets.csv").unlink()
    with pytest.raises(DeliveryError, match="no tickets file .* 2024-03-01"):
        stages.curate(store, Deliveries(spark, str(tmp_path)), FIRST_DAY_RANGE)
    assert not get_file_mtimes(store.root)


@pytest.mark.parametrize(
    "header", ["delivery_mode,customer_id", "customer_id", "a,postal"]
)
def test_invalid_header_raises_descriptive_error(spark, store, tmp_path, header):
    write_delivery(tmp_path, march(1))
    (tmp_path / f"ingest_date={march(1)}" / "statements.csv").write_text(
        f"{header}\nb,postal\n"
    )
    with pytest.raises(
        DeliveryError, match="statements must have the header customer_id,delivery_mode"
    ):
        stages.curate(store, Deliveries(spark, str(tmp_path)), FIRST_DAY_RANGE)
    assert not stages.get_curation_times(store, FIRST_DAY_RANGE)


def test_malformed_csv_rows_are_quarantined_without_affecting_other_rows(
    spark, store, tmp_path
):
    lines = [f"K{i},2024-03-01,O{i},fund,1,app" for i in range(1_000)]
    lines[10:13] = [
        'a,2024-03-01,"O1,fund,1,app',
        "b,2024-03-01,O1,fund,1,200.50,app",
        "c,2024-03-01",
    ]
    write_delivery(tmp_path, march(1), trades=lines)
    deliveries = Deliveries(spark, str(tmp_path))
    stages.curate(store, deliveries, FIRST_DAY_RANGE)
    assert (
        store.curated("trades").read().count()
        == deliveries.read(RAW_TABLES["trades"], FIRST_DAY_RANGE).count()
        == 997
    )
    quarantined_df = (
        store.curated("trades", QUARANTINED).read().select("reason", "malformed_line")
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("malformed", line) for line in lines[10:13]
    ]


@pytest.mark.parametrize(
    ("last_line", "complaint"),
    [("c,postal", "never closes"), ('c,"postal', "stray quote")],
)
def test_unclosed_quote_in_multiline_csv_fails_curation(
    spark, store, tmp_path, last_line, complaint
):
    write_delivery(tmp_path, march(1), statements=['a,"postal', "b,postal", last_line])
    deliveries = Deliveries(spark, str(tmp_path))
    deliveries.declare_line_breaks(RAW_TABLES["statements"])
    with pytest.raises(DeliveryError, match=complaint):
        stages.curate(store, deliveries, FIRST_DAY_RANGE)
    assert not stages.get_curation_times(store, FIRST_DAY_RANGE)


def test_single_delivery_file_is_split_across_partitions(spark, tmp_path):
    write_delivery(
        tmp_path, march(1), statements=[f"K{i},postal" for i in range(20_000)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = Deliveries(spark, str(tmp_path)).read(
            RAW_TABLES["statements"], FIRST_DAY_RANGE
        )
        rows_per_partition = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(rows_per_partition) > 4 and sum(rows_per_partition) == 20_000


def test_strings_round_trip_through_landing_zone(spark, tmp_path):
    deliveries = Deliveries(spark, str(tmp_path))
    days = DayRange(march(1), march(2))
    df = make_raw_df(
        spark, "statements", [(text, text, march(1)) for text in [*EDGE_CASE_IDS, None]]
    )
    deliveries.land(RAW_TABLES["statements"], df, days)
    assert collect_sorted_rows(
        deliveries.read(RAW_TABLES["statements"], days)
    ) == collect_sorted_rows(df)


def test_read_skips_uncommitted_partitions(spark, store):
    store.segments.write(make_segments_df(spark, [("a", 1, 0, march(1))]))
    create_files(
        spark,
        [f"{store.segments.folder(march(2))}/part-0.csv"],
        "customer_id,score,segment\ntorn,4",
    )
    assert store.segments.finished() == [march(1)]
    assert collect_sorted_rows(store.segments.read([march(1), march(2), march(3)])) == [
        ("a", 1, 0, march(1))
    ]


def test_writing_other_partitions_does_not_commit_partial_write(spark, store):
    for day in (2, 3, 4):
        create_files(
            spark,
            [f"{store.segments.folder(march(day))}/part-0.csv"],
            "customer_id,score,segment\ntorn,4",
        )
    store.segments.write(
        make_segments_df(spark, [("a", 1, 0, march(1)), ("b", 1, 0, march(3))])
    )
    store.segments.write(make_segments_df(spark, []), DayRange.of(march(4)))
    assert store.segments.finished() == [march(1), march(3), march(4)]
    assert collect_sorted_rows(store.segments.read()) == [
        ("a", 1, 0, march(1)),
        ("b", 1, 0, march(3)),
    ]


def test_failed_write_leaves_partition_unchanged(spark, store):
    store.segments.write(
        make_segments_df(spark, [("a", 1, 0, march(1))]), FIRST_DAY_RANGE
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        store.segments.write(
            inject_failure(
                make_segments_df(spark, [("c", 2, 0, march(1)), ("b", 2, 0, march(1))])
            ),
            FIRST_DAY_RANGE,
        )
    assert collect_sorted_rows(store.segments.read()) == [("a", 1, 0, march(1))]


def test_partition_discovery_prefers_csv_and_falls_back_to_parquet(spark, store):
    store.segments.write(make_segments_df(spark, [("csv", 1, 0, march(1))]))
    for day in (1, 3):
        export_df = make_segments_df(spark, [("parquet", 2, 0, None)]).drop("dt")
        export_df.write.parquet(f"{store.segments.folder(march(day))}/export/part=1")
    discovered_df, formats = store.segments.discover()
    assert collect_sorted_rows(discovered_df) == [
        ("csv", 1, 0, march(1)),
        ("parquet", 2, 0, march(3)),
    ]
    assert formats == {march(1): "csv", march(3): "parquet"}


@pytest.mark.parametrize("max_changes", [0, 2])
def test_merges_are_idempotent_and_order_independent(spark, tmp_path, max_changes):
    table = MergeTable(
        spark,
        str(tmp_path),
        registers.CURRENT_SEGMENTS_SCHEMA,
        registers.combine_segments,
        max_changes,
    )
    rows_by_day = {
        1: [("a", 10, 0), ("b", 20, 1)],
        2: [("a", 30, 2), ("a", 30, 1)],
        3: [("b", None, 3), ("", 5, 0)],
    }
    for day in (3, 1, 2, 1, 3):
        table.merge(
            registers.segment_changes(
                make_segments_df(
                    spark, [(*row, march(day)) for row in rows_by_day[day]]
                )
            )
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", 30, 1, march(1), march(2)),
        ("b", None, 3, march(1), march(3)),
    ]
    assert len(table.superseded_folders()) == (3 if max_changes else 4)


def test_small_merges_do_not_rewrite_large_base(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_counts_df(n_keys: int):
        return spark.range(n_keys).selectExpr("md5(string(id)) AS key", "1L AS n")

    table = MergeTable(
        spark, str(tmp_path), build_schema(key=TEXT, n=LONG), sum_by_key, max_changes=2
    )
    for n_keys in (5_000, 1, 1, 1, 2, 2):
        table.merge(make_counts_df(n_keys))
    assert dict(collect_sorted_rows(table.read().groupBy("n").count())) == {
        6: 1,
        3: 1,
        1: 4_998,
    }
    assert len(table.superseded_folders()) == 4
    assert [folder.name for folder in tmp_path.glob("000000000-*")] == [
        "000000000-000000000"
    ]


def test_failed_merge_leaves_previous_version_readable(spark, store):
    upkeep.merge_segments(store, make_segments_df(spark, [("a", 1, 0, march(1))]))
    updates_df = make_segments_df(spark, [("a", 2, 1, march(2)), ("b", 3, 1, march(2))])
    with pytest.raises(SPARK_JOB_ERRORS):
        upkeep.merge_segments(store, inject_failure(updates_df))
    assert collect_sorted_rows(upkeep.segment_register(store).read()) == [
        ("a", 1, 0, march(1), march(1))
    ]
    upkeep.merge_segments(store, updates_df)
    assert upkeep.segment_register(store).read().count() == 2


def test_trades_without_order_id_are_quarantined(spark, store):
    rows = [
        ("a", "2024-03-01", order_id, "fund", "1", "app", march(1))
        for order_id in ("O1", "", None)
    ]
    for _ in range(2):
        upkeep.merge_trades(store, make_raw_df(spark, "trades", rows))
    assert (
        upkeep.order_register(store).read().count(),
        upkeep.trades_without_order(store).read().count(),
    ) == (1, 2)


def test_new_partition_is_visible_after_catalog_refresh(spark):
    store = scratch_store(spark)
    catalog = Catalog(store, make_scratch_database_name(store))
    store.segments.write(
        make_segments_df(
            spark, [(customer_id, 1, 0, march(1)) for customer_id in EDGE_CASE_IDS]
        )
    )
    catalog.serve_segments()
    store.segments.write(make_segments_df(spark, [("a", None, 1, march(2))]))
    create_files(
        spark,
        [f"{store.segments.folder(march(3))}/part-0.csv"],
        "customer_id,score,segment\ntorn,4",
    )
    first_day_rows = sorted(
        ((customer_id, 1, 0, "2024-03-01") for customer_id in EDGE_CASE_IDS), key=repr
    )
    assert (
        sorted(collect_sorted_rows(spark.table(catalog.segments_view)), key=repr)
        == first_day_rows
    )
    catalog.serve_segments()
    export_df = catalog.export_segments()
    assert export_df.dtypes == [
        ("customer_id", "string"),
        ("score", "int"),
        ("segment", "int"),
        ("dt", "string"),
    ]
    assert set(collect_sorted_rows(export_df)) == {
        *first_day_rows,
        ("a", None, 1, "2024-03-02"),
    }


def test_preview_scans_only_required_recent_partitions(spark):
    store = scratch_store(spark)
    catalog = Catalog(store, make_scratch_database_name(store))
    store.segments.write(
        make_segments_df(
            spark,
            [
                (customer_id, day, 0, march(day))
                for day in range(1, 7)
                for customer_id in ("a", "")
            ],
        )
    )
    catalog.serve_segments()
    assert [row.score for row in catalog.preview_segments(10).collect()] == [
        6,
        5,
        4,
        3,
        2,
        1,
    ]
    create_files(
        spark,
        [f"{store.segments.folder(march(1))}/unreadable.csv"],
        "not,the,header\n1,2,3",
    )
    catalog.serve_segments()
    assert [row.score for row in catalog.preview_segments(3).collect()] == [6, 5, 4]


def test_catalog_rejects_database_registered_to_another_store(spark):
    first_store = scratch_store(spark)
    second_store = scratch_store(spark)
    for store in (first_store, second_store):
        store.segments.write(make_segments_df(spark, [(store.root, 1, 0, march(1))]))
    Catalog(first_store, make_scratch_database_name(first_store)).serve_segments()
    with pytest.raises(InvalidSettingError, match="already serves"):
        Catalog(second_store, make_scratch_database_name(first_store)).serve_segments()


def test_catalog_accepts_equivalent_store_paths_containing_spaces(spark, tmp_path):
    Store(spark, f"{tmp_path}/my store").segments.write(
        make_segments_df(spark, [("a", 1, 0, march(1))])
    )
    for root in (f"{tmp_path}/my store", f"file://{tmp_path}/my store/"):
        Catalog(Store(spark, root), "spaced").serve_segments()
    assert spark.table("spaced.customer_segments").count() == 1


def test_catalog_rejects_sql_injection_in_database_name(store):
    with pytest.raises(InvalidSettingError):
        Catalog(store, "a; DROP TABLE b")


def test_session_settings_restores_previous_values_and_unsets_new_keys(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "made.up.setting": "1"}
    ):
        assert spark.conf.get("made.up.setting") == "1"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up.setting", None),
    ) == ("3", None)


def make_fake_session(master: str, settings: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_require_shared_storage_on_cluster():
    shared_path = make_scratch_path(
        make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///work/"}), "store"
    )
    assert shared_path.startswith("hdfs:///work/store_")
    assert Path(
        make_scratch_path(make_fake_session("local[2]", {}), "store")
    ).parent.is_dir()
    with pytest.raises(InvalidSettingError):
        make_scratch_path(make_fake_session("local-cluster[2,1,1024]", {}), "store")
