"""Tests for customer erasure and change export. Failures and partial writes are simulated."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adoptgauge.cli import main
from adoptgauge.days import DayRange
from adoptgauge.frames import create_small_df
from adoptgauge.plans import erasure, upkeep
from adoptgauge.plans.erasure import erase_customers
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources.catalog import EXTRACT_NAME
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.files import create_files
from tests.compare import collect_sorted_rows
from tests.rows import make_features_df, get_file_mtimes, march, make_segments_df

RETAINED_ROWS = [
    ("LEAVER", 1),
    ("leaver ", 1),
    (None, 1),
    ("stayer", 1),
    ("stayer", 1),
    ("stayer", 3),
]
EXPECTED_ERASURE_REPORT = [
    ("features", march(1), 1, 1, 1, 0),
    ("segments", march(1), 7, 2, 1, 5),
    ("segments", march(2), 1, 1, 1, 0),
]
EXPECTED_ERASURE_REPORT += [("segments", march(3), 1, 0, 0, 1)]


@pytest.fixture
def filled(spark, store):
    rows = [*RETAINED_ROWS, ("leaver", 1), ("leaver", 1), ("leaver", 2)]
    store.segments.write(
        make_segments_df(
            spark, [(customer_id, 1, 0, march(day)) for customer_id, day in rows]
        )
    )
    store.features.write(
        make_features_df(spark, [{"customer_id": "leaver", "dt": march(1)}])
    )
    return store


def make_erasure_requests(spark, *customer_ids: str | None):
    return make_segments_df(
        spark, [(customer_id, None, None, None) for customer_id in customer_ids]
    )


def read_remaining_rows(store) -> list[tuple]:
    return sorted(
        ((row.customer_id, row.dt.day) for row in store.segments.read().collect()),
        key=repr,
    )


def read_ids_from_all_files(store) -> set:
    csv_ids = [
        line.split(",")[0]
        for path in Path(store.root).rglob("*.csv")
        for line in path.read_text().splitlines()
    ]
    parquet_tables = [
        pq.ParquetFile(path).read().to_pydict()
        for path in Path(store.root).rglob("*.parquet")
    ]
    return set(csv_ids).union(
        *(table.get("customer_id", ()) for table in parquet_tables)
    )


def test_erasure_removes_customer_from_all_files_and_preserves_other_data(
    spark, filled, tmp_path
):
    create_files(
        spark,
        [f"{filled.scores.folder(march(4))}/torn.csv"],
        "customer_id,asof_date,score\nleaver,2024",
    )
    unaffected_mtimes = get_file_mtimes(filled.segments.folder(march(3)))
    report_df = erase_customers(
        filled, make_erasure_requests(spark, "leaver", "leaver", "unknown", None, "")
    )
    assert (
        collect_sorted_rows(report_df.filter("table_name != 'scores'"))
        == EXPECTED_ERASURE_REPORT
    )
    assert read_remaining_rows(filled) == sorted(
        RETAINED_ROWS, key=repr
    ) and "leaver" not in read_ids_from_all_files(filled)
    assert (
        get_file_mtimes(filled.segments.folder(march(3))) == unaffected_mtimes
        and not filled.scores.finished()
    )

    mtimes_before_rerun = get_file_mtimes(filled.root)
    make_erasure_requests(spark, "unknown", "leaver").write.parquet(f"{tmp_path}/ids")
    assert main(["erase", "--store", filled.root, "--ids", f"{tmp_path}/ids"]) == 0
    assert get_file_mtimes(filled.root) == mtimes_before_rerun


def test_erasure_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, filled, monkeypatch
):
    def drop_partition_and_fail(table, df, days):
        table.discard(min(days))
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(DayPartitionedTable, "write", drop_partition_and_fail)
        erase_customers(filled, make_erasure_requests(spark, "leaver"))
    assert (
        collect_sorted_rows(
            erase_customers(filled, make_erasure_requests(spark, "leaver"))
        )
        == EXPECTED_ERASURE_REPORT
    )
    assert read_remaining_rows(filled) == sorted(
        RETAINED_ROWS, key=repr
    ) and "leaver" not in read_ids_from_all_files(filled)


def test_erasure_covers_extract_and_registers_including_old_versions(
    spark, filled, caplog
):
    for day in (1, 3):
        upkeep.merge_segments(filled, filled.segments.require([march(day)]))
    orders = [("leaver", "o1"), ("leaver", None), ("stayer", "o2"), ("stayer", None)]
    trades = [
        (customer_id, "2024-03-01", order_id, "fund", "1", "app", march(1))
        for customer_id, order_id in orders
    ]
    upkeep.merge_trades(
        filled, create_small_df(spark, trades, RAW_TABLES["trades"].delivered)
    )
    filled.save_report(EXTRACT_NAME, filled.segments.read())

    report_df = erase_customers(filled, make_erasure_requests(spark, "leaver"))
    assert collect_sorted_rows(
        report_df.filter("table_name NOT IN ('features', 'segments')")
    ) == [
        ("current_segments", None, 8, 2, 1, 6),
        ("orders", None, 2, 1, 1, 1),
        ("segments_extract", None, 9, 3, 1, 6),
        ("trades_without_order", march(1), 2, 1, 1, 1),
    ]
    assert (
        "leaver" not in read_ids_from_all_files(filled)
        and "may still hold" not in caplog.text
    )
    current_df = upkeep.segment_register(filled).read().select("customer_id", "last_dt")
    assert dict(current_df.collect()) == {
        "LEAVER": march(1),
        "leaver ": march(1),
        "stayer": march(3),
    }

    mtimes_before_rerun = get_file_mtimes(filled.root)
    erase_customers(filled, make_erasure_requests(spark, "leaver"))
    assert get_file_mtimes(filled.root) == mtimes_before_rerun


def test_erasure_recovers_from_failed_register_overwrite_without_data_loss(
    spark, store, monkeypatch
):
    def clear_target_and_fail(target, folder, df):
        if folder == target.folder:
            target._empty(folder)
            raise RuntimeError("made-up failure")
        original_replace(target, folder, df)

    original_replace = erasure._FolderTarget._replace
    upkeep.merge_segments(
        store,
        make_segments_df(
            spark,
            [(customer_id, 1, 0, march(1)) for customer_id in ("leaver", "stayer")],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(erasure._FolderTarget, "_replace", clear_target_and_fail)
        erase_customers(store, make_erasure_requests(spark, "leaver"))
    assert collect_sorted_rows(
        erase_customers(store, make_erasure_requests(spark, "leaver"))
    ) == [("current_segments", None, 2, 1, 1, 1)]
    assert collect_sorted_rows(upkeep.segment_register(store).read()) == [
        ("stayer", 1, 0, march(1), march(1))
    ]
    assert read_ids_from_all_files(store) == {"stayer"}


def test_erasure_logs_directories_it_cannot_purge(spark, filled, caplog):
    create_files(
        spark,
        [f"{filled.landing.root}/ingest_date=2024-03-01/statements.csv"],
        "customer_id,delivery_mode",
    )
    erase_customers(filled, make_erasure_requests(spark, "unknown"))
    assert "may still hold erased customers: landing" in caplog.text


def test_single_day_export_diffs_against_last_day_with_customers(spark, store):
    baseline_rows = [
        ("same", 1, 0, march(1)),
        ("moved", 1, 0, march(1)),
        ("gone", 1, 0, march(1)),
    ]
    later_rows = [
        (None, 1, 0, march(2)),
        ("same", 1, 0, march(5)),
        ("moved", None, 0, march(5)),
        ("new", 2, 1, march(5)),
    ]
    store.segments.write(make_segments_df(spark, baseline_rows + later_rows))
    upkeep.export_changes(store, DayRange(march(1), march(4)))
    previous_export_mtimes = get_file_mtimes(store.segment_changes.root)
    for _ in range(2):
        assert main(["export", "--store", store.root, "--as-of", "2024-03-05"]) == 0
    assert collect_sorted_rows(
        store.segment_changes.require([march(5)]).drop("dt")
    ) == [
        ("gone", "delete", None, None, march(1), 1, 0),
        ("moved", "update", None, 0, march(1), 1, 0),
        ("new", "insert", 2, 1, march(1), None, None),
    ]
    assert (
        previous_export_mtimes.items()
        <= get_file_mtimes(store.segment_changes.root).items()
    )
