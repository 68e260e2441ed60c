"""Tests for importing data from a legacy system, using synthetic input files."""

from __future__ import annotations

from itertools import product

from adoptgauge.cli import main
from adoptgauge.days import DayRange
from adoptgauge.operators.curation import curate
from adoptgauge.operators.features import FEATURE_TABLES, Scope, build_features_from_raw
from adoptgauge.plans import stages
from adoptgauge.queries import modelling, monitoring
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.sources.dataset import open_dataset
from adoptgauge.sources.files import create_files
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.rows import make_features_df, get_file_mtimes, march
from tests.test_queries_match_sql import SQL_BY_QUERY


def test_archive_import_is_idempotent_and_preserves_reports(spark, store, odd):
    for _ in range(2):
        assert main(["import", "--store", store.root, "--archive", odd]) == 0
    assert collect_sorted_rows(store.metrics.read()) == collect_sorted_rows(
        open_dataset(spark, odd).metric_points()
    )
    for query in (monitoring.history_completeness, modelling.align_segment_ids):
        assert_matches_sql(query(spark, store.root), odd, SQL_BY_QUERY[query])


def test_partitions_without_success_markers_are_imported_as_complete(
    spark, store, tmp_path
):
    features_path = f"{tmp_path}/old_features"
    segments_path = f"{tmp_path}/old_segments"
    make_features_df(spark, [{"customer_id": "007", "dt": march(1)}]).write.parquet(
        features_path, partitionBy="dt"
    )
    create_files(
        spark,
        [f"{segments_path}/dt={march(1)}/part-0.csv"],
        "customer_id,level,segment\n007,63.0,2\nb,,1\n",
    )
    import_args = [
        "--features",
        features_path,
        "--segments",
        segments_path,
        "--score-column",
        "level",
    ]
    assert main(["import", "--store", store.root, *import_args]) == 0
    assert collect_sorted_rows(
        store.features.require([march(1)]).select("customer_id")
    ) == [("007",)]
    assert collect_sorted_rows(store.segments.require([march(1)])) == [
        ("007", 63, 2, march(1)),
        ("b", None, 1, march(1)),
    ]


def test_score_import_is_idempotent_and_serves_published_values(
    spark, store, tmp_path, capsys
):
    published_csv = "customer_id,asof_date,level\n007,2024-03-01,63.0\n,2024-03-01,\n"
    create_files(spark, [f"{tmp_path}/old/dt={march(1)}/part-0.csv"], published_csv)
    command = [
        "import",
        "--store",
        store.root,
        "--scores",
        f"{tmp_path}/old",
        "--database",
        "moved_in",
    ]
    assert main(command) == 1
    assert "must have the header customer_id,asof_date,score" in capsys.readouterr().err
    for _ in range(2):
        assert main([*command, "--score-column", "level"]) == 0
    assert collect_sorted_rows(
        spark.table("moved_in.daily_scores").drop("asof_date")
    ) == [
        ("007", 63, "2024-03-01"),
        (None, None, "2024-03-01"),
    ]


def test_curated_import_is_idempotent_and_yields_same_features_as_raw_data(
    spark, store, odd, tmp_path
):
    raw_tables = open_dataset(spark, odd).raw_tables(FEATURE_TABLES)
    days = DayRange(march(1), march(2))
    for name, day in product(FEATURE_TABLES, days):
        curated_df = curate(raw_tables[name], RAW_TABLES[name]).filter(
            f"dt = DATE'{day}'"
        )
        curated_df.drop("dt").write.parquet(f"{tmp_path}/old/dt={day}/{name}")
    source_mtimes = get_file_mtimes(f"{tmp_path}/old")
    for _ in range(2):
        assert (
            main(["import", "--store", store.root, "--curated", f"{tmp_path}/old"]) == 0
        )
    stages.build_features(store, days, Scope.TRAILING)
    assert_same_rows(
        collect_sorted_rows(store.features.read()),
        collect_sorted_rows(build_features_from_raw(raw_tables, days, Scope.TRAILING)),
    )
    assert (
        store.curated("auth_events").require(days).isEmpty()
        and get_file_mtimes(f"{tmp_path}/old") == source_mtimes
    )


def test_curated_import_fails_on_missing_column(spark, store, tmp_path, capsys):
    spark.sql("SELECT 'a' AS customer_id").write.parquet(
        f"{tmp_path}/old/dt={march(1)}/statements"
    )
    assert main(["import", "--store", store.root, "--curated", f"{tmp_path}/old"]) == 1
    assert (
        "lacks the column delivery_mode" in capsys.readouterr().err
        and not get_file_mtimes(store.root)
    )


def test_import_fails_without_input_data(store, tmp_path, capsys):
    assert main(["import", "--store", store.root]) == 1
    assert main(["import", "--store", store.root, "--features", str(tmp_path)]) == 1
    assert "has no day folders" in capsys.readouterr().err
