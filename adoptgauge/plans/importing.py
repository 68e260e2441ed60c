"""Load a dataset into a landing folder or a store, to migrate to this library or to process an archive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from adoptgauge.days import ONE_DAY, DayRange
from adoptgauge.errors import DeliveryError, MissingInputError
from adoptgauge.frames import run_in_parallel, create_small_df, union_by_name
from adoptgauge.model.segment_model import models_to_dataframe, load_latest_model
from adoptgauge.operators.features import FEATURE_TABLES
from adoptgauge.operators.periods import get_day_range, collect_distinct_days
from adoptgauge.plans.stages import curate_table, store_curated
from adoptgauge.schemas import DOUBLE, FEATURES, RAW_TABLES, RawTable
from adoptgauge.sources import files
from adoptgauge.sources.catalog import Catalog
from adoptgauge.sources.dataset import Dataset
from adoptgauge.sources.day_table import DayPartitionedTable
from adoptgauge.sources.deliveries import Deliveries, format_errors
from adoptgauge.sources.store import Store

IMPORTED_EMISSION_ID = "imported"


def import_history(dataset: Dataset, store: Store) -> None:
    """Seed a store with a dataset's features, segments, models and monitoring points for later runs to continue from.

    Reimporting overwrites the same partitions and points.
    """

    def import_metric_points() -> None:
        if days := collect_distinct_days(dataset.metric_points(), "as_of"):
            store.metrics.append_stamped(
                dataset.metric_points(), dict.fromkeys(days, IMPORTED_EMISSION_ID)
            )

    tables = [
        (store.features, dataset.features()),
        (store.segments, dataset.segments()),
        (store.models, dataset.models()),
    ]
    run_in_parallel(
        dataset.spark,
        [import_metric_points, *(partial(table.write, df) for table, df in tables)],
    )


def import_feature_folders(store: Store, root: str) -> None:
    """Import Parquet features that another tool wrote to `<root>/dt=<day>/`."""
    store.features.write(
        DayPartitionedTable(store.spark, root, FEATURES).read_present(), regroup=False
    )


def import_segment_folders(
    store: Store, root: str, score_column: str = "score"
) -> None:
    """Import CSV segments that another tool published to `<root>/dt=<day>/`.

    The score column may have a different name, and its values may be formatted as decimals, such as 63.0.
    """
    _import_published(store.segments, root, score_column)


def import_score_folders(
    store: Store, root: str, score_column: str = "score", database: str | None = None
) -> None:
    """Import published scores like `import_segment_folders`, and register them in `database` if one is given."""
    _import_published(store.scores, root, score_column)
    if database is not None:
        Catalog(store, database).serve_scores()


def import_curated_folders(store: Store, root: str) -> None:
    """Import Parquet tables that another tool curated to `<root>/dt=<day>/<table>/`.

    Rows without a customer ID are quarantined, and a missing table folder is treated as empty for that day. Nothing
    is written unless every folder has all of its table's columns.
    """
    if not (days := files.list_partition_days(store.spark, root, "dt")):
        raise MissingInputError(f"{root} has no day folders")
    tables = list(RAW_TABLES.values())
    curated_dfs = run_in_parallel(
        store.spark,
        [partial(_read_external_curated, store.spark, root, table) for table in tables],
    )
    run_in_parallel(
        store.spark,
        [
            partial(store_curated, store, *pair, days)
            for pair in zip(tables, curated_dfs, strict=True)
        ],
    )


def get_cumulative_delivery_range(dataset: Dataset, days: DayRange) -> DayRange:
    """Extend `days` back to the first delivery, since cumulative and trailing features include earlier rows."""
    delivery_range = (
        get_day_range(
            union_by_name(
                dataset.raw(name).select("ingest_date") for name in FEATURE_TABLES
            ),
            "ingest_date",
        )
        or days
    )
    return DayRange(min(delivery_range.first, days.first), days.last)


def land_deliveries(dataset: Dataset, deliveries: Deliveries, days: DayRange) -> None:
    """Write the seven raw tables as CSV deliveries for the given days."""
    write_tasks = [
        partial(deliveries.land, table, dataset.raw(name), days)
        for name, table in RAW_TABLES.items()
    ]
    run_in_parallel(dataset.spark, write_tasks)


def import_curated(
    dataset: Dataset, store: Store, table_names: Iterable[str], days: DayRange
) -> None:
    """Curate raw tables directly into a store, without intermediate CSV files."""
    run_in_parallel(
        dataset.spark,
        [
            partial(curate_table, store, RAW_TABLES[name], dataset.raw(name), days)
            for name in table_names
        ],
    )


def import_prior_state(dataset: Dataset, store: Store, day: date) -> date:
    """Import the state needed to assign segments for `day`: the previous day's segments and the latest model.

    Returns the model's `as_of` date.
    """
    model = load_latest_model(dataset.models())
    write_tasks = [
        lambda: store.models.write(
            models_to_dataframe(dataset.spark, [model]), DayRange.of(model.as_of)
        ),
        lambda: store.segments.write(dataset.segments(), DayRange.of(day - ONE_DAY)),
    ]
    run_in_parallel(dataset.spark, write_tasks)
    return model.as_of


def _import_published(table: DayPartitionedTable, root: str, score_column: str) -> None:
    schema = StructType(
        [
            StructField(score_column, DOUBLE) if field.name == "score" else field
            for field in table.schema
        ]
    )
    source_table = DayPartitionedTable(table.spark, root, schema, file_format="csv")
    df = source_table.read_present()
    with format_errors(root, schema.names[:-1]):
        table.write(
            df.withColumn("score", df[score_column].try_cast("int")),
            source_table.present(),
            regroup=False,
        )


def _read_external_curated(
    spark: SparkSession, root: str, table: RawTable
) -> DataFrame:
    if not (
        folders := files.find(spark, f"{root}/dt={files.ANY_DAY_GLOB}/{table.name}")
    ):
        return create_small_df(spark, [], table.curated)
    for folder in folders:
        if missing_columns := set(table.columns).difference(
            spark.read.parquet(folder).columns
        ):
            raise DeliveryError(
                f"{folder} lacks the column {', '.join(sorted(missing_columns))}"
            )
    return (
        spark.read.schema(table.curated)
        .parquet(*folders)
        .withColumn("dt", files.input_file_day("dt"))
    )
