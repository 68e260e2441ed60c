"""CLI for full pipeline runs, individual stages, maintenance jobs, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adoptgauge.days import DayRange, parse_day
from adoptgauge.errors import AdoptgaugeError, InvalidSettingError
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.training import DEFAULT_TRAINING_DAYS
from adoptgauge.operators.features import Scope
from adoptgauge.operators.hysteresis import DEFAULT_DELTA
from adoptgauge.plans import daily, erasure, importing, live, stages, upkeep
from adoptgauge.queries import discover_queries
from adoptgauge.schemas import RAW_TABLES
from adoptgauge.session import build_session
from adoptgauge.sources.catalog import Catalog
from adoptgauge.sources.dataset import open_dataset
from adoptgauge.sources.deliveries import Deliveries
from adoptgauge.sources.store import Store

Arguments = argparse.Namespace


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the daily pipeline from CSV deliveries to served segments and metrics, skipping completed stages."""
    daily.run_daily(
        Store(spark, args.store),
        _get_deliveries(spark, args),
        args.as_of,
        _build_run_settings(args),
        args.redo,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill every day from --first-day to --as-of, skipping completed stages."""
    store = Store(spark, args.store)
    deliveries = _get_deliveries(spark, args)
    daily.backfill(
        store,
        deliveries,
        args.first_day,
        _get_day_range(args).last,
        _build_run_settings(args),
        args.redo,
    )


def _curate(spark: SparkSession, args: Arguments) -> None:
    """Convert a day's seven CSV deliveries into curated Parquet tables."""
    stages.curate(
        Store(spark, args.store), _get_deliveries(spark, args), _get_day_range(args)
    )


def _build_features(spark: SparkSession, args: Arguments) -> None:
    """Build a day's customer features from the curated tables."""
    stages.build_features(Store(spark, args.store), _get_day_range(args), args.scope)


def _publish_scores(spark: SparkSession, args: Arguments) -> None:
    """Publish a day's scores."""
    stages.score(Store(spark, args.store), _get_day_range(args))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit and store a day's segmentation model."""
    stages.train(
        Store(spark, args.store), _get_day_range(args), args.training_days, args.seed
    )


def _assign_segments(spark: SparkSession, args: Arguments) -> None:
    """Publish a day's segments, applying hysteresis against the previous day's assignments."""
    stages.assign(
        Store(spark, args.store), _get_day_range(args), args.delta, args.model_as_of
    )


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Append a day's monitoring metrics."""
    stages.monitor(Store(spark, args.store), _get_day_range(args))


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Register all published days in the SQL catalog and write the extract for BI tools."""
    catalog = Catalog(Store(spark, args.store), args.database)
    catalog.serve_scores()
    catalog.serve_segments()
    catalog.export_segments()


def _evaluate_alarms(spark: SparkSession, args: Arguments) -> None:
    """Store the alarm states for all days up to --as-of and show the states for that day."""
    store = Store(spark, args.store)
    day_range = _get_day_range(args)
    upkeep.evaluate_and_store_alarms(
        store, store.metrics.read(), through=day_range.last
    ).filter(day_range.covers("day")).show()


def _merge_registers(spark: SparkSession, args: Arguments) -> None:
    """Merge a completed day into the customer, order and segment registers."""
    store = Store(spark, args.store)
    deliveries = _get_deliveries(spark, args)
    day_range = _get_day_range(args)
    customers, statements, trades = (
        deliveries.read(RAW_TABLES[n], day_range)
        for n in ("customers", "statements", "trades")
    )
    upkeep.merge_customers(store, customers, statements)
    upkeep.merge_trades(store, trades)
    upkeep.merge_segments(store, store.segments.require(day_range))


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Restate the features and scores for --first-day, including late-arriving rows up to --as-of."""
    store = Store(spark, args.store)
    day_range = DayRange.of(args.first_day, _get_day_range(args).last)
    upkeep.restate_from_landing(
        store, _get_deliveries(spark, args), day_range, args.scope
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the available data, or keep it running with --every."""
    context = live.Site(
        Store(spark, args.store),
        _get_deliveries(spark, args),
        _get_day_range(args).last,
        args.max_batch_bytes,
    )
    live.run_stream(context, args.job, args.every)


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import a legacy system's history into a store, from an archive or from daily partition folders."""
    if not (
        args.archive or args.curated or args.features or args.scores or args.segments
    ):
        raise InvalidSettingError(
            "name what to import with --archive, --curated, --features, --scores or --segments"
        )
    store = Store(spark, args.store)
    if args.archive:
        importing.import_history(open_dataset(spark, args.archive), store)
    if args.curated:
        importing.import_curated_folders(store, args.curated.rstrip("/"))
    if args.features:
        importing.import_feature_folders(store, args.features.rstrip("/"))
    if args.scores:
        importing.import_score_folders(
            store, args.scores.rstrip("/"), args.score_column, args.database
        )
    if args.segments:
        importing.import_segment_folders(
            store, args.segments.rstrip("/"), args.score_column
        )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a published day's segment changes as inserts, updates and deletes for downstream systems."""
    store = Store(spark, args.store)
    store.segments.require(_get_day_range(args))
    upkeep.export_changes(store, _get_day_range(args))


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Delete the listed customers from every stored day and show the deleted row count per table."""
    audit_df = erasure.erase_customers(
        Store(spark, args.store), spark.read.parquet(args.ids)
    )
    audit_df.groupBy("table_name").sum("rows_erased").show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a store or an archive, and show the first rows or write the full result."""
    query = discover_queries()[args.name]
    settings = dict(args.set)
    valid_names = list(inspect.signature(query).parameters)[2:]
    if unknown_names := sorted(settings.keys() - valid_names):
        raise InvalidSettingError(
            f"{args.name} has no setting {unknown_names[0]}; it has: {', '.join(valid_names) or 'none'}"
        )
    result_df = query(spark, args.data, **settings)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE. The value is decoded as JSON (e.g. numbers and lists), falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_OPTIONS = {
    "--store": dict(
        required=True, help="the shared folder that holds all written tables"
    ),
    "--landing": dict(
        help="the folder in which the CSV deliveries arrive (default: landing/ in the store)"
    ),
    "--as-of": dict(
        type=parse_day, help="the day, as YYYY-MM-DD (default: today in UTC)"
    ),
    "--first-day": dict(
        type=parse_day, required=True, help="the first day, as YYYY-MM-DD"
    ),
    "--redo": dict(action="store_true", help="run finished stages again too"),
    "--scope": dict(
        type=Scope,
        choices=list(Scope),
        default=Scope.DELIVERY,
        help="which events count for a day",
    ),
    "--training-days": dict(
        type=int, default=DEFAULT_TRAINING_DAYS, help="feature days to fit on"
    ),
    "--seed": dict(type=int, default=DEFAULT_SEED, help="the seed of the fit"),
    "--delta": dict(
        type=float,
        default=DEFAULT_DELTA,
        help="the score move from which a segment may change",
    ),
    "--model-as-of": dict(
        type=parse_day, help="assign with the model stored on this day, and fit none"
    ),
    "--database": dict(
        default=daily.DEFAULT_DATABASE, help="the database of the served tables"
    ),
    "--archive": dict(
        help="a folder that holds features, segments, models and points as <name>.parquet"
    ),
    "--curated": dict(
        help="a folder of dt=<day>/<table>/ folders with curated Parquet tables"
    ),
    "--features": dict(help="a folder of dt=<day>/ folders with Parquet features"),
    "--scores": dict(help="a folder of dt=<day>/ folders with CSV scores"),
    "--segments": dict(help="a folder of dt=<day>/ folders with CSV segments"),
    "--score-column": dict(
        default="score", help="what the header of those CSV files calls the score"
    ),
    "--ids": dict(required=True, help="a Parquet table with the column customer_id"),
    "job": dict(choices=list(live.STREAMS), help="the streaming job"),
    "--every": dict(help="the trigger interval, such as '1 minute'"),
    "--max-batch-bytes": dict(
        type=int, help="how much of a delivered table one batch may take"
    ),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="one of: %(choices)s"
    ),
    "--data": dict(
        required=True,
        help="a store, or an archive that holds the tables as <name>.parquet",
    ),
    "--set": dict(
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the query",
    ),
    "--output": dict(help="a new folder for the result as Parquet"),
}
_DAY_OPTIONS = ("--store", "--as-of")
_LANDING_OPTIONS = (*_DAY_OPTIONS, "--landing")
_RUN_OPTIONS = (
    *_LANDING_OPTIONS,
    "--redo",
    "--scope",
    "--training-days",
    "--seed",
    "--delta",
    "--model-as-of",
    "--database",
)
_IMPORT_OPTIONS = ("--archive", "--curated", "--features", "--scores", "--segments")
_COMMANDS = {
    "run": (_run, _RUN_OPTIONS),
    "backfill": (_backfill, ("--first-day", *_RUN_OPTIONS)),
    "curate": (_curate, _LANDING_OPTIONS),
    "features": (_build_features, (*_DAY_OPTIONS, "--scope")),
    "score": (_publish_scores, _DAY_OPTIONS),
    "train": (_train, (*_DAY_OPTIONS, "--training-days", "--seed")),
    "assign": (_assign_segments, (*_DAY_OPTIONS, "--delta", "--model-as-of")),
    "monitor": (_monitor, _DAY_OPTIONS),
    "serve": (_serve, ("--store", "--database")),
    "alarms": (_evaluate_alarms, _DAY_OPTIONS),
    "registers": (_merge_registers, _LANDING_OPTIONS),
    "restate": (_restate, ("--first-day", *_LANDING_OPTIONS, "--scope")),
    "stream": (_stream, ("job", *_LANDING_OPTIONS, "--every", "--max-batch-bytes")),
    "import": (_import, ("--store", *_IMPORT_OPTIONS, "--score-column", "--database")),
    "export": (_export, _DAY_OPTIONS),
    "erase": (_erase, ("--store", "--ids")),
    "query": (_query, ("name", "--data", "--set", "--output")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for an operator-actionable failure and 2 for a usage error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adoptgauge").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except AdoptgaugeError as error:
        print(f"adoptgauge: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "adoptgauge", description="Digital-adoption scores and customer segments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_day_range(args: Arguments) -> DayRange:
    return DayRange.of(args.as_of)


def _get_deliveries(spark: SparkSession, args: Arguments) -> Deliveries:
    root = args.landing or Store(spark, args.store).landing.root
    return Deliveries(spark, root.rstrip("/"))


def _build_run_settings(args: Arguments) -> daily.RunSettings:
    return daily.RunSettings(
        args.scope,
        args.model_as_of,
        args.training_days,
        args.seed,
        args.delta,
        args.database,
    )
