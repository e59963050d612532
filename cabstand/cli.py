"""Command-line interface for ``spark-submit`` and schedulers. ``python -m cabstand --help`` lists the commands."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cabstand.periods import Month, TimeWindow, month_range
from cabstand.plans.daily.job import DailyReportJob
from cabstand.plans.loading import relational
from cabstand.plans.loading.convert import Converter
from cabstand.plans.loading.monthly import EltLoad, EtlLoad
from cabstand.plans.loading.replacing import load_lookup
from cabstand.plans.star.build import StarSchema
from cabstand.quality.checks import report_checks
from cabstand.services import SERVICES_BY_NAME, Service
from cabstand.session import build_session
from cabstand.sinks import compaction
from cabstand.sinks.database import DEFAULT_BATCH_SIZE, URL_SETTING, Database
from cabstand.sinks.lake import Lake
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.dataset import LOOKUPS, TABLE_SCHEMAS, CatalogDataset, Dataset
from cabstand.streaming.borough_demand import BoroughDemandStream
from cabstand.streaming.daily_report import DailyReportStream
from cabstand.streaming.file_ingest import FileIngestStream
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.quality_gate import QualityGateStream
from cabstand.streaming.trip_upsert import TripUpsertStream

_AREAS = ("loading", "star", "daily", "layout", "audits", "reports", "learning")
_QUERY_MODULES = (
    *(f"cabstand.plans.{area}.queries" for area in _AREAS),
    "cabstand.streaming.queries",
)


def get_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a dataset directory, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on a dataset directory, and show the result or write it as Parquet."""
    result_df = get_dataset_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def load_trips(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table in the database at spark.cabstand.jdbc.url with one month of yellow trips."""
    database = Database(spark, spark.conf.get(URL_SETTING))
    relational.load_trips(
        database,
        args.source,
        args.table,
        args.month.year,
        args.month.month,
        args.batch_size,
    )


def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table in the database at spark.cabstand.jdbc.url with the zone CSV file."""
    relational.load_zones(
        Database(spark, spark.conf.get(URL_SETTING)), args.source, args.table
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Decompress gzipped monthly files into the data lake as plain CSV."""
    for service in _resolve_services(args):
        Lake(spark, args.lake).land(
            args.source, service, month_range(args.first, args.last)
        )


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert gzipped monthly files to Parquet and define a raw table per service."""
    converter = Converter(spark, args.source, args.destination)
    converter.build_raw_tables(
        _build_warehouse(spark, args),
        _resolve_services(args),
        month_range(args.first, args.last),
    )


def seed(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a lookup table from a CSV file, unless the file has missing or duplicate keys."""
    key_column = next(iter(TABLE_SCHEMAS[args.lookup]))
    load_lookup(
        _build_warehouse(spark, args),
        args.source,
        args.lookup,
        key_column,
        args.null_markers,
    )


def etl(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge monthly taxi files into tables keyed on the seven-column hash."""
    for service in _resolve_services(args):
        EtlLoad(_build_warehouse(spark, args), args.source).backfill(
            service, args.first, args.last
        )


def elt(spark: SparkSession, args: Namespace) -> None:
    """Land monthly taxi files and merge them into date-partitioned tables keyed on the five-column hash."""
    for service in _resolve_services(args):
        EltLoad(
            _build_warehouse(spark, args), args.source, Lake(spark, args.lake)
        ).backfill(service, args.first, args.last)


def star(spark: SparkSession, args: Namespace) -> None:
    """Build or update the star schema, run its data quality checks and show a summary of its models."""
    dataset = _build_dataset(spark, args).in_small_tasks()
    star_schema = StarSchema(
        _build_warehouse(dataset.spark, args), TimeWindow.parse(args.start, args.end)
    )
    star_schema.build(dataset, args.full_refresh)
    star_schema.summary().show(truncate=False)


def check(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks on an existing star schema without rebuilding it, and fail if any check fails."""
    dataset = _build_dataset(spark, args).in_small_tasks()
    star_schema = StarSchema(
        _build_warehouse(dataset.spark, args), TimeWindow.parse(args.start, args.end)
    )
    star_schema.define_views(dataset)
    report_checks(star_schema.check_suites(), required=True)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a partitioned trip table."""
    compaction.compact(
        _build_warehouse(spark, args).trip_table(args.table, args.pickup)
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Report daily payments for a time window from monthly Parquet files, in one run or as a resumable backfill."""
    job = DailyReportJob(_build_warehouse(spark, args))
    window = TimeWindow.parse(args.start, args.end)
    payment_lookup_df = _build_dataset(spark, args).table("payment_lookup")
    if args.months_per_window:
        job.backfill(
            args.source,
            payment_lookup_df,
            window,
            args.months_per_window,
            _resolve_services(args),
        )
    else:
        job.run(args.source, payment_lookup_df, window, _resolve_services(args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it has processed all available files in its source directory, then stop."""
    dataset = _build_dataset(spark, args)
    warehouse = _build_warehouse(spark, args)
    inbox = Inbox(args.source)
    job_factories = {
        "ingest": lambda: FileIngestStream(warehouse, inbox, args.state),
        "daily": lambda: DailyReportStream(
            warehouse, inbox, args.state, dataset.table("payment_lookup")
        ),
        "upsert": lambda: TripUpsertStream(warehouse, inbox, args.state),
        "demand": lambda: BoroughDemandStream(
            warehouse, inbox, args.state, dataset.zones()
        ),
        "gate": lambda: QualityGateStream(spark, inbox, args.state, dataset.zones()),
    }
    job_factories[args.job]().run()


_ARGUMENTS = {
    "name": {
        "choices": sorted(get_dataset_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": ["ingest", "daily", "upsert", "demand", "gate"]},
    "lookup": {"choices": LOOKUPS},
    "--data": {
        "required": True,
        "help": "dataset folder with the raw tables and lookups",
    },
    "--raw": {
        "required": True,
        "help": "path of a dataset folder, or a namespace filled by convert and seed",
    },
    "--null-markers": {"nargs": "*", "default": [], "help": "texts to read as null"},
    "--output": {"help": "new folder for the result as Parquet"},
    "--source": {"required": True, "help": "where the delivered files are"},
    "--lake": {"required": True, "help": "root of the landed CSV files"},
    "--destination": {"required": True, "help": "root of the converted Parquet files"},
    "--state": {
        "required": True,
        "help": "shared folder in which this job keeps its checkpoint",
    },
    "--table": {"required": True},
    "--pickup": {
        "default": "pickup_datetime",
        "help": "the time column that the table is partitioned on",
    },
    "--batch-size": {"type": int, "default": DEFAULT_BATCH_SIZE},
    "--namespace": {"required": True, "help": "catalog namespace of the job's tables"},
    "--location": {"help": "where to create the namespace if it is absent"},
    "--grain": {
        "choices": ["day", "month"],
        "default": "month",
        "help": "partition period of trip tables",
    },
    "--services": {"required": True, "nargs": "+", "choices": list(SERVICES_BY_NAME)},
    "--month": {"required": True, "type": Month.parse, "metavar": "YYYY-MM"},
    "--first": {"required": True, "type": Month.parse, "metavar": "YYYY-MM"},
    "--last": {"required": True, "type": Month.parse, "metavar": "YYYY-MM"},
    "--start": {"required": True, "help": "first date of the window"},
    "--end": {"required": True, "help": "first date after the window"},
    "--months-per-window": {"type": int},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the fact instead of adding to it",
    },
}
_WAREHOUSE_OPTIONS = ("--namespace", "--location", "--grain")
_SOURCE_FILE_OPTIONS = ("--source", "--services", "--first", "--last")
_COMMANDS = {
    query: ("name", "--data", "--output"),
    load_trips: ("--source", "--month", "--table", "--batch-size"),
    load_zones: ("--source", "--table"),
    land: (*_SOURCE_FILE_OPTIONS, "--lake"),
    convert: (*_SOURCE_FILE_OPTIONS, "--destination", *_WAREHOUSE_OPTIONS),
    seed: ("lookup", "--source", "--null-markers", *_WAREHOUSE_OPTIONS),
    etl: (*_SOURCE_FILE_OPTIONS, *_WAREHOUSE_OPTIONS),
    elt: (*_SOURCE_FILE_OPTIONS, "--lake", *_WAREHOUSE_OPTIONS),
    star: ("--raw", "--start", "--end", "--full-refresh", *_WAREHOUSE_OPTIONS),
    check: ("--raw", "--start", "--end", *_WAREHOUSE_OPTIONS),
    compact: ("--table", "--pickup", *_WAREHOUSE_OPTIONS),
    daily: (
        "--source",
        "--raw",
        "--services",
        "--start",
        "--end",
        "--months-per-window",
        *_WAREHOUSE_OPTIONS,
    ),
    stream: ("job", "--source", "--raw", "--state", *_WAREHOUSE_OPTIONS),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments, storing the subcommand's handler in ``run``."""
    parser = ArgumentParser(prog="cabstand")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    # Commands that use warehouse tables need a persistent catalog; temporary tables should stay out of it.
    catalog = "hive" if "namespace" in args else "in-memory"
    with build_session(
        f"cabstand-{args.run.__name__}",
        settings={"spark.sql.catalogImplementation": catalog},
    ) as spark:
        args.run(spark, args)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location, args.grain)


def _build_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return (
        Dataset(spark, args.raw) if "/" in args.raw else CatalogDataset(spark, args.raw)
    )


def _resolve_services(args: Namespace) -> list[Service]:
    return [SERVICES_BY_NAME[name] for name in args.services]
