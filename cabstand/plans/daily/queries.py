"""Daily report jobs that run on a dataset directory. Each run writes its tables to a new scratch namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.filters import filter_not_null
from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.plans.daily import models
from cabstand.plans.daily.job import DailyReportJob
from cabstand.services import ALL_SERVICES
from cabstand.sinks import incremental
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.archive import restore_parquet_files
from cabstand.sources.dataset import Dataset
from cabstand.sources.trips import (
    COMPOSITE_KEY,
    TIME_COLUMNS,
    split_into_batches,
    filter_by_pickup_window,
)

DEFAULT_WINDOW = TimeWindow.parse("2019-01-15", "2020-12-15")


def canonical_ingest(
    spark: SparkSession, data_dir: str, window: TimeWindow = REPORTING_YEARS
) -> DataFrame:
    """Load the window's monthly files for all three services and return the 24-column ingestion table."""
    _, job, source = _open(spark, data_dir, window)
    job.ingest(source, window, ALL_SERVICES)
    return job.ingested.read()


def stage_window(
    spark: SparkSession, data_dir: str, window: TimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stage, validate and return the window's trips with payment names, deduplicated by composite key."""
    dataset = Dataset(spark, data_dir).in_small_tasks(ALL_SERVICES)
    trips = models.with_ingestion_names(dataset.trips(ALL_SERVICES))
    return DailyReportJob(Warehouse.scratch(spark, "daily")).stage(
        trips, dataset.table("payment_lookup"), window
    )


def daily_payment_report(
    spark: SparkSession, data_dir: str, window: TimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report fares by day, service and payment type from the window's monthly files, newest first."""
    dataset, job, source = _open(spark, data_dir, window)
    return job.run(source, dataset.table("payment_lookup"), window, ALL_SERVICES)


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2019 and 2020 in six-month windows, resuming after the third is ingested but not yet published."""
    dataset, job, source = _open(spark, data_dir, REPORTING_YEARS)
    payments = dataset.table("payment_lookup")
    job.backfill(source, payments, TimeWindow.years(2019, 2019), 6, ALL_SERVICES)
    job.ingest(source, TimeWindow.parse("2020-01-01", "2020-07-01"), ALL_SERVICES)
    return job.backfill(source, payments, REPORTING_YEARS, 6, ALL_SERVICES)


def top_payment_types(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` payment types by deduplicated trip count in 2019 and 2020."""
    dataset = Dataset(spark, data_dir).in_small_tasks(ALL_SERVICES)
    trips = models.with_ingestion_names(dataset.trips(ALL_SERVICES))
    staged = models.stage_window(
        trips, dataset.table("payment_lookup"), REPORTING_YEARS
    )
    return models.get_top_payment_types(models.daily_payments(staged), k)


def delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete+insert yearly batches keyed on pickup time and service, replay the last batch, and return the table."""
    trips = models.with_ingestion_names(Dataset(spark, data_dir).trips(ALL_SERVICES))
    trips = filter_not_null(trips, "pickup_datetime").select(
        "taxi_type", *COMPOSITE_KEY, "file_month"
    )
    table = Warehouse.scratch(spark, "daily").trip_table("trips")
    batches = split_into_batches(trips, months=12)
    for batch in (*batches, batches[-1]):
        incremental.delete_insert(table, batch, models.INGESTION_KEY)
    return table.read()


def replace_time_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all taxi trips after overwriting 2000 through 2019 with only the 2019 trips that have a vendor ID."""
    trips = models.with_ingestion_names(Dataset(spark, data_dir).trips())
    trips = trips.select(
        "taxi_type",
        "vendor_id",
        *TIME_COLUMNS,
        "pickup_location_id",
        "fare_amount",
        "file_month",
    )
    table = Warehouse.scratch(spark, "daily").trip_table("trips")
    table.append(trips)
    cleaned = filter_by_pickup_window(
        filter_not_null(trips, "vendor_id"), TimeWindow.years(2019, 2019)
    )
    incremental.replace_time_interval(
        table, cleaned, "pickup_datetime", TimeWindow.years(2000, 2019)
    )
    return table.read()


def _open(
    spark: SparkSession, data_dir: str, window: TimeWindow
) -> tuple[Dataset, DailyReportJob, str]:
    dataset = Dataset(spark, data_dir)
    source = restore_parquet_files(dataset, ALL_SERVICES, window.months())
    return dataset, DailyReportJob(Warehouse.scratch(spark, "daily")), source
