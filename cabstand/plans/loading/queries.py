"""File load queries that run on the CSV files archived in a dataset directory.

Each run restores the files it needs and writes to new scratch locations. Several queries rerun or resume a
load, as happens in production, because the loads must be idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower

from cabstand.functions.money import TOTAL_TYPE, exact_sum, exact_sum_or_zero
from cabstand.operators import indexing
from cabstand.operators.projection import add_constants, union_all
from cabstand.periods import Month, month_range, months_of
from cabstand.plans.loading.convert import Converter
from cabstand.plans.loading.first_deliveries import (
    merge_source_files,
    withdraw_source_file,
)
from cabstand.plans.loading.inference import infer_column_types
from cabstand.plans.loading.monthly import (
    EltLoad,
    EtlLoad,
    MonthlyLoad,
    get_key_columns,
)
from cabstand.plans.loading.quarantine import load_with_quarantine
from cabstand.plans.loading.replacing import rebuild_from_files
from cabstand.plans.loading.tolerant import tolerant_scan
from cabstand.scratch import scratch_path
from cabstand.services import ALL_SERVICES, FHV, GREEN, TAXIS, YELLOW, Service
from cabstand.session import map_concurrently
from cabstand.sinks.database import Database
from cabstand.sinks.lake import Lake
from cabstand.sinks.partitioning import by_pickup_date
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.archive import (
    list_archived_months,
    restore_csv_files,
    restore_zone_file,
)
from cabstand.sources.dataset import Dataset
from cabstand.sources.inline import inline_table
from cabstand.sources.monthly_files import find_monthly_files, match_monthly_files
from cabstand.sources.trips import delivered_before, delivered_since

# Output columns for the union of the yellow and green taxi tables.
_TAXI_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "ehail_fee",
)


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the 2019 taxi files in the lake, rerun for all months, and return the raw lines."""
    dataset = Dataset(spark, data_dir)
    source = restore_csv_files(dataset, TAXIS)
    lake = Lake(spark, scratch_path(spark, "lake"))
    all_months = list_archived_months(dataset)

    def land_service(service: Service) -> None:
        lake.land(source, service, months_of(2019))
        lake.land(source, service, all_months)

    map_concurrently(spark, land_service, TAXIS)
    return lake.read_lines(TAXIS)


def load_month_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green table after merging February 2019, January, and February again on the five-plus-two-column hash key."""
    source = restore_csv_files(
        Dataset(spark, data_dir), [GREEN], [Month(2019, 1), Month(2019, 2)]
    )
    loader = EtlLoad(Warehouse.scratch(spark, "etl"), source)
    for month in (2, 1, 2):
        loader.load_month(GREEN, 2019, month)
    return loader.target(GREEN).read()


def backfill_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both taxi tables for 2019 and 2020 on the seven-column hash key, resuming halfway."""
    source = restore_csv_files(Dataset(spark, data_dir), TAXIS, months_of(2019, 2020))
    return _backfill(EtlLoad(Warehouse.scratch(spark, "etl"), source))


def load_month_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow table after merging January 2019, February, and January again on the five-column hash key."""
    loader = _create_elt_load(
        Dataset(spark, data_dir), [YELLOW], [Month(2019, 1), Month(2019, 2)]
    )
    for month in (1, 2, 1):
        loader.load_month(YELLOW, 2019, month)
    return _with_hex_id(loader.target(YELLOW).scan())


def backfill_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both date-partitioned taxi tables for 2019 and 2020 on the five-column hash key, resuming halfway."""
    loader = _create_elt_load(Dataset(spark, data_dir), TAXIS, months_of(2019, 2020))
    return _with_hex_id(_backfill(loader, "pickup_date"))


def convert_taxi_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both raw taxi tables after converting 2019 to Parquet and then resuming over 2019 and 2020."""
    raw_tables = _convert(
        Dataset(spark, data_dir), TAXIS, months_of(2019), months_of(2019, 2020)
    )
    return _union_service_tables(raw_tables).select(
        "service", "file_month", *_TAXI_COLUMNS, "airport_fee"
    )


def convert_fhv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw for-hire table after converting the first half of 2019 and then resuming over the full year."""
    raw_tables = _convert(
        Dataset(spark, data_dir),
        [FHV],
        month_range(Month(2019, 1), Month(2019, 6)),
        months_of(2019),
    )
    return raw_tables[FHV].select("file_month", *FHV.columns)


def tolerant_multi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from all readable files from 2019-01 to 2021-02 and return each requested file's status."""
    months = month_range(Month(2019, 1), Month(2021, 2))
    source = restore_csv_files(Dataset(spark, data_dir), ALL_SERVICES, months)
    result = tolerant_scan(spark, source, ALL_SERVICES, months)
    Warehouse.scratch(spark, "scan").table("trips").replace(result.trips)
    return result.status_report()


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its values."""
    dataset = Dataset(spark, data_dir)
    source = restore_csv_files(dataset, ALL_SERVICES)
    return infer_column_types(
        spark,
        find_monthly_files(spark, source, ALL_SERVICES, list_archived_months(dataset)),
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines into each service's table and return the quarantined lines with rejection reasons."""
    dataset = Dataset(spark, data_dir)
    files = dataset.table("trip_files")
    lines = dataset.table("trip_csv_lines")
    warehouse = Warehouse.scratch(spark, "validated")
    lines_dir = scratch_path(spark, "lines")
    return load_with_quarantine(warehouse, files, lines, lines_dir).quarantined


def add_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add zero-based global and per-file indexes to all CSV lines, ordered by file name and line ID."""
    lines = (
        Dataset(spark, data_dir).table("trip_csv_lines").select("line_id", "file_name")
    )
    indexed = indexing.add_row_index(lines, ["file_name", "line_id"])
    return indexing.add_group_index(indexed, ["file_name"], "file_index")


def merge_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yellow files by year, reporting row counts before the merge, after a simulated failure and after a retry."""
    table = Warehouse.scratch(spark, "drill").table(
        YELLOW.table, by_pickup_date(YELLOW.pickup)
    )
    yellow_trips = Dataset(spark, data_dir).table(YELLOW.table)
    report, rows_before = [], 0
    for year, input_count in sorted(
        yellow_trips.groupBy(F.year("file_month")).count().collect()
    ):
        batch = delivered_before(
            delivered_since(yellow_trips, Month(year, 1)), Month(year + 1, 1)
        )
        with suppress(InterruptedError):
            merge_source_files(
                _FailBeforeCommitTable(spark, table.name, table.partitioning),
                YELLOW,
                batch,
            )
        rows_after_failure = table.scan().count()
        merge_source_files(table, YELLOW, batch)
        rows_after, total = (
            table.scan().agg(count("*"), exact_sum_or_zero("total_amount")).first()
        )
        report.append(
            (
                year,
                input_count,
                rows_after - rows_before,
                rows_before,
                rows_after_failure,
                rows_after,
                total,
            )
        )
        rows_before = rows_after
    count_schema = dict.fromkeys(
        ("offered", "inserted", "rows_before", "rows_after_stop", "rows_after"),
        "bigint",
    )
    return inline_table(
        spark, report, {"file_year": "int", **count_schema, "total_after": TOTAL_TYPE}
    )


def withdraw_file(
    spark: SparkSession, data_dir: str, month: Month = Month(2019, 6)
) -> DataFrame:
    """Return the insert-only table of all yellow trips after rolling back one month's file."""
    table = Warehouse.scratch(spark, "withdrawal").table(
        YELLOW.table, by_pickup_date(YELLOW.pickup)
    )
    yellow_trips = Dataset(spark, data_dir).table(YELLOW.table)
    merge_source_files(table, YELLOW, yellow_trips)
    withdraw_source_file(table, YELLOW, yellow_trips, month)
    columns = (
        "unique_row_id",
        "file_month",
        *get_key_columns(YELLOW),
        "fare_amount",
        "total_amount",
        "restored",
    )
    return table.read().select(*columns)


def rebuild_or_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table as each half-year of yellow files is added, reporting the status and resulting metrics."""
    files = match_monthly_files(
        spark, restore_csv_files(Dataset(spark, data_dir), [YELLOW]), ["*"]
    )
    table = Warehouse.scratch(spark, "rebuild").table(YELLOW.table)
    agg_exprs = (
        count("*"),
        F.max(YELLOW.pickup),
        exact_sum("tip_amount"),
        exact_sum("total_amount"),
    )
    accepted_files, report = [], []
    for half_year, new_files in groupby(
        files, lambda file: file.month.plus(-((file.month.month - 1) % 6))
    ):
        candidate_files = [*accepted_files, *new_files]
        if replaced := rebuild_from_files(table, candidate_files):
            accepted_files = candidate_files
        metrics = (
            table.read().agg(*agg_exprs).first()
            if table.exists()
            else (0, None, None, None)
        )
        report.append(
            (half_year.first_day, "replaced" if replaced else "failed", *metrics)
        )
    schema = {
        "half_year": "date",
        "status": "string",
        "row_count": "bigint",
        "latest_pickup": "timestamp_ntz",
    }
    return inline_table(
        spark, report, {**schema, "tip_amount": TOTAL_TYPE, "total_amount": TOTAL_TYPE}
    )


class _FailBeforeCommitTable(Table):
    """A table that simulates a failure after a write is staged and recorded, but before any rows are published."""

    def _publish(self, folder: str) -> None:
        raise InterruptedError(f"stopped before publishing {folder}")


def _create_elt_load(
    dataset: Dataset, services: Sequence[Service], months: Sequence[Month]
) -> EltLoad:
    lake = Lake(dataset.spark, scratch_path(dataset.spark, "lake"))
    return EltLoad(
        Warehouse.scratch(dataset.spark, "elt"),
        restore_csv_files(dataset, services, months),
        lake,
    )


def _backfill(loader: MonthlyLoad, *extra_columns: str) -> DataFrame:
    def backfill_service(service: Service) -> DataFrame:
        loader.backfill(service, Month(2019, 1), Month(2019, 12))
        loader.backfill(service, Month(2019, 1), Month(2020, 12))
        return loader.target(service).scan()

    tables = dict(zip(TAXIS, map_concurrently(loader.spark, backfill_service, TAXIS)))
    return _union_service_tables(tables).select(
        "service", "unique_row_id", "filename", *_TAXI_COLUMNS, *extra_columns
    )


def _convert(
    dataset: Dataset,
    services: Sequence[Service],
    initial_months: Sequence[Month],
    months: Sequence[Month],
) -> dict[Service, DataFrame]:
    spark = dataset.spark
    converter = Converter(
        spark,
        restore_csv_files(dataset, services, months),
        scratch_path(spark, "converted"),
    )
    map_concurrently(
        spark, lambda service: converter.convert(service, initial_months), services
    )
    return converter.build_raw_tables(Warehouse.scratch(spark, "raw"), services, months)


def _union_service_tables(tables: dict[Service, DataFrame]) -> DataFrame:
    def standardize_columns(service: Service, df: DataFrame) -> DataFrame:
        renames = {
            service.pickup: "pickup_datetime",
            service.dropoff: "dropoff_datetime",
        }
        return add_constants(df.withColumnsRenamed(renames), {"service": service.name})

    return union_all(
        (standardize_columns(service, df) for service, df in tables.items()),
        fill_missing=True,
    )


def _with_hex_id(df: DataFrame) -> DataFrame:
    return df.withColumn("unique_row_id", lower(F.hex("unique_row_id")))
