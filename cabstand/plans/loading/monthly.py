"""Incrementally load monthly taxi files into one table per service, inserting only rows with a new hash.

The ETL and ELT pipelines both stage parsed rows, reject any file with a malformed line, and merge the rest.
They differ in where parsing happens, in their column types, and in their deduplication keys.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cabstand.functions.keys import normalize_number, row_hash_binary, row_hash_hex
from cabstand.operators.projection import parse_and_flag
from cabstand.periods import Month, month_range
from cabstand.services import Schema, Service, TypeMapping
from cabstand.sinks.incremental import merge_insert_only
from cabstand.sinks.lake import Lake
from cabstand.sinks.partitioning import by_pickup_date
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.csv_files import add_source_file, scan_by_position
from cabstand.sources.monthly_files import (
    MonthlyFile,
    find_monthly_files,
    require_monthly_file,
)

log = logging.getLogger(__name__)

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "MD5 of the columns that identify a trip; repeats within one file share it",
    "filename": "Monthly file that first delivered the trip",
    "vendorid": "Supplier of the meter",
    "tpep_pickup_datetime": "Wall-clock time at which the meter started",
    "tpep_dropoff_datetime": "Wall-clock time at which the meter stopped",
    "lpep_pickup_datetime": "Wall-clock time at which the meter started",
    "lpep_dropoff_datetime": "Wall-clock time at which the meter stopped",
    "passenger_count": "Passengers, as keyed in by hand",
    "trip_distance": "Metered miles",
    "ratecodeid": "Tariff in force when the trip ended",
    "store_and_fwd_flag": "Y if the record waited in the vehicle for a connection",
    "pulocationid": "Zone of the pickup",
    "dolocationid": "Zone of the dropoff",
    "payment_type": "How the trip was paid; see the payment lookup",
    "trip_type": "1 for a street hail, 2 for a dispatch",
    "fare_amount": "Metered fare in dollars, negative in a reversal",
    "extra": "Peak and night supplements",
    "mta_tax": "Transit tax",
    "tip_amount": "Card tip; cash tips are not recorded",
    "tolls_amount": "Tolls paid on the way",
    "ehail_fee": "Fee for booking by app",
    "improvement_surcharge": "Flat surcharge per trip",
    "total_amount": "Amount charged, which should be the sum of the charges",
    "congestion_surcharge": "Surcharge for the congestion area",
    "pickup_date": "Date of the pickup; the partition column",
}


@dataclass(frozen=True)
class LoadReport:
    """The names of the merged files, and the malformed line count for each rejected file."""

    loaded: list[str] = field(default_factory=list)
    refused: dict[str, int] = field(default_factory=dict)


def get_key_columns(service: Service) -> list[str]:
    """Return the five source columns that are the first inputs to every row hash."""
    return ["vendorid", service.pickup, service.dropoff, "pulocationid", "dolocationid"]


class MonthlyLoad(ABC):
    """Loads the gzipped files in ``source`` into the warehouse's ``<service>_tripdata`` tables."""

    typing: TypeMapping
    id_type: str

    def __init__(self, warehouse: Warehouse, source: str) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.source = source

    def load_month(self, service: Service, year: int, month: int) -> LoadReport:
        """Merge one monthly file, which must exist. The load is idempotent."""
        return self._load(
            service,
            [
                require_monthly_file(
                    self.spark, self.source, service, Month(year, month)
                )
            ],
        )

    def backfill(
        self, service: Service, start_month: Month, end_month: Month
    ) -> LoadReport:
        """Merge a range of months in one pass, with the same result as loading them sequentially.

        Months already loaded by an earlier run are skipped.
        """
        load_metadata = self.target(service).notes()
        pending = [
            month
            for month in month_range(start_month, end_month)
            if f"loaded.{month}" not in load_metadata
        ]
        return self._load(
            service, find_monthly_files(self.spark, self.source, [service], pending)
        )

    def schema(self, service: Service) -> Schema:
        return {
            "unique_row_id": self.id_type,
            "filename": "string",
            **self.typing.schema(service.columns),
        }

    @abstractmethod
    def target(self, service: Service) -> Table:
        """Return the service's incremental target table."""

    @abstractmethod
    def _stage(self, service: Service, files: Sequence[MonthlyFile]) -> DataFrame:
        """Stage the files with the target schema plus a ``damaged`` flag, and return the staged rows."""

    def _load(self, service: Service, files: Sequence[MonthlyFile]) -> LoadReport:
        target = self.target(service)
        target.ensure(self.schema(service), COLUMN_DESCRIPTIONS)
        if not files:
            return LoadReport()
        staged = self._stage(service, files)
        rejected = dict(staged.filter("damaged").groupBy("filename").count().collect())
        for file_name, malformed_count in sorted(rejected.items()):
            log.warning("refused %s: %d damaged lines", file_name, malformed_count)

        accepted = [file for file in files if file.name not in rejected]
        if accepted:
            merge_insert_only(
                target,
                staged.filter(~col("filename").isin(*rejected)).drop("damaged"),
                keys=["unique_row_id"],
                key_times=[service.pickup, service.dropoff],
                delivery="filename" if len(accepted) > 1 else None,
            )
            target.record({f"loaded.{file.month}": file.name for file in accepted})
        log.info("merged %d files into %s", len(accepted), target.name)
        return LoadReport([file.name for file in accepted], rejected)

    def _typed(self, lines: DataFrame, service: Service, row_id: Column) -> DataFrame:
        """Compute the row hash from the raw string fields, then cast them and flag parse failures."""
        hashed = lines.withColumn("unique_row_id", row_id).withColumnRenamed(
            "file_name", "filename"
        )
        return parse_and_flag(hashed, self.typing.schema(service.columns), "damaged")


class EtlLoad(MonthlyLoad):
    """Parses each file before writing it to a staging table. Lines must have exactly the standard field count.

    The hash also includes fare and distance, so an amended trip is inserted as a new row.
    """

    typing = TypeMapping(ids="string", integers="int", numbers="double")
    id_type = "string"

    def target(self, service: Service) -> Table:
        return self.warehouse.trip_table(service.table, service.pickup)

    def _stage(self, service: Service, files: Sequence[MonthlyFile]) -> DataFrame:
        schema = self.schema(service)
        staging = self.warehouse.table(f"{service.table}_staging")
        staging.ensure({**schema, "damaged": "boolean"})
        measures = [normalize_number("fare_amount"), normalize_number("trip_distance")]
        lines = scan_by_position(self.spark, files, service.columns, counted=True)
        parsed = self._typed(
            lines, service, row_hash_hex([*get_key_columns(service), *measures])
        )
        return staging.reload(
            parsed.selectExpr(
                *schema, f"damaged OR field_count != {len(service.columns)} AS damaged"
            )
        )


class EltLoad(MonthlyLoad):
    """Lands each file in the data lake, then parses it from an external table. Ragged lines are accepted.

    The hash excludes the amounts, so the first version of a trip is kept.
    """

    typing = TypeMapping(ids="string", integers="bigint", numbers="decimal(38,9)")
    id_type = "binary"

    def __init__(self, warehouse: Warehouse, source: str, lake: Lake) -> None:
        super().__init__(warehouse, source)
        self.lake = lake

    def target(self, service: Service) -> Table:
        return self.warehouse.table(service.table, by_pickup_date(service.pickup))

    def _stage(self, service: Service, files: Sequence[MonthlyFile]) -> DataFrame:
        self.lake.land_files(files)
        months = [file.month for file in files]
        suffix = "_to_".join(
            str(month).replace("-", "_") for month in sorted({months[0], months[-1]})
        )
        table_name = f"{service.table}_{suffix}"
        lines = self.warehouse.external_csv_table(
            f"{table_name}_ext", service.columns, self.lake.location(service, months)
        )
        parsed = self._typed(
            add_source_file(lines, service),
            service,
            row_hash_binary(get_key_columns(service)),
        )
        return self.warehouse.table(table_name).replace(
            parsed.selectExpr(*self.schema(service), "damaged")
        )
