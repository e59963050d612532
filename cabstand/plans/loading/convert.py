"""Convert gzipped monthly CSV files to Parquet and register raw tables over the output."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabstand.periods import Month
from cabstand.services import STANDARD_TYPES, YELLOW, Schema, Service
from cabstand.session import map_concurrently
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.csv_files import scan_typed_csv
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.monthly_files import find_monthly_files

log = logging.getLogger(__name__)

# Columns added to a service's source files after its standard schema was defined.
SCHEMA_EVOLUTION_COLUMNS = {YELLOW: ("airport_fee",)}

_SUCCESS_MARKER = "_CONVERTED"


def raw_schema(service: Service) -> Schema:
    """Return the schema of a converted file. It is declared explicitly to prevent type drift between months."""
    return STANDARD_TYPES.schema(
        (*service.columns, *SCHEMA_EVOLUTION_COLUMNS.get(service, ()))
    )


@dataclass(frozen=True)
class Converter:
    """Converts the files in ``source`` to ``<destination>/<service>/file_month=<date>``.

    A month is converted once it has a success marker, which is written after its files are committed. A
    restart skips marked months and overwrites any partial output.
    """

    spark: SparkSession
    source: str
    destination: str

    def converted_months(self, service: Service) -> list[Month]:
        fs = FileSystem(self.spark)
        completed = (
            entry
            for entry in fs.entries(self._folder(service))
            if fs.exists(f"{entry.path}/{_SUCCESS_MARKER}")
        )
        return sorted(
            Month.parse(entry.name.removeprefix("file_month=")[:7])
            for entry in completed
        )

    def convert(self, service: Service, months: Sequence[Month]) -> list[Month]:
        """Convert pending months in a single job without a shuffle and return the months converted.

        Columns are matched by header name. Every line produces a row; values that fail to parse become null.
        """
        pending = sorted(set(months) - set(self.converted_months(service)))
        files = find_monthly_files(self.spark, self.source, [service], pending)
        if files:
            trips = scan_typed_csv(self.spark, files, raw_schema(service)).drop(
                "service", "file_name"
            )
            writer = trips.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("file_month").parquet(self._folder(service))
            fs = FileSystem(self.spark)
            for file in files:
                fs.touch(
                    f"{self._folder(service)}/file_month={file.month.first_day}/{_SUCCESS_MARKER}"
                )
        log.info(
            "converted %d %s files, skipped %d",
            len(files),
            service.name,
            len(months) - len(pending),
        )
        return [file.month for file in files]

    def replace_raw_table(self, warehouse: Warehouse, service: Service) -> DataFrame:
        """Register ``<service>_tripdata`` as an external table over the converted months without copying data."""
        partition_dates = [month.first_day for month in self.converted_months(service)]
        location = self._folder(service)
        return warehouse.external_partitioned_table(
            service.table, raw_schema(service), location, "file_month", partition_dates
        )

    def build_raw_tables(
        self, warehouse: Warehouse, services: Sequence[Service], months: Sequence[Month]
    ) -> dict[Service, DataFrame]:
        """Convert pending months, then replace and return each service's raw table."""

        def build_raw_table(service: Service) -> DataFrame:
            self.convert(service, months)
            return self.replace_raw_table(warehouse, service)

        return dict(
            zip(services, map_concurrently(self.spark, build_raw_table, services))
        )

    def _folder(self, service: Service) -> str:
        return f"{self.destination}/{service.name}"
