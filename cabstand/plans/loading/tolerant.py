"""Read monthly CSV files, skipping any that are missing or unreadable."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabstand.operators.filters import filter_not_null
from cabstand.operators.projection import parse_fields, union_all
from cabstand.periods import Month
from cabstand.services import ALL_SERVICES, STANDARD_TYPES, Service
from cabstand.sources.csv_files import Header, parse_header, scan_by_name
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.inline import inline_table
from cabstand.sources.monthly_files import (
    MonthlyFile,
    NoReadableFilesError,
    find_monthly_files,
)
from cabstand.sources.trips import TRIP_SCHEMA, standardize_trips

log = logging.getLogger(__name__)

_STATUS_SCHEMA = {
    "service": "string",
    "period": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "rows_dropped": "bigint",
    "month_failed": "boolean",
}


class FileStatus(NamedTuple):
    """Status of a requested file: ``loaded``, ``missing`` or ``unreadable``. Only loaded files have row counts."""

    service: str
    period: str
    status: str
    rows_loaded: int | None = None
    rows_dropped: int | None = None


@dataclass(frozen=True)
class ScanResult:
    """Loaded trips for all services in the standard schema, plus the status of each requested file."""

    trips: DataFrame
    files: list[FileStatus]

    @property
    def failed_months(self) -> list[str]:
        """Months with no loaded file for any service."""
        loaded_months = {file.period for file in self.files if file.status == "loaded"}
        return sorted({file.period for file in self.files} - loaded_months)

    def require_every_month(self) -> None:
        if self.failed_months:
            raise NoReadableFilesError(
                f"no file could be loaded for {', '.join(self.failed_months)}"
            )

    def status_report(self) -> DataFrame:
        failed_months = self.failed_months
        rows = [(*file, file.period in failed_months) for file in self.files]
        return inline_table(self.trips.sparkSession, rows, _STATUS_SCHEMA)


def tolerant_scan(
    spark: SparkSession,
    source: str,
    services: Sequence[Service],
    months: Sequence[Month],
) -> ScanResult:
    """Read the file for each service and month, keeping rows with a valid pickup timestamp.

    A file is marked unreadable and skipped entirely if it cannot be decompressed or if any line has more
    fields than the header. A corrupt file never affects other files.
    """
    files = find_monthly_files(spark, source, services, months)
    headers = _read_valid_headers(spark, files)
    counts = _count_lines(spark, headers)
    readable_files = {
        file: header for file, header in headers.items() if counts[file] is not None
    }
    for file in files:
        if file not in readable_files:
            log.warning("skipping unreadable file: %s", file.name)

    outcomes = {(file.service, file.month): ("unreadable",) for file in files}
    outcomes |= {
        (file.service, file.month): ("loaded", *counts[file]) for file in readable_files
    }
    statuses = [
        FileStatus(
            service.name, str(month), *outcomes.get((service, month), ("missing",))
        )
        for service in services
        for month in months
    ]
    service_dfs = [
        standardize_trips(df, service)
        for service, df in _read_typed_lines(spark, readable_files).items()
    ]
    trips = (
        union_all(service_dfs) if service_dfs else inline_table(spark, [], TRIP_SCHEMA)
    )
    result = ScanResult(filter_not_null(trips, "pickup_datetime"), statuses)
    for period in result.failed_months:
        log.error("no file could be loaded for %s", period)
    return result


def _read_valid_headers(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[MonthlyFile, Header]:
    fs = FileSystem(spark)
    headers = {}
    for file in files:
        try:
            headers[file] = parse_header(fs.first_line(file.path))
        except OSError as error:
            log.warning("%s", error)
    return headers


def _read_typed_lines(
    spark: SparkSession, headers: Mapping[MonthlyFile, Header], counted: bool = False
) -> dict[Service, DataFrame]:
    typed_dfs = {}
    for service in ALL_SERVICES:
        if service_headers := {
            file: header for file, header in headers.items() if file.service == service
        }:
            typed_dfs[service] = parse_fields(
                scan_by_name(spark, service_headers, counted),
                STANDARD_TYPES.schema(service.columns),
            )
    return typed_dfs


def _count_lines(
    spark: SparkSession, headers: Mapping[MonthlyFile, Header]
) -> dict[MonthlyFile, tuple[int, int] | None]:
    """Count each file's lines with and without a valid pickup timestamp; unreadable files map to None.

    All files are counted in one job. A read error, such as a truncated compressed file, fails that job.
    The corrupt file is then isolated by recursive bisection.
    """
    try:
        file_stats = _collect_line_counts(spark, headers)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        if len(headers) == 1:
            return dict.fromkeys(headers)
        items = list(headers.items())
        mid = len(headers) // 2
        return _count_lines(spark, dict(items[:mid])) | _count_lines(
            spark, dict(items[mid:])
        )
    counts = {
        row.file_name: None if row.too_wide else (row.kept, row.lines - row.kept)
        for row in file_stats
    }
    return {file: counts.get(file.name, (0, 0)) for file in headers}


def _collect_line_counts(
    spark: SparkSession, headers: Mapping[MonthlyFile, Header]
) -> list[Row]:
    if not headers:
        return []
    lines = union_all(
        df.selectExpr("file_name", "field_count", f"{service.pickup} AS pickup")
        for service, df in _read_typed_lines(spark, headers, counted=True).items()
    )
    file_stats = lines.groupBy("file_name").agg(
        F.max("field_count").alias("widest"),
        count("pickup").alias("kept"),
        count("*").alias("lines"),
    )
    column_counts = {file.name: len(header) for file, header in headers.items()}
    return [
        Row(**row.asDict(), too_wide=row.widest > column_counts[row.file_name])
        for row in file_stats.collect()
    ]
