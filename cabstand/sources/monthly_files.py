"""Discovery of monthly source files, ``<service>_tripdata_<yyyy-MM>.<extension>``, in a directory.

A monthly file is a single file or a directory of part files. Gzip is not splittable, so large months
should use part files. Each CSV part starts with the header, and sorting parts by path gives the line order.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, expr, lit

from cabstand.periods import Month
from cabstand.services import SERVICES_BY_NAME, Service
from cabstand.sources.filesystem import FileEntry, FileSystem

log = logging.getLogger(__name__)

_FILE_NAME_PATTERN = re.compile(
    rf"(?P<service>{'|'.join(SERVICES_BY_NAME)})_tripdata_(?P<period>\d{{4}}-\d\d)\."
)


@dataclass(frozen=True)
class MonthlyFile:
    """A monthly source file. ``size`` is the file size in bytes, or 0 for a directory of part files."""

    service: Service
    month: Month
    path: str
    size: int = 0

    @property
    def name(self) -> str:
        """The file name without the compression suffix."""
        return self.path.rpartition("/")[2].removesuffix(".gz")


class NoReadableFilesError(FileNotFoundError):
    """None of the requested files could be read."""


def find_monthly_files(
    spark: SparkSession,
    root: str,
    services: Sequence[Service],
    months: Sequence[Month],
    extension: str = "csv.gz",
) -> list[MonthlyFile]:
    """Find the requested monthly files with a single listing of ``root``, logging and skipping missing ones."""
    entries_by_name = {entry.name: entry for entry in FileSystem(spark).entries(root)}
    found, missing = [], []
    for service in services:
        for month in months:
            name = service.file_name(month, extension)
            if entry := entries_by_name.get(name):
                found.append(_to_monthly_file(service, month, entry))
            else:
                missing.append(name)
    if missing:
        log.warning("skipping missing files: %s", ", ".join(missing))
    return found


def match_monthly_files(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> list[MonthlyFile]:
    """Return the monthly files in ``root`` that match any of the glob patterns, sorted by name."""
    return [
        _to_monthly_file(
            SERVICES_BY_NAME[match["service"]], Month.parse(match["period"]), entry
        )
        for entry in sorted(FileSystem(spark).entries(root))
        if (match := _FILE_NAME_PATTERN.match(entry.name))
        and any(fnmatchcase(entry.name, glob) for glob in patterns)
    ]


def require_monthly_file(
    spark: SparkSession, root: str, service: Service, month: Month
) -> MonthlyFile:
    """Return the gzipped CSV file for a service and month, or raise ``FileNotFoundError``."""
    for file in find_monthly_files(spark, root, [service], [month]):
        return file
    raise FileNotFoundError(f"{root}/{service.file_name(month, 'csv.gz')}")


def source_period() -> Column:
    """Extract ``yyyy-MM`` from each row's source file path in a scan of monthly files."""
    return expr(
        "substring(substring_index(_metadata.file_path, '_tripdata_', -1), 1, 7)"
    )


def source_file_name(service: Service) -> Column:
    """Return each row's source file name in a scan of one service's monthly CSV files."""
    return concat(lit(f"{service.table}_"), source_period(), lit(".csv"))


def _to_monthly_file(service: Service, month: Month, entry: FileEntry) -> MonthlyFile:
    return MonthlyFile(service, month, entry.path, 0 if entry.is_folder else entry.size)
