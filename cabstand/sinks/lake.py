"""The raw zone of the data lake, which stores source files verbatim as uncompressed CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabstand.operators.joins import lookup_join
from cabstand.operators.projection import union_all
from cabstand.periods import Month
from cabstand.services import Service
from cabstand.session import clone_session
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.inline import inline_table
from cabstand.sources.monthly_files import (
    MonthlyFile,
    find_monthly_files,
    source_file_name,
    source_period,
)

log = logging.getLogger(__name__)

# Spark packs small files into one task, whose output would then contain multiple headers. These settings
# force one task, and so one output file, per compressed part file. Allowing a second concurrent writer,
# which is never used, skips the sort by month and preserves line order.
_ONE_TASK_PER_PART = {
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


@dataclass(frozen=True)
class Lake:
    """Raw files landed under ``root``, with one directory per service and month."""

    spark: SparkSession
    root: str

    def land(
        self, source_dir: str, service: Service, months: Sequence[Month]
    ) -> list[MonthlyFile]:
        """Land and return the service's gzipped files from ``source_dir``, skipping months with no file."""
        files = find_monthly_files(self.spark, source_dir, [service], months)
        self.land_files(files)
        return files

    def land_files(self, files: Sequence[MonthlyFile]) -> None:
        """Decompress one service's files into the lake in a single job without a shuffle or a sort.

        Dynamic partition overwrite stages each month before committing it, so a rerun replaces the month
        and an interrupted job never leaves one partially written.
        """
        if not files:
            return
        service = files[0].service
        (
            clone_session(self.spark, _ONE_TASK_PER_PART)
            .read.text([file.path for file in files], recursiveFileLookup=True)
            .withColumn("file_name", source_file_name(service))
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
            .partitionBy("file_name")
            .text(self._folder(service), compression="none")
        )
        log.info("landed %d %s files in %s", len(files), service.name, self.root)

    def location(self, service: Service, months: Sequence[Month]) -> str:
        """Return the path of a landed month, or a glob pattern for multiple months."""
        month_pattern = (
            str(months[0])
            if len(months) == 1
            else "{" + ",".join(map(str, months)) + "}"
        )
        return f"{self._folder(service)}/file_name={service.table}_{month_pattern}.csv"

    def read_lines(self, services: Sequence[Service]) -> DataFrame:
        """Read all landed lines except leading headers as ``service``, ``period``, ``file_name``, ``line_text``."""
        return union_all(self._read_lines(service) for service in services)

    def _read_lines(self, service: Service) -> DataFrame:
        fs = FileSystem(self.spark)
        landed_paths = {
            entry.name.removeprefix("file_name="): entry.path
            for entry in fs.entries(self._folder(service))
        }
        schema = dict.fromkeys(
            ("service", "period", "file_name", "line_text"), "string"
        )
        if not landed_paths:
            return inline_table(self.spark, [], schema)
        headers = [
            (name, fs.first_line(path).removeprefix("\ufeff"))
            for name, path in landed_paths.items()
        ]
        lines = self.spark.read.text(self._folder(service)).select(
            lit(service.name).alias("service"),
            source_period().alias("period"),
            "file_name",
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("part"),
        )
        header_lines = inline_table(
            self.spark, headers, {"file_name": "string", "header": "string"}
        )
        lines = lookup_join(lines, header_lines, "file_name")
        # A malformed file may repeat its header in the data, so drop only one occurrence per part file.
        row_number = F.row_number().over(
            Window.partitionBy("part").orderBy("line_text")
        )
        duplicate_headers = (
            lines.filter("line_text = header")
            .withColumn("copy", row_number)
            .filter("copy > 1")
        )
        return (
            lines.filter("line_text != header")
            .select(*schema)
            .unionByName(duplicate_headers.select(*schema))
        )

    def _folder(self, service: Service) -> str:
        return f"{self.root}/{service.name}"
