"""Streaming file sources for the landing directory, and a helper to process all available files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cabstand.operators.projection import union_all
from cabstand.services import Service
from cabstand.sources.csv_files import add_source_file, scan_fields
from cabstand.sources.dataset import TABLE_SCHEMAS
from cabstand.sources.monthly_files import source_period
from cabstand.sources.trips import standardize_trips
from cabstand.sqltext import schema_to_ddl


@dataclass(frozen=True)
class Inbox:
    """A landing directory that monthly files are moved into once fully written.

    ``bytes_per_batch`` splits a backlog into micro-batches, each checkpointed separately.
    """

    folder: str
    bytes_per_batch: int = 256 * 1024**3

    def trips(self, spark: SparkSession, services: Sequence[Service]) -> DataFrame:
        """Read the services' Parquet files as a single stream with the standard trip schema."""
        return union_all(self._service_trips(spark, service) for service in services)

    def csv_lines(self, spark: SparkSession, service: Service) -> DataFrame:
        """Stream a service's CSV files as string columns mapped by position, plus each line's ``field_count``."""
        pattern = f"{self.folder}/{service.table}_*.csv*"
        return add_source_file(
            scan_fields(self._reader(spark), pattern, service.columns, counted=True),
            service,
        )

    def _service_trips(self, spark: SparkSession, service: Service) -> DataFrame:
        reader = self._reader(spark).schema(schema_to_ddl(TABLE_SCHEMAS[service.table]))
        raw_df = reader.parquet(f"{self.folder}/{service.table}_*.parquet")
        return standardize_trips(
            raw_df.withColumn("file_month", source_period().cast("date")), service
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # Raise maxFileAge: a moved file keeps its modification time, and by default Spark ignores files
        # more than a week older than the newest one it has seen.
        return spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a streaming query from its checkpoint until all available data has been processed."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
