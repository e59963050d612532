"""Entry points that run the streaming jobs on a dataset's monthly files.

Files are replayed one year at a time. The job stops after each year and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cabstand.scratch import scratch_path
from cabstand.services import ALL_SERVICES, TAXIS
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.archive import restore_csv_files, restore_parquet_files
from cabstand.sources.dataset import Dataset
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.monthly_files import match_monthly_files
from cabstand.streaming.borough_demand import BoroughDemandStream
from cabstand.streaming.daily_report import DailyReportStream
from cabstand.streaming.file_ingest import FileIngestStream
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.quality_gate import QualityGateStream
from cabstand.streaming.trip_upsert import TripUpsertStream


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every taxi CSV file exactly once and return the trip table."""
    warehouse, inbox, state_dir = _open(spark)
    job = FileIngestStream(warehouse, inbox, state_dir)
    _replay_files(
        spark, restore_csv_files(Dataset(spark, data_dir), TAXIS), inbox, job.run
    )
    return job.trips.read()


def stream_daily_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate all taxi trips and return the daily payment report."""
    dataset = Dataset(spark, data_dir)
    warehouse, inbox, state_dir = _open(spark)
    job = DailyReportStream(
        warehouse, inbox, state_dir, dataset.table("payment_lookup")
    )
    _replay_files(spark, restore_parquet_files(dataset, TAXIS), inbox, job.run)
    return job.report.read()


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all taxi records and return the latest version of each staged trip."""
    warehouse, inbox, state_dir = _open(spark)
    job = TripUpsertStream(warehouse, inbox, state_dir)
    _replay_files(
        spark, restore_parquet_files(Dataset(spark, data_dir), TAXIS), inbox, job.run
    )
    return job.current_trips()


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips of all services and return pickups and fares per borough and one-hour sliding window."""
    dataset = Dataset(spark, data_dir)
    warehouse, inbox, state_dir = _open(spark)
    job = BoroughDemandStream(warehouse, inbox, state_dir, dataset.zones())
    _replay_files(spark, restore_parquet_files(dataset, ALL_SERVICES), inbox, job.run)
    return job.totals.read()


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all taxi trips and return clean and quarantined row counts per source file and verdict."""
    dataset = Dataset(spark, data_dir)
    inbox = Inbox(scratch_path(spark, "inbox"))
    job = QualityGateStream(spark, inbox, scratch_path(spark, "gate"), dataset.zones())
    _replay_files(spark, restore_parquet_files(dataset, TAXIS), inbox, job.run)
    output_df = (
        job.clean()
        .unionByName(job.quarantined())
        .withColumnRenamed("service_type", "service")
    )
    return output_df.groupBy("service", "file_month", "verdict").agg(
        count("*").alias("n_records")
    )


def _open(spark: SparkSession) -> tuple[Warehouse, Inbox, str]:
    return (
        Warehouse.scratch(spark, "stream"),
        Inbox(scratch_path(spark, "inbox")),
        scratch_path(spark, "state"),
    )


def _replay_files(
    spark: SparkSession, source_dir: str, inbox: Inbox, run_job: Callable[[], None]
) -> None:
    """Move newly restored monthly files into the inbox one year at a time, running the job after each year."""
    fs = FileSystem(spark)
    files = match_monthly_files(spark, source_dir, ["*"])
    if not files:
        run_job()
    for year in sorted({file.month.year for file in files}):
        for file in files:
            if file.month.year == year:
                fs.move(file.path, f"{inbox.folder}/{file.path.rpartition('/')[2]}")
        run_job()
