"""Run the daily payment report for a single window or backfill it over multiple windows."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cabstand.operators.sizing import small_task_session
from cabstand.periods import TimeWindow
from cabstand.plans.daily import models
from cabstand.quality import checks
from cabstand.quality.primary_key import require_primary_key
from cabstand.services import GREEN, Service
from cabstand.sinks.incremental import delete_insert, replace_time_interval
from cabstand.sinks.partitioning import Partitioning
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.monthly_files import NoReadableFilesError, find_monthly_files
from cabstand.sources.parquet_files import read_monthly_trips

log = logging.getLogger(__name__)

DEFAULT_SERVICES = (GREEN,)
PAYMENT_KEY = "payment_type_id"
BY_REPORT_MONTH = Partitioning("report_month", "trip_date", "month")


class DailyReportJob:
    """Pipeline that ingests monthly Parquet files, stages the trips and publishes the daily report."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.ingested = warehouse.trip_table("ingested_trips")
        self.payments = warehouse.table("payment_lookup")
        self.staging = warehouse.table("staged_trips")
        self.report = warehouse.table("daily_payments", BY_REPORT_MONTH)

    def run(
        self,
        source: str,
        payments: DataFrame,
        window: TimeWindow,
        services: Sequence[Service] = DEFAULT_SERVICES,
    ) -> DataFrame:
        """Ingest and publish one window, and return the full report. Reruns are idempotent."""
        _require_whole_days(window)
        payment_lookup = self.payments.replace(
            require_primary_key(payments, PAYMENT_KEY)
        )
        self.ingest(source, window, services)
        self.publish(payment_lookup, window)
        return self.newest_first()

    def backfill(
        self,
        source: str,
        payments: DataFrame,
        date_range: TimeWindow,
        months_per_window: int = 1,
        services: Sequence[Service] = DEFAULT_SERVICES,
    ) -> DataFrame:
        """Process the windows in ``date_range`` in order, and return the full report.

        Completed windows are recorded in the report table's metadata and skipped on restart. Besides taking
        time, reprocessing them would restate their dates with late-arriving rows ingested by later windows.
        """
        _require_whole_days(date_range)
        payment_lookup = self.payments.replace(
            require_primary_key(payments, PAYMENT_KEY)
        )
        checkpoints = self.report.notes()
        service_names = ",".join(sorted(service.name for service in services))
        for window in date_range.split(months_per_window):
            if checkpoints.get(f"reported.{window}") == service_names:
                continue
            try:
                self.ingest(source, window, services)
            except NoReadableFilesError:
                log.warning(
                    "no files for %s; reporting only what was ingested before", window
                )
            if self.ingested.exists():
                self.publish(payment_lookup, window)
                self.report.record({f"reported.{window}": service_names})
        if not self.report.exists():
            raise NoReadableFilesError(
                f"no monthly file could be read for {date_range}"
            )
        return self.newest_first()

    def ingest(
        self,
        source: str,
        window: TimeWindow,
        services: Sequence[Service] = DEFAULT_SERVICES,
    ) -> dict[str, int]:
        """Load the window's monthly files using delete+insert, and return the row count per service.

        Missing and unreadable files are logged and skipped. The load fails if no readable files remain.
        """
        files = find_monthly_files(
            self.spark, source, services, window.months(), "parquet"
        )
        batch = models.to_canonical_trips(
            read_monthly_trips(small_task_session(self.spark), files)
        )
        service_counts = Counter()
        partition_sizes = Counter()
        for service, period, row_count in (
            batch.groupBy("taxi_type", self.ingested.partitioning.period())
            .count()
            .collect()
        ):
            service_counts[service] += row_count
            partition_sizes[period] += row_count
        delete_insert(self.ingested, batch, models.INGESTION_KEY, partition_sizes)
        log.info(
            "ingested %d rows for %s: %s",
            service_counts.total(),
            window,
            dict(service_counts),
        )
        return dict(service_counts)

    def stage(
        self, ingested: DataFrame, payments: DataFrame, window: TimeWindow
    ) -> DataFrame:
        """Overwrite the staging table with the window's deduplicated trips and run data quality checks."""
        staged = self.staging.replace(models.stage_window(ingested, payments, window))
        checks.report_checks(
            {self.staging.name: (staged, [checks.not_null("pickup_datetime")])},
            required=True,
        )
        return staged

    def publish(self, payments: DataFrame, window: TimeWindow) -> None:
        """Rebuild the window's report rows from the ingested trips and run data quality checks."""
        staged = self.stage(self.ingested.read_in_small_tasks(window), payments, window)
        replace_time_interval(
            self.report, models.daily_payments(staged), "trip_date", window
        )
        expectations = [
            checks.non_negative("trip_count"),
            checks.unique_combination(*models.REPORT_KEY),
        ]
        checks.report_checks(
            {self.report.name: (self.report.read_window(window), expectations)},
            required=True,
        )

    def newest_first(self) -> DataFrame:
        return self.report.read().orderBy(
            desc("trip_date"), "taxi_type", "payment_type"
        )


def _require_whole_days(window: TimeWindow) -> None:
    if not window.is_whole_days:
        raise ValueError(
            f"the report is replaced date by date, so {window} must start and end at midnight"
        )
