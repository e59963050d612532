"""Incremental updates to the daily payment report from a stream of taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.functions.clock import on_days
from cabstand.operators.filters import filter_not_null
from cabstand.plans.daily.job import BY_REPORT_MONTH, PAYMENT_KEY
from cabstand.plans.daily.models import (
    REPORT_SCHEMA,
    daily_payments,
    with_ingestion_names,
    with_payment_name,
)
from cabstand.quality.primary_key import require_primary_key
from cabstand.services import TAXIS
from cabstand.sinks.partitioning import by_pickup_date, by_pickup_month
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.trips import COMPOSITE_KEY
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.journal import Journal

# Records that match on all of these columns are duplicates of the same trip.
DEDUP_KEY = ("taxi_type", *COMPOSITE_KEY, "payment_type")

_MONTHLY_PARTITIONING = by_pickup_month()


class DailyReportStream:
    """Maintains the daily payment report, deduplicating trips however late the duplicates arrive.

    Duplicates share a pickup date, so each run only recomputes the dates that have new records, reading
    just the journal's monthly partitions that contain those dates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: Inbox,
        state_dir: str,
        payment_lookup: DataFrame,
    ) -> None:
        self.payments = require_primary_key(payment_lookup, PAYMENT_KEY)
        self.journal = Journal(state_dir, partition_by=[_MONTHLY_PARTITIONING.column])
        self.report = warehouse.table("streamed_daily_payments", BY_REPORT_MONTH)
        self.report.ensure(REPORT_SCHEMA)
        trips = filter_not_null(
            with_ingestion_names(inbox.trips(warehouse.spark, TAXIS)), "pickup_datetime"
        )
        self._stream = trips.select(
            *DEDUP_KEY,
            _MONTHLY_PARTITIONING.period().alias(_MONTHLY_PARTITIONING.column),
        )

    def run(self) -> None:
        self.journal.process(self._stream, self._merge)

    def _merge(self, pending_df: DataFrame, journal_df: DataFrame) -> None:
        days = by_pickup_date().periods_of(pending_df)
        months = {day.replace(day=1) for day in days}
        affected_df = journal_df.filter(
            _MONTHLY_PARTITIONING.among(months) & on_days("pickup_datetime", days)
        )
        recomputed_df = daily_payments(
            with_payment_name(affected_df.select(*DEDUP_KEY).distinct(), self.payments)
        )
        unchanged_df = self.report.read_periods(months).filter(
            ~on_days("trip_date", days)
        )
        self.report.write(unchanged_df.unionByName(recomputed_df), months, sizes={})
