"""Entry points for running the audits against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.profiling import profile_columns
from cabstand.operators.projection import add_constants, union_all
from cabstand.operators.sizing import with_small_tasks
from cabstand.periods import TimeWindow
from cabstand.plans.audits import (
    deliveries,
    identity,
    near_copies,
    values,
    zone_editions,
)
from cabstand.plans.star.declared_checks import fact_checks, time_checks
from cabstand.plans.star.models import (
    filter_reportable_trips,
    stage_taxi_trips,
    with_trip_id,
)
from cabstand.quality import checks
from cabstand.services import ALL_SERVICES, TAXIS, Service
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.dataset import Dataset
from cabstand.sources.trips import filter_by_pickup_window

# The reporting years, excluding the first four weeks, which are only used as a baseline.
MONITORED_DAYS = TimeWindow.days("2019-01-29", "2020-12-31")


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every declared taxi trip check without rebuilding or writing any tables."""
    dataset = Dataset(spark, data_dir).in_small_tasks()
    return checks.run_checks(
        with_trip_id(stage_taxi_trips(dataset.trips())),
        [*fact_checks(dataset.zones()), *time_checks()],
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source trips missing a required vendor, pickup time, total amount or dispatching base."""
    return values.find_missing_values(Dataset(spark, data_dir).trips(ALL_SERVICES))


def check_unique_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip ids among fact rows."""
    trips = filter_reportable_trips(Dataset(spark, data_dir).in_small_tasks().trips())
    return checks.unique("trip_id").violations(with_trip_id(trips))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate composite keys (timestamps, zones and fare) across all services."""
    return identity.find_duplicate_trips(
        Dataset(spark, data_dir).in_small_tasks(ALL_SERVICES).trips(ALL_SERVICES)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxi codes and flags that are not among their documented values."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        values.count_invalid_codes(dataset.table(service.table), service)
        for service in TAXIS
    )


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids in staged trips that are missing from the location dimension."""
    return values.find_unmatched_zones(
        _read_reportable_trips(spark, data_dir), Dataset(spark, data_dir).zones()
    )


def check_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative amounts and non-positive distances or passenger counts in staged trips."""
    return values.find_invalid_signs(_read_reportable_trips(spark, data_dir))


def check_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi trips with a pickup outside the reporting years or a dropoff before the pickup."""
    return values.find_invalid_timestamps(Dataset(spark, data_dir).trips())


def check_total_adds_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips whose total differs from the sum of their charges, by service, vendor and month."""
    return values.summarize_total_mismatches(_read_reportable_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per file and column to detect empty columns and data drift."""
    tables = [Dataset(spark, data_dir).table(service.table) for service in ALL_SERVICES]
    dataset = Dataset(with_small_tasks(*tables), data_dir)

    def profile_service(service: Service) -> DataFrame:
        raw_trips = add_constants(
            dataset.table(service.table), {"service": service.name}
        )
        return profile_columns(raw_trips, ["service", "file_month"], service.columns)

    return union_all(map(profile_service, ALL_SERVICES))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source row counts and pickup time ranges per file, per service and overall."""
    return deliveries.row_counts(Dataset(spark, data_dir).trips(ALL_SERVICES))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one HyperLogLog sketch per file, then estimate distinct trips per file, per service and overall."""
    sketches = deliveries.trip_sketches(Dataset(spark, data_dir).trips(ALL_SERVICES))
    stored_sketches = (
        Warehouse.scratch(spark, "audit").table("file_sketches").replace(sketches)
    )
    return deliveries.estimate_distinct_trips(stored_sketches)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late staged trips arrive and what a monthly high-water mark load would miss."""
    return deliveries.late_arrivals(_read_reportable_trips(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a monthly load would miss with lookbacks from zero days to a year, to help choose one."""
    return deliveries.lookback_losses(_read_reportable_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfill candidates: gaps of more than a day in a vendor's staged trips."""
    return deliveries.feed_gaps(_read_reportable_trips(spark, data_dir))


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, window: TimeWindow = MONITORED_DAYS
) -> DataFrame:
    """Return daily trip counts per service, flagging large deviations from the recent same-weekday average."""
    return deliveries.volume_alerts(
        Dataset(spark, data_dir).trips(ALL_SERVICES), ALL_SERVICES, window
    )


def trip_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate taxi trips under each trip key definition."""
    return identity.compare_keys(Dataset(spark, data_dir).trips())


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-column row hashes shared by distinct taxi trips."""
    return identity.find_hash_collisions(Dataset(spark, data_dir).trips())


def amended_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi trips whose total changed in a later file, an update that an insert-only merge ignores."""
    return identity.find_amended_trips(Dataset(spark, data_dir).trips())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative-fare reversals to their original charges."""
    return identity.match_refunds(Dataset(spark, data_dir).trips())


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly revenue report with the daily report, by month and taxi service."""
    return identity.reconcile_reports(
        filter_by_pickup_window(Dataset(spark, data_dir).trips())
    )


def same_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate taxi records that likely represent the same trip even if their exact keys differ."""
    return near_copies.cluster_near_duplicates(Dataset(spark, data_dir).trips())


def zone_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the zone CSV file against the zone lookup and count the affected staged pickups."""
    dataset = Dataset(spark, data_dir)
    new_zones = zone_editions.parse_zone_lines(dataset.table("zone_csv_lines"))
    return zone_editions.compare_zone_snapshots(
        dataset.zones(), new_zones, filter_reportable_trips(dataset.trips())
    )


def _read_reportable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_reportable_trips(Dataset(spark, data_dir).trips())
