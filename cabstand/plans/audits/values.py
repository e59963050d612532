"""Data quality checks for missing, invalid and undocumented values. An empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from cabstand.functions.clock import month_start
from cabstand.functions.money import from_thousandths, to_thousandths
from cabstand.operators.projection import union_all
from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.plans.star.declared_checks import time_checks, zone_checks
from cabstand.quality import checks
from cabstand.quality.checks import RowCheck, get_failing_rows
from cabstand.services import FHV, RATE_NAMES, VENDOR_NAMES, Service
from cabstand.sources.trips import TIME_COLUMNS, with_source_column_names

# The documented values of each coded column.
ACCEPTED_CODES = {
    "store_and_fwd_flag": ("Y", "N"),
    "ratecodeid": tuple(RATE_NAMES),
    "payment_type": (0, 1, 2, 3, 4, 5, 6),
    "vendorid": tuple(VENDOR_NAMES),
    "trip_type": (1, 2),
}
# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def find_missing_values(trips: DataFrame) -> DataFrame:
    """Return one row per trip and null column, for the columns required by downstream models."""
    is_fhv = col("service_type") == FHV.name
    not_null_checks = [
        checks.not_null("pickup_datetime"),
        checks.not_null("vendor_id").only_where(~is_fhv),
        checks.not_null("total_amount").only_where(~is_fhv),
        checks.not_null("dispatching_base_num").only_where(is_fhv),
    ]
    violations = get_failing_rows(trips, not_null_checks)
    return with_source_column_names(
        violations.select(
            "service_type",
            "column_name",
            "file_month",
            *TIME_COLUMNS,
            "pickup_location_id",
        )
    )


def find_invalid_timestamps(
    trips: DataFrame, window: TimeWindow = REPORTING_YEARS
) -> DataFrame:
    """Return one row per violation: a pickup outside the window or a dropoff before the pickup."""
    violations = get_failing_rows(trips, time_checks(window))
    return with_source_column_names(
        violations.select(
            "check_name", "service_type", "file_month", "vendor_id", *TIME_COLUMNS
        )
    )


def find_invalid_signs(trips: DataFrame) -> DataFrame:
    """Return one row per violation: a negative amount, or a non-positive distance or passenger count."""
    sign_checks = [
        *map(checks.non_negative, ("fare_amount", "tip_amount", "total_amount")),
        *map(checks.positive, ("trip_distance", "passenger_count")),
    ]
    key_columns = ("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")
    return get_failing_rows(trips, sign_checks, value_type="double").select(
        "check_name", "column_name", "bad_value", *key_columns
    )


def count_invalid_codes(raw_trips: DataFrame, service: Service) -> DataFrame:
    """Count occurrences of each value not in ``ACCEPTED_CODES`` in a raw table, using exact string comparison."""
    code_checks = [
        RowCheck(
            "accepted_values",
            column,
            ~col(column).cast("string").isin(*map(str, accepted_values)),
        )
        for column, accepted_values in ACCEPTED_CODES.items()
        if column in service.columns
    ]
    grouped_violations = get_failing_rows(raw_trips, code_checks).groupBy(
        lit(service.name).alias("service"), "column_name", "bad_value"
    )
    return grouped_violations.agg(count("*").alias("n_records"))


def find_unmatched_zones(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone ids missing from the location dimension, with their trip counts."""
    return union_all(
        check.violations(trips).select(
            lit(check.column).alias("column_name"),
            col(check.column).alias("location_id"),
            "n_records",
        )
        for check in zone_checks(locations)
    )


def summarize_total_mismatches(trips: DataFrame) -> DataFrame:
    """Report the count and size of mismatches between totals and summed charges, by service, vendor and month."""
    difference = to_thousandths("total_amount")
    for charge in CHARGE_COLUMNS:
        difference -= coalesce(to_thousandths(charge), lit(0))
    return (
        trips.filter("total_amount IS NOT NULL")
        .withColumn("gap", difference)
        .groupBy(
            "service_type",
            "vendor_id",
            month_start("pickup_datetime").alias("pickup_month"),
        )
        .agg(
            count("*").alias("checked"),
            count_if(col("gap") != 0).alias("failures"),
            from_thousandths(F.sum("gap")).alias("net_gap"),
            from_thousandths(F.sum(F.abs("gap"))).alias("absolute_gap"),
        )
    )
