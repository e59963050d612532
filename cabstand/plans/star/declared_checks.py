"""Data quality checks for each star schema model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.plans.star.models import REVENUE_KEY
from cabstand.quality import checks
from cabstand.quality.checks import Check
from cabstand.services import TAXIS
from cabstand.sources.trips import ROUTE_COLUMNS

_SERVICE_NAMES = [service.name for service in TAXIS]


def time_checks(window: TimeWindow = REPORTING_YEARS) -> list[Check]:
    return [
        checks.date_range("pickup_datetime", window),
        checks.time_order("pickup_datetime", "dropoff_datetime"),
    ]


def staging_checks(window: TimeWindow = REPORTING_YEARS) -> list[Check]:
    return [
        checks.not_null("vendor_id"),
        checks.not_null("pickup_datetime"),
        *time_checks(window),
    ]


def enriched_checks() -> list[Check]:
    required_columns = (
        "trip_id",
        "vendor_id",
        "service_type",
        "pickup_datetime",
        "total_amount",
    )
    return [
        *map(checks.not_null, required_columns),
        checks.unique("trip_id"),
        checks.accepted_values("service_type", _SERVICE_NAMES),
    ]


def zone_checks(locations: DataFrame) -> list[Check]:
    return [
        checks.relationship_check(column, locations, "location_id")
        for column in ROUTE_COLUMNS
    ]


def fact_checks(locations: DataFrame) -> list[Check]:
    return [*enriched_checks(), *zone_checks(locations)]


def dimension_checks(key: str) -> list[Check]:
    return [checks.not_null(key), checks.unique(key)]


def revenue_checks() -> list[Check]:
    return [
        *map(
            checks.not_null,
            (*REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"),
        ),
        checks.unique_combination(*REVENUE_KEY),
        checks.accepted_values("service_type", _SERVICE_NAMES),
    ]
