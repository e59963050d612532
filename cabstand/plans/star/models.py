"""Star schema models, from staged trips to monthly revenue.

The models leading to the fact table use only filters, projections and joins to small lookups, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from cabstand.functions.clock import minutes_between, month_start
from cabstand.functions.codes import fill_default, map_codes
from cabstand.functions.keys import surrogate_key
from cabstand.functions.money import AMOUNT_TYPE, exact_mean, exact_sum, to_amount
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import lookup_join_default, role_playing_join
from cabstand.operators.projection import conform_schema
from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.services import VENDOR_NAMES, Schema
from cabstand.sources.trips import SURROGATE_KEY, filter_by_pickup_window

# Schema contract for the trip fact table. Staged and enriched trips use the same column types.
FACT_SCHEMA: Schema = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "int",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "int",
    "trip_duration_minutes": "bigint",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
}

_FACT_ONLY_COLUMNS = (
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "trip_duration_minutes",
)
ENRICHED_COLUMNS = tuple(name for name in FACT_SCHEMA if name not in _FACT_ONLY_COLUMNS)

_STAGED_ID_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "service_type",
)
_DERIVED_COLUMNS = ("trip_id", "payment_type_description")
STAGED_SCHEMA: Schema = {
    name: FACT_SCHEMA[name]
    for name in (*_STAGED_ID_COLUMNS, *ENRICHED_COLUMNS)
    if name not in _DERIVED_COLUMNS
}

YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0}

UNKNOWN_ZONE = "Unknown Zone"
REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")
# Maps each total in the monthly revenue report to the source column it sums.
REVENUE_TOTALS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}


def filter_reportable_trips(
    trips: DataFrame, window: TimeWindow = REPORTING_YEARS
) -> DataFrame:
    """Return taxi trips with a non-null vendor and a pickup time within ``window``.

    Yellow cabs are street-hail only, so their trip type is set to 1 and their e-hail fee to 0. Amounts
    keep their source type, which is faster for reports that only sum them.
    """
    reportable_trips = filter_by_pickup_window(
        filter_not_null(trips, "vendor_id"), window
    )
    return reportable_trips.withColumns(
        {
            name: expr(f"IF(service_type = 'yellow', {value}, {name})")
            for name, value in YELLOW_CONSTANTS.items()
        }
    )


def stage_taxi_trips(
    trips: DataFrame, window: TimeWindow = REPORTING_YEARS, lineage: bool = False
) -> DataFrame:
    """Conform reportable trips to the 20-column staging schema, appending ``file_month`` if ``lineage`` is set.

    A ``rate_code_id`` or ``trip_type`` that overflows its type becomes null; any other overflow fails the job.
    """
    schema = {**STAGED_SCHEMA, "file_month": "date"} if lineage else STAGED_SCHEMA
    amount_casts = {
        name: to_amount(name) for name, dtype in schema.items() if dtype == AMOUNT_TYPE
    }
    reportable_trips = filter_reportable_trips(trips, window).withColumns(amount_casts)
    return conform_schema(
        reportable_trips, schema, lenient=("rate_code_id", "trip_type")
    )


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add the ``trip_id`` surrogate key. Duplicates share an ID, as do all trips with a null pickup location."""
    return trips.withColumn("trip_id", surrogate_key(SURROGATE_KEY))


def with_payment_description(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``payment_type_description``. Null codes are treated as 0; unmatched codes default to 0 and ``Unknown``."""
    lookup = payment_types.selectExpr(
        "payment_type", "description AS payment_type_description"
    )
    defaults = {"payment_type": 0, "payment_type_description": "Unknown"}
    return lookup_join_default(trips, lookup, "payment_type", defaults)


def with_zones(
    trips: DataFrame,
    locations: DataFrame,
    roles: tuple[str, ...] = ("pickup", "dropoff"),
) -> DataFrame:
    """Add the borough and zone name for each role; both are null for unmatched location IDs."""
    return role_playing_join(
        trips, locations, "location_id", ("borough", "zone"), roles
    )


def enrich_trips(staged: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add the trip ID and payment description to staged trips. Duplicates are retained, so revenue is unchanged."""
    return with_payment_description(with_trip_id(staged), payment_types).selectExpr(
        *ENRICHED_COLUMNS
    )


def build_vendor_dimension(staged: DataFrame) -> DataFrame:
    """Return the distinct vendors in the staged trips, with their names where known."""
    return (
        staged.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", map_codes("vendor_id", VENDOR_NAMES))
    )


def trip_fact(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    """Add pickup and dropoff zones and duration to enriched trips, and select the ``FACT_SCHEMA`` columns."""
    duration = minutes_between("pickup_datetime", "dropoff_datetime")
    return (
        with_zones(enriched, locations)
        .withColumn("trip_duration_minutes", duration)
        .selectExpr(*FACT_SCHEMA)
    )


def build_fact_from_trips(
    trips: DataFrame,
    locations: DataFrame,
    payment_types: DataFrame,
    window: TimeWindow = REPORTING_YEARS,
) -> DataFrame:
    """Stage and enrich source taxi trips and join their zones in a single plan, without intermediate tables."""
    return trip_fact(
        enrich_trips(stage_taxi_trips(trips, window), payment_types), locations
    )


def with_revenue_key(trips: DataFrame) -> DataFrame:
    """Fill nulls in ``pickup_zone`` and add ``revenue_month``, so that all ``REVENUE_KEY`` columns are non-null."""
    zone = fill_default("pickup_zone", UNKNOWN_ZONE)
    return trips.withColumns(
        {"pickup_zone": zone, "revenue_month": month_start("pickup_datetime")}
    )


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate revenue by pickup zone, month and service from any trips with a ``pickup_zone`` column.

    Zones are grouped by name, so location IDs that share a name are combined. Partial aggregation
    limits the shuffle to a few thousand rows per task.
    """
    return (
        with_revenue_key(trips)
        .groupBy(*REVENUE_KEY)
        .agg(
            *(
                exact_sum(amount_column).alias(total_column)
                for total_column, amount_column in REVENUE_TOTALS.items()
            ),
            count("*").alias("total_monthly_trips"),
            exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
            exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
        )
    )
