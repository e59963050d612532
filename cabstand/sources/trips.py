"""The standard trip schema, used to union and analyse trips from all three services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cabstand.functions.clock import seconds_between
from cabstand.operators.filters import filter_time_window
from cabstand.operators.projection import add_constants, conform_schema
from cabstand.periods import REPORTING_YEARS, Month, TimeWindow
from cabstand.services import ALL_SERVICES, Schema, Service
from cabstand.sqltext import date_literal

TRIP_SCHEMA: Schema = {
    "service_type": "string",
    "file_month": "date",
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "rate_code_id": "bigint",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "trip_type": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "total_amount": "double",
    "dispatching_base_num": "string",
    "affiliated_base_number": "string",
    "sr_flag": "bigint",
}

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"

# The four deduplication keys used by the loads. They are not interchangeable.
SURROGATE_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")
FIVE_COLUMN_KEY = ("vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS)
SEVEN_COLUMN_KEY = (*FIVE_COLUMN_KEY, "fare_amount", "trip_distance")
COMPOSITE_KEY = (*TIME_COLUMNS, *ROUTE_COLUMNS, "fare_amount")

_STANDARD_COLUMN_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
# Malformed values in these columns are read as null; in any other column they fail the job.
LENIENT_COLUMNS = ("rate_code_id", "trip_type", "payment_type", "pickup_datetime")


def standardize_column_names(raw_df: DataFrame, service: Service) -> DataFrame:
    """Rename a service's source columns to their standard names, matching case-insensitively."""
    renames = {
        **_STANDARD_COLUMN_NAMES,
        service.pickup: "pickup_datetime",
        service.dropoff: "dropoff_datetime",
    }
    return raw_df.toDF(
        *(renames.get(column.lower(), column.lower()) for column in raw_df.columns)
    )


def standardize_trips(raw_df: DataFrame, service: Service) -> DataFrame:
    """Conform one service's raw rows to ``TRIP_SCHEMA``, filling missing columns with null."""
    renamed_df = add_constants(
        standardize_column_names(raw_df, service), {"service_type": service.name}
    )
    return conform_schema(renamed_df, TRIP_SCHEMA, lenient=LENIENT_COLUMNS)


def service_bit() -> Column:
    """Encode the service as a bit flag, so ``bit_or`` can aggregate a group's services into a fixed-width bitmask."""
    cases = " ".join(
        f"WHEN '{service.name}' THEN {1 << bit}"
        for bit, service in enumerate(ALL_SERVICES)
    )
    return expr(f"CASE service_type {cases} END")


def with_duration_seconds(trips: DataFrame) -> DataFrame:
    """Add the trip's wall-clock duration as ``seconds``."""
    return trips.withColumn("seconds", seconds_between(*TIME_COLUMNS))


def filter_plausible_duration(trips: DataFrame) -> DataFrame:
    """Add ``seconds`` and keep trips lasting between one minute and three hours."""
    return with_duration_seconds(trips).filter("seconds BETWEEN 60 AND 10800")


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a plausible duration and a positive distance of at most 100 miles."""
    return filter_plausible_duration(trips.filter(PLAUSIBLE_DISTANCE))


def filter_by_pickup_window(
    trips: DataFrame, window: TimeWindow = REPORTING_YEARS
) -> DataFrame:
    return filter_time_window(trips, "pickup_datetime", window)


def delivered_before(rows: DataFrame, month: Month) -> DataFrame:
    """Return rows with a ``file_month`` before ``month``, i.e. those available at the start of that month."""
    return rows.filter(f"file_month < {date_literal(month.first_day)}")


def delivered_since(rows: DataFrame, month: Month) -> DataFrame:
    return rows.filter(f"file_month >= {date_literal(month.first_day)}")


def split_into_batches(rows: DataFrame, months: int) -> list[DataFrame]:
    """Split rows by ``file_month`` into calendar batches of ``months`` (12 for years, 3 for quarters), oldest first.

    Empty input yields one empty batch, so that a load still creates its table.
    """
    file_months = (
        Month.of(row[0]) for row in rows.select("file_month").distinct().collect()
    )
    batch_starts = sorted(
        {month.plus(-((month.month - 1) % months)) for month in file_months}
    )
    return [
        delivered_before(delivered_since(rows, start), start.plus(months))
        for start in batch_starts
    ] or [rows]


def with_source_column_names(rows: DataFrame) -> DataFrame:
    """Restore the source column names, for reporting issues back to the data provider."""
    source_names = {
        standard_name: name for name, standard_name in _STANDARD_COLUMN_NAMES.items()
    }
    return rows.withColumnsRenamed({**source_names, "service_type": "service"})
