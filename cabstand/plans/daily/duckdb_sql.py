"""DuckDB reference queries for the daily report jobs."""

from __future__ import annotations

from cabstand.sources.duckdb_sql import WITH_TRIPS

_IN_WINDOW = "pickup >= '2019-01-15' AND pickup < '2020-12-15'"
_TIMESTAMP_COLUMNS = "pickup AS pickup_datetime, dropoff AS dropoff_datetime"
_ZONE_COLUMNS = (
    "pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id"
)

DAILY_TOTALS = """pickup::DATE AS trip_date, service AS taxi_type, payment_type_name AS payment_type,
    count(*) AS trip_count, sum(exact_fare)::DOUBLE AS total_fare,
    sum(exact_fare)::DOUBLE / count(exact_fare) AS avg_fare"""


def _deduplicate_sql(source_query: str) -> str:
    return f"""(
    SELECT DISTINCT ON (pickup, dropoff, pulocationid, dolocationid, fare_amount) *
    FROM ({source_query}) LEFT JOIN payment_lookup ON payment_type_id = payment_type
    ORDER BY service, payment_type_name NULLS LAST
)"""


def _half_year_sql(column: str) -> str:
    return f"(year({column}) * 2 + (month({column}) - 1) // 6)"


# All columns except extracted_at, which changes on every run.
CANONICAL_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT vendorid AS vendor_id, {_TIMESTAMP_COLUMNS}, {_ZONE_COLUMNS}, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge,
    store_and_fwd_flag, ratecodeid AS ratecode_id, dispatching_base_num, affiliated_base_number, sr_flag,
    service AS taxi_type
FROM trips WHERE year(file_month) IN (2019, 2020) AND pickup IS NOT NULL"""

STAGED_WINDOW_SQL = f"""{WITH_TRIPS}
SELECT {_TIMESTAMP_COLUMNS}, {_ZONE_COLUMNS}, fare_amount, service AS taxi_type, payment_type_name
FROM {_deduplicate_sql(f"FROM trips WHERE {_IN_WINDOW}")}"""

DAILY_PAYMENTS_SQL = f"""{WITH_TRIPS}
SELECT {DAILY_TOTALS}
FROM {_deduplicate_sql(f"FROM trips WHERE year(file_month) IN (2019, 2020) AND {_IN_WINDOW}")}
GROUP BY ALL"""

BACKFILLED_PAYMENTS_SQL = f"""{WITH_TRIPS},
reported AS (
    SELECT * FROM dated WHERE year(file_month) >= 2019 AND {_half_year_sql("file_month")} <= {_half_year_sql("pickup")}
    QUALIFY rank() OVER (PARTITION BY pickup, service ORDER BY {_half_year_sql("file_month")} DESC) = 1
)
SELECT {DAILY_TOTALS} FROM {_deduplicate_sql("FROM reported")} GROUP BY ALL"""

TOP_PAYMENT_TYPES_SQL = f"""{WITH_TRIPS}
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_type_name NULLS LAST)::INT AS place,
    payment_type_name AS payment_type, count(*) AS trip_count
FROM {_deduplicate_sql("FROM dated")}
GROUP BY payment_type_name QUALIFY place <= 10"""

LATEST_BATCH_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT service AS taxi_type, {_TIMESTAMP_COLUMNS}, {_ZONE_COLUMNS}, fare_amount, file_month
FROM trips WHERE pickup IS NOT NULL
QUALIFY rank() OVER (PARTITION BY pickup, service ORDER BY year(file_month) DESC) = 1"""

REPROCESSED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT service AS taxi_type, vendorid AS vendor_id, {_TIMESTAMP_COLUMNS}, pulocationid AS pickup_location_id,
    fare_amount, file_month
FROM taxi
WHERE pickup IS NULL OR year(pickup) NOT BETWEEN 2000 AND 2019 OR (year(pickup) = 2019 AND vendorid IS NOT NULL)"""
