"""DuckDB reference queries for the final results of the streaming jobs."""

from __future__ import annotations

from cabstand.plans.daily.duckdb_sql import DAILY_TOTALS
from cabstand.services import GREEN, YELLOW
from cabstand.sources.duckdb_sql import WITH_LINES, WITH_TRIPS, safe_cast_sql


def _field(name: str) -> str:
    return f"fields[IF(service = 'yellow', {YELLOW.columns.index(name) + 1}, {GREEN.columns.index(name) + 1})]"


STREAMED_FILES_SQL = f"""{WITH_LINES},
typed AS (
    SELECT service, md5(concat(fields[1], fields[2], fields[3], {_field("pulocationid")}, {_field("dolocationid")}))
            AS unique_row_id,
        file_name AS filename, fields[1] AS vendorid,
        {safe_cast_sql("fields[2]", "timestamp_ntz")} AS pickup_datetime,
        {safe_cast_sql("fields[3]", "timestamp_ntz")} AS dropoff_datetime,
        {_field("pulocationid")} AS pulocationid, {_field("dolocationid")} AS dolocationid,
        {safe_cast_sql(_field("fare_amount"), "decimal(38,9)")} AS fare_amount,
        {safe_cast_sql(_field("total_amount"), "decimal(38,9)")} AS total_amount
    FROM lines
    WHERE service != 'fhv' AND len(fields) >= IF(service = 'yellow', 18, 20)
        AND (fields[2] IS NULL) = (pickup_datetime IS NULL) AND (fields[3] IS NULL) = (dropoff_datetime IS NULL)
        AND ({_field("fare_amount")} IS NULL) = (fare_amount IS NULL)
        AND ({_field("total_amount")} IS NULL) = (total_amount IS NULL)
)
SELECT * FROM typed QUALIFY rank() OVER (PARTITION BY service, unique_row_id ORDER BY filename) = 1"""

STREAMED_PAYMENTS_SQL = f"""{WITH_TRIPS}
SELECT {DAILY_TOTALS}
FROM (
    SELECT DISTINCT service, pickup, dropoff, pulocationid, dolocationid, exact_fare, payment_type AS payment_type_id
    FROM taxi WHERE pickup IS NOT NULL
) LEFT JOIN payment_lookup USING (payment_type_id)
GROUP BY ALL"""

CURRENT_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT vendorid AS vendor_id, pickup AS pickup_datetime, pulocationid AS pickup_location_id, service AS service_type,
    file_month, exact_total AS total_amount, dropoff AS dropoff_datetime, count(*) OVER trip AS versions
FROM staged WINDOW trip AS (PARTITION BY vendorid, pickup, pulocationid, service)
QUALIFY row_number() OVER (trip ORDER BY file_month DESC, exact_total DESC NULLS LAST, dropoff DESC NULLS LAST) = 1"""

BOROUGH_DEMAND_SQL = f"""{WITH_TRIPS}
SELECT window_start, borough, count(*) AS pickups, coalesce(sum(exact_fare), 0) AS total_fare
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start, borough, exact_fare
    FROM trips LEFT JOIN taxi_zone_lookup ON locationid = pulocationid WHERE pickup IS NOT NULL
)
GROUP BY ALL"""

VERDICT_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT service, file_month, CASE
    WHEN vendorid IS NULL OR pickup IS NULL OR total_amount IS NULL THEN 'missing_value'
    WHEN year(pickup) NOT IN (2019, 2020) THEN 'date_range'
    WHEN dropoff < pickup THEN 'time_order'
    WHEN pulocationid NOT IN (SELECT locationid FROM taxi_zone_lookup)
        OR dolocationid NOT IN (SELECT locationid FROM taxi_zone_lookup) THEN 'unknown_zone'
    ELSE 'passed' END AS verdict, count(*) AS n_records
FROM taxi GROUP BY ALL"""
