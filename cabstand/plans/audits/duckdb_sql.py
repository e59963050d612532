"""DuckDB reference queries for the audits."""

from __future__ import annotations

from collections.abc import Iterable

from cabstand.plans.star.duckdb_sql import (
    FACT_CHECK_CLAUSES,
    STAGING_CHECK_CLAUSES,
    failure_counts_sql,
    unlisted,
)
from cabstand.services import ALL_SERVICES
from cabstand.sources.duckdb_sql import WITH_TRIPS, safe_cast_sql, split_fields

_TIMESTAMP_COLUMNS_SQL = "pickup AS pickup_datetime, dropoff AS dropoff_datetime"
_FIVE_COLUMN_KEY = "vendorid, pickup, dropoff, pulocationid, dolocationid"
_COMPOSITE_KEY = "pickup, dropoff, pulocationid, dolocationid, fare_amount"
_ZONE_COLUMNS = {
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


CHECK_FAILURES_SQL = WITH_TRIPS + failure_counts_sql(
    "staged", FACT_CHECK_CLAUSES | STAGING_CHECK_CLAUSES
)

MISSING_VALUES_SQL = WITH_TRIPS + _union_all(
    f"SELECT service, '{column}' AS column_name, file_month, {_TIMESTAMP_COLUMNS_SQL}, pulocationid FROM {source_clause} IS NULL"
    for column, source_clause in {
        "vendor_id": "taxi WHERE vendorid",
        "pickup_datetime": "trips WHERE pickup",
        "total_amount": "taxi WHERE total_amount",
        "dispatching_base_num": "trips WHERE service = 'fhv' AND dispatching_base_num",
    }.items()
)

DUPLICATE_TRIP_IDS_SQL = f"""{WITH_TRIPS}
SELECT trip_id, count(*) AS n_records FROM staged GROUP BY ALL HAVING n_records > 1"""

DUPLICATE_COMPOSITE_KEYS_SQL = f"""{WITH_TRIPS}
SELECT {_TIMESTAMP_COLUMNS_SQL}, pulocationid, dolocationid, exact_fare AS fare_amount, count(*) AS n_records,
    count(DISTINCT service) AS n_services, count(DISTINCT (service, file_month)) AS n_files
FROM trips GROUP BY ALL HAVING n_records > 1"""

INVALID_CODES_SQL = _union_all(
    f"""SELECT '{service}' AS service, '{column}' AS column_name, {column}::TEXT AS bad_value, count(*) AS n_records
    FROM {service}_tripdata WHERE NOT regexp_full_match({column}::TEXT, '{accepted_pattern}') GROUP BY {column}"""
    for service in ("yellow", "green")
    for column, accepted_pattern in {
        "store_and_fwd_flag": "[YN]",
        "ratecodeid": "[1-6]",
        "payment_type": "[0-6]",
        "vendorid": "[124]",
        "trip_type": "[12]",
    }.items()
    if (service, column) != ("yellow", "trip_type")
)

UNMATCHED_ZONES_SQL = WITH_TRIPS + _union_all(
    f"""SELECT '{name}' AS column_name, {column} AS location_id, count(*) AS n_records
    FROM staged WHERE {unlisted(column)} GROUP BY {column}"""
    for name, column in _ZONE_COLUMNS.items()
)

INVALID_SIGNS_SQL = WITH_TRIPS + _union_all(
    f"""SELECT '{check}' AS check_name, '{column}' AS column_name, {column}::DOUBLE AS bad_value,
        service AS service_type, vendorid AS vendor_id, pickup AS pickup_datetime, pulocationid AS pickup_location_id
    FROM staged WHERE {column} {failure_condition}"""
    for check, failure_condition, columns in (
        ("non_negative", "< 0", ("fare_amount", "tip_amount", "total_amount")),
        ("positive", "<= 0", ("trip_distance", "passenger_count")),
    )
    for column in columns
)

INVALID_TIMESTAMPS_SQL = WITH_TRIPS + _union_all(
    f"SELECT '{check}' AS check_name, service, file_month, vendorid, {_TIMESTAMP_COLUMNS_SQL} FROM taxi WHERE {failure_condition}"
    for check, failure_condition in {
        "date_range": "year(pickup) NOT IN (2019, 2020)",
        "time_order": "dropoff < pickup",
    }.items()
)

TOTAL_MISMATCHES_SQL = f"""{WITH_TRIPS},
gaps AS (
    SELECT *, exact_total - list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, ehail_fee]::DECIMAL(18,3)[]) AS gap
    FROM staged WHERE total_amount IS NOT NULL
)
SELECT service AS service_type, vendorid AS vendor_id, pickup_month, count(*) AS checked,
    count(*) FILTER (gap != 0) AS failures, sum(gap) AS net_gap, sum(abs(gap)) AS absolute_gap
FROM gaps GROUP BY ALL"""

COLUMN_PROFILE_SQL = _union_all(
    f"""SELECT '{service.name}' AS service, file_month, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {service.table} GROUP BY file_month"""
    for service in ALL_SERVICES
    for column in service.columns
)


def _file_rollup_sql(aggregates: str) -> str:
    return f"""{WITH_TRIPS}
SELECT coalesce(service, 'all') AS service, coalesce(strftime(file_month, '%Y-%m'), 'all') AS period,
    count(*) AS row_count, {aggregates}
FROM trips GROUP BY ROLLUP (trips.service, file_month)"""


FILE_ROW_COUNTS_SQL = _file_rollup_sql(
    "count(pickup) AS rows_with_pickup, min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup"
)

# The exact distinct counts that the HyperLogLog sketches estimate.
DISTINCT_TRIPS_SQL = _file_rollup_sql(
    f"count(DISTINCT ({_COMPOSITE_KEY})) AS distinct_trips"
)

LATE_ARRIVALS_SQL = f"""{WITH_TRIPS},
judged AS (
    SELECT *, pickup <= (SELECT max(pickup) FROM staged e WHERE e.file_month < staged.file_month) AS lost FROM staged
)
SELECT service AS service_type, file_month, date_diff('month', pickup_month, file_month)::INT AS months_late,
    count(*) AS trips, count(*) FILTER (lost) AS lost_trips, coalesce(sum(exact_total) FILTER (lost), 0) AS lost_amount
FROM judged GROUP BY ALL"""

LOOKBACK_LOSSES_SQL = f"""{WITH_TRIPS},
tried AS (
    SELECT *, unnest([0, 1, 3, 7, 31, 92, 366]) AS lookback_days,
        (SELECT max(pickup) FROM staged e WHERE e.file_month < staged.file_month) AS mark
    FROM staged
)
SELECT service AS service_type, lookback_days, count(*) AS trips, count(*) FILTER (lost) AS lost_trips,
    coalesce(sum(exact_total) FILTER (lost), 0) AS lost_amount
FROM (SELECT *, pickup <= mark - to_days(lookback_days) AS lost FROM tried) GROUP BY ALL"""

FEED_GAPS_SQL = f"""{WITH_TRIPS}
SELECT service AS service_type, vendorid AS vendor_id,
    lag(pickup) OVER (PARTITION BY service, vendorid ORDER BY pickup) AS gap_start, pickup AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM staged QUALIFY gap_seconds > 86400"""

VOLUME_ALERTS_SQL = f"""{WITH_TRIPS},
calendar AS (
    SELECT unnest(['yellow', 'green', 'fhv']) AS service, day::DATE AS trip_date
    FROM generate_series(DATE '2019-01-29', DATE '2020-12-31', INTERVAL 1 DAY) days(day)
),
daily AS (SELECT service, pickup::DATE AS day, count(*) AS n FROM dated GROUP BY ALL),
compared AS (
    SELECT c.service, trip_date, coalesce(sum(n) FILTER (day = trip_date), 0)::BIGINT AS trips,
        coalesce(sum(n) FILTER (day < trip_date), 0) / 4 AS baseline
    FROM calendar c LEFT JOIN daily d ON d.service = c.service AND trip_date - day IN (0, 7, 14, 21, 28)
    GROUP BY c.service, trip_date
)
SELECT *, CASE WHEN trips < baseline / 2 THEN 'low' WHEN trips > 2 * baseline THEN 'high' ELSE 'none' END AS alert
FROM compared"""

KEY_COMPARISON_SQL = WITH_TRIPS + _union_all(
    f"""SELECT service, '{name}' AS definition, count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
        (sum(n) - count(*))::BIGINT AS surplus_rows, max(n) AS largest_group
    FROM (SELECT service, count(*) AS n FROM taxi GROUP BY service, {key}) GROUP BY service"""
    for name, key in {
        "surrogate": "vendorid, pickup, pulocationid",
        "five_columns": _FIVE_COLUMN_KEY,
        "seven_columns": f"{_FIVE_COLUMN_KEY}, fare_amount, trip_distance",
        "composite": _COMPOSITE_KEY,
    }.items()
)

HASH_COLLISIONS_SQL = f"""{WITH_TRIPS}
SELECT service, md5(concat({_FIVE_COLUMN_KEY})) AS unique_row_id, count(DISTINCT ({_FIVE_COLUMN_KEY})) AS distinct_trips,
    count(*) AS n_records, count(DISTINCT file_month) AS n_files
FROM taxi GROUP BY ALL HAVING distinct_trips > 1"""

AMENDED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT service, vendorid, {_TIMESTAMP_COLUMNS_SQL}, pulocationid, dolocationid,
    min(file_month) AS first_file_month, max(file_month) AS latest_file_month,
    first(exact_total ORDER BY file_month, exact_total DESC NULLS LAST) AS first_total,
    first(exact_total ORDER BY file_month DESC, exact_total DESC NULLS LAST) AS latest_total
FROM taxi GROUP BY service, {_FIVE_COLUMN_KEY} HAVING first_total IS DISTINCT FROM latest_total"""

REFUND_MATCHES_SQL = f"""{WITH_TRIPS}
SELECT service, vendorid, {_TIMESTAMP_COLUMNS_SQL}, pulocationid, dolocationid, abs(exact_fare) AS fare,
    count(*) FILTER (fare_amount < 0) AS reversals, count(*) FILTER (fare_amount > 0) AS charges,
    greatest(reversals - charges, 0) AS unmatched
FROM taxi GROUP BY service, {_FIVE_COLUMN_KEY}, fare HAVING reversals > 0"""

RECONCILIATION_SQL = f"""{WITH_TRIPS},
sides AS (
    SELECT *, vendorid IS NOT NULL AS monthly,
        row_number() OVER (PARTITION BY {_COMPOSITE_KEY} ORDER BY service) = 1 AS daily
    FROM dated WHERE service != 'fhv'
)
SELECT service, pickup_month,
    count(*) FILTER (monthly) AS monthly_trips, count(*) FILTER (NOT monthly) AS no_vendor_rows,
    count(*) FILTER (daily) AS daily_trips, count(*) FILTER (NOT daily) AS duplicate_rows,
    coalesce(sum(exact_fare) FILTER (monthly), 0) AS monthly_fare,
    coalesce(sum(exact_fare) FILTER (daily), 0) AS daily_fare
FROM sides GROUP BY ALL"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""{WITH_TRIPS},
points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, pulocationid, dolocationid, pickup, dropoff
    FROM (SELECT DISTINCT pulocationid, dolocationid, pickup, dropoff FROM taxi) WHERE COLUMNS(*) IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM points a JOIN points b USING (pulocationid, dolocationid)
    WHERE abs(date_diff('second', a.pickup, b.pickup)) <= 5 AND abs(date_diff('second', a.dropoff, b.dropoff)) <= 5
),
reach(id, reached) AS (SELECT id, id FROM points UNION SELECT id, other FROM reach JOIN links ON one = reached),
labelled AS (SELECT id, min(reached) AS cluster FROM reach GROUP BY id)
SELECT pulocationid, dolocationid, min(pickup) AS pickup_datetime,
    first(dropoff ORDER BY pickup, dropoff) AS dropoff_datetime, max(pickup) AS last_pickup, count(*) AS n_records,
    count(DISTINCT service) AS n_services
FROM taxi JOIN points USING (pulocationid, dolocationid, pickup, dropoff) JOIN labelled USING (id)
GROUP BY pulocationid, dolocationid, cluster HAVING n_records > 1"""

ZONE_CHANGES_SQL = f"""{WITH_TRIPS},
edition AS (
    SELECT DISTINCT ON (id) {safe_cast_sql("f[1]", "bigint")} AS id, f
    FROM (SELECT line_id, {split_fields("line_text")} AS f FROM zone_csv_lines ORDER BY line_id OFFSET 1)
    WHERE id IS NOT NULL ORDER BY line_id
)
SELECT coalesce(locationid, id) AS location_id,
    CASE WHEN locationid IS NULL THEN 'added' WHEN id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    borough AS old_borough, f[2] AS new_borough, zone_name AS old_zone, f[3] AS new_zone,
    (SELECT count(*) FROM staged WHERE pulocationid = coalesce(locationid, id)) AS pickups
FROM taxi_zone_lookup FULL JOIN edition ON id = locationid
WHERE (locationid, borough, zone_name, service_zone) IS DISTINCT FROM (id, f[2], f[3], f[4])"""
