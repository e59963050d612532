"""DuckDB reference queries for the star schema jobs."""

from __future__ import annotations

from cabstand.services import GREEN, STANDARD_TYPES
from cabstand.sources.duckdb_sql import (
    WITH_LINES,
    WITH_TRIPS,
    safe_cast_sql,
    field_by_name_sql,
    split_fields,
)

_TRIP_KEY = """vendorid AS vendor_id, pickup AS pickup_datetime, pulocationid AS pickup_location_id,
    service AS service_type"""
_PARTITION_BY_TRIP_KEY = "PARTITION BY vendorid, pickup, pulocationid, service"
_ZONE_COLUMNS = (
    "pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id"
)
_DETAIL_COLUMNS = """pickup AS pickup_datetime, dropoff AS dropoff_datetime, store_and_fwd_flag,
    passenger_count::INT AS passenger_count, trip_distance::DECIMAL(18,3) AS trip_distance,
    IF(service = 'yellow', 1, TRY_CAST(trip_type AS INT)) AS trip_type"""
_AMOUNT_COLUMNS = """exact_fare AS fare_amount, extra::DECIMAL(18,3) AS extra, mta_tax::DECIMAL(18,3) AS mta_tax,
    tip_amount::DECIMAL(18,3) AS tip_amount, IF(service = 'yellow', 0, ehail_fee)::DECIMAL(18,3) AS ehail_fee,
    tolls_amount::DECIMAL(18,3) AS tolls_amount, improvement_surcharge::DECIMAL(18,3) AS improvement_surcharge,
    exact_total AS total_amount"""
_ID_COLUMNS = "trip_id, vendorid AS vendor_id, service AS service_type, TRY_CAST(ratecodeid AS INT) AS rate_code_id"
_PAYMENT_COLUMNS = "coalesce(p.payment_type, 0) AS payment_type, coalesce(description, 'Unknown') AS payment_type_description"
_PAYMENT_JOIN = "staged LEFT JOIN payment_type_lookup p ON p.payment_type = coalesce(staged.payment_type, 0)"
_ZONE_JOINS = """LEFT JOIN taxi_zone_lookup a ON a.locationid = pulocationid
LEFT JOIN taxi_zone_lookup b ON b.locationid = dolocationid"""

_STAGED_TRIPS = f"""{WITH_TRIPS}
SELECT vendorid AS vendor_id, TRY_CAST(ratecodeid AS INT) AS rate_code_id, {_ZONE_COLUMNS}, service AS service_type,
    {_DETAIL_COLUMNS}, {_AMOUNT_COLUMNS}, payment_type
FROM staged"""

STAGED_YELLOW_SQL = f"{_STAGED_TRIPS} WHERE service = 'yellow'"

STAGED_GREEN_SQL = f"{_STAGED_TRIPS} WHERE service = 'green'"

STAGED_FHV_SQL = "SELECT * EXCLUDE (file_month) FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"

ENRICHED_TRIPS_SQL = f"{WITH_TRIPS} SELECT {_ID_COLUMNS}, {_ZONE_COLUMNS}, {_DETAIL_COLUMNS}, {_AMOUNT_COLUMNS}, {_PAYMENT_COLUMNS} FROM {_PAYMENT_JOIN}"

LOCATIONS_SQL = 'SELECT locationid AS location_id, borough, zone_name AS "zone", service_zone FROM taxi_zone_lookup'

VENDORS_SQL = f"""{WITH_TRIPS}
SELECT DISTINCT vendorid AS vendor_id, CASE vendorid
    WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown' END AS vendor_name
FROM staged"""

TRIP_FACT_SQL = f"""{WITH_TRIPS}
SELECT {_ID_COLUMNS}, pulocationid AS pickup_location_id, a.borough AS pickup_borough, a.zone_name AS pickup_zone,
    dolocationid AS dropoff_location_id, b.borough AS dropoff_borough, b.zone_name AS dropoff_zone, {_DETAIL_COLUMNS},
    date_diff('minute', date_trunc('minute', pickup), date_trunc('minute', dropoff)) AS trip_duration_minutes,
    {_AMOUNT_COLUMNS}, {_PAYMENT_COLUMNS}
FROM {_PAYMENT_JOIN} {_ZONE_JOINS}"""

_REVENUE_FROM_STAGED = """
SELECT coalesce(zone_name, 'Unknown Zone') AS pickup_zone, date_trunc('month', pickup)::DATE AS revenue_month,
    service AS service_type,
    sum(fare_amount::DECIMAL(18,3)) AS revenue_monthly_fare,
    sum(extra::DECIMAL(18,3)) AS revenue_monthly_extra,
    sum(mta_tax::DECIMAL(18,3)) AS revenue_monthly_mta_tax,
    sum(tip_amount::DECIMAL(18,3)) AS revenue_monthly_tip_amount,
    sum(tolls_amount::DECIMAL(18,3)) AS revenue_monthly_tolls_amount,
    sum(IF(service = 'yellow', 0, ehail_fee)::DECIMAL(18,3)) AS revenue_monthly_ehail_fee,
    sum(improvement_surcharge::DECIMAL(18,3)) AS revenue_monthly_improvement_surcharge,
    sum(total_amount::DECIMAL(18,3)) AS revenue_monthly_total_amount,
    count(*) AS total_monthly_trips,
    sum(passenger_count)::DOUBLE / count(passenger_count) AS avg_monthly_passenger_count,
    sum(trip_distance::DECIMAL(18,3))::DOUBLE / count(trip_distance) AS avg_monthly_trip_distance
FROM staged LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
GROUP BY ALL"""

MONTHLY_REVENUE_SQL = WITH_TRIPS + _REVENUE_FROM_STAGED

_TYPED_FIELDS = ", ".join(
    f"{safe_cast_sql(field_by_name_sql(name), STANDARD_TYPES.of(name))} AS {name}"
    for name in GREEN.columns
)

MONTHLY_REVENUE_FROM_FILES_SQL = f"""{WITH_LINES},
staged AS (
    SELECT service, {safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")} AS pickup, {_TYPED_FIELDS}
    FROM lines
    WHERE service != 'fhv' AND year(file_month) IN (2019, 2020)
        AND vendorid IS NOT NULL AND year(pickup) IN (2019, 2020)
){_REVENUE_FROM_STAGED}"""

MODEL_SUMMARY_SQL = f"""{WITH_TRIPS}
SELECT 'fact_trips' AS model, 'incremental' AS stored_as, count(*) AS row_count, sum(exact_total) AS total_amount
FROM staged
UNION ALL SELECT 'stg_yellow_tripdata', 'view', count(*), sum(exact_total) FROM staged WHERE service = 'yellow'
UNION ALL SELECT 'stg_green_tripdata', 'view', count(*), sum(exact_total) FROM staged WHERE service = 'green'
UNION ALL SELECT 'stg_fhv_tripdata', 'view', count(dispatching_base_num), NULL FROM fhv_tripdata
UNION ALL SELECT 'int_trips_unioned', 'table', count(*), sum(exact_total) FROM staged
UNION ALL SELECT 'int_trips', 'table', count(*), sum(exact_total) FROM staged
UNION ALL SELECT 'dim_locations', 'table', count(*), NULL FROM taxi_zone_lookup
UNION ALL SELECT 'dim_vendors', 'table', count(DISTINCT vendorid), NULL FROM staged
UNION ALL SELECT 'monthly_revenue_per_location', 'table', count(*), sum(revenue_monthly_total_amount)
FROM ({_REVENUE_FROM_STAGED})"""

_WITH_HIGH_WATER_LOAD = f"""{WITH_TRIPS},
first_load AS (SELECT * FROM staged WHERE year(file_month) < 2020),
marked AS (
    SELECT *, year(file_month) < 2020 OR coalesce(pickup > (SELECT max(pickup) FROM first_load), true) AS loaded
    FROM staged
)"""

HIGH_WATER_FACT_SQL = f"""{_WITH_HIGH_WATER_LOAD}
SELECT trip_id, vendorid AS vendor_id, service AS service_type, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
    pulocationid AS pickup_location_id, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
    exact_total AS total_amount
FROM marked {_ZONE_JOINS}
WHERE loaded"""

FULL_REFRESH_SQL = f"""{_WITH_HIGH_WATER_LOAD}
SELECT service AS service_type, pickup_month, count(*) FILTER (loaded) AS rows_before, count(*) AS rows_after,
    coalesce(sum(exact_total) FILTER (loaded), 0) AS total_before, coalesce(sum(exact_total), 0) AS total_after
FROM marked GROUP BY ALL"""


def _lookback_run_cte(run: int, source_filter: str) -> str:
    return f"""
after_{run} AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM after_{run - 1}
        UNION ALL
        SELECT *, {run} FROM staged
        WHERE {source_filter} AND coalesce(pickup > (SELECT max(pickup) FROM after_{run - 1}) - INTERVAL 72 HOUR, true)
    )
    QUALIFY row_number() OVER ({_PARTITION_BY_TRIP_KEY} ORDER BY run DESC, file_month DESC, exact_total DESC NULLS LAST) = 1
)"""


LOOKBACK_TRIPS_SQL = f"""{WITH_TRIPS},
after_0 AS (SELECT *, 0 AS run FROM staged WHERE false),
{_lookback_run_cte(1, "file_month < '2019-07-01'")},
{_lookback_run_cte(2, "file_month < '2020-01-01'")},
{_lookback_run_cte(3, "file_month < '2020-07-01'")},
{_lookback_run_cte(4, "true")}
SELECT {_TRIP_KEY}, file_month, exact_total AS total_amount FROM after_4"""

UPSERTED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT {_TRIP_KEY}, dropoff AS dropoff_datetime, exact_fare AS fare_amount, exact_total AS total_amount, file_month,
    min(year(file_month)) OVER ({_PARTITION_BY_TRIP_KEY}) < year(file_month) AS updated
FROM staged
QUALIFY row_number() OVER ({_PARTITION_BY_TRIP_KEY}
    ORDER BY file_month DESC, exact_total DESC NULLS LAST, exact_fare DESC NULLS LAST, dropoff DESC NULLS LAST) = 1"""

REFRESHED_REVENUE_SQL = f"""{WITH_TRIPS}
SELECT coalesce(zone_name, 'Unknown Zone') AS pickup_zone, pickup_month AS revenue_month, service AS service_type,
    count(*) AS total_monthly_trips, sum(exact_total) AS revenue_monthly_total_amount,
    max(max(CASE WHEN file_month < '2020-01-01' THEN 1 WHEN file_month < '2020-07-01' THEN 2 ELSE 3 END))
        OVER (PARTITION BY pickup_month) AS rebuilt_by
FROM staged LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
GROUP BY 1, pickup_month, service"""


def unlisted(column: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM taxi_zone_lookup)"


def failure_counts_sql(relation: str, check_clauses: dict[tuple[str, str], str]) -> str:
    """Build a query that counts failures in ``relation`` per check and column. Each clause selects the failures."""
    return " UNION ALL ".join(
        f"""SELECT '{check}' AS check_name, '{column}' AS column_name, count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT 1 FROM {relation} {clause})"""
        for (check, column), clause in check_clauses.items()
    )


def _key_check_clauses(column: str) -> dict[tuple[str, str], str]:
    return {
        ("not_null", column): f"WHERE {column} IS NULL",
        ("unique", column): f"GROUP BY {column} {_HAVING_DUPLICATES}",
    }


_HAVING_DUPLICATES = "HAVING count(*) > 1"
_REVENUE_KEY = "pickup_zone, revenue_month, service_type"
_REQUIRED_COLUMN_CHECK_CLAUSES = {
    ("not_null", "vendor_id"): "WHERE vendorid IS NULL",
    ("not_null", "pickup_datetime"): "WHERE pickup IS NULL",
}
STAGING_CHECK_CLAUSES = _REQUIRED_COLUMN_CHECK_CLAUSES | {
    ("date_range", "pickup_datetime"): "WHERE year(pickup) NOT IN (2019, 2020)",
    ("time_order", "dropoff_datetime"): "WHERE dropoff < pickup",
}
_ENRICHED_CHECK_CLAUSES = {
    **_REQUIRED_COLUMN_CHECK_CLAUSES,
    **_key_check_clauses("trip_id"),
    ("not_null", "service_type"): "WHERE service IS NULL",
    ("not_null", "total_amount"): "WHERE total_amount IS NULL",
    (
        "accepted_values",
        "service_type",
    ): "WHERE service NOT IN ('green', 'yellow') GROUP BY service",
}
FACT_CHECK_CLAUSES = _ENRICHED_CHECK_CLAUSES | {
    ("relationships", "pickup_location_id"): f"WHERE {unlisted('pulocationid')}",
    ("relationships", "dropoff_location_id"): f"WHERE {unlisted('dolocationid')}",
}
_REVENUE_CHECK_CLAUSES = {
    **{
        ("not_null", column): f"WHERE {column} IS NULL"
        for column in (
            *_REVENUE_KEY.split(", "),
            "revenue_monthly_total_amount",
            "total_monthly_trips",
        )
    },
    (
        "unique_combination",
        _REVENUE_KEY,
    ): f"GROUP BY {_REVENUE_KEY} {_HAVING_DUPLICATES}",
    (
        "accepted_values",
        "service_type",
    ): "WHERE service_type NOT IN ('green', 'yellow') GROUP BY service_type",
}

MODEL_CHECK_FAILURES_SQL = WITH_TRIPS + " UNION ALL ".join(
    f"SELECT '{model}' AS table_name, * FROM ({failure_counts_sql(f'({model_sql})', check_clauses)})"
    for model, model_sql, check_clauses in (
        (
            "stg_yellow_tripdata",
            "FROM staged WHERE service = 'yellow'",
            STAGING_CHECK_CLAUSES,
        ),
        (
            "stg_green_tripdata",
            "FROM staged WHERE service = 'green'",
            STAGING_CHECK_CLAUSES,
        ),
        ("int_trips", "FROM staged", _ENRICHED_CHECK_CLAUSES),
        ("dim_locations", LOCATIONS_SQL, _key_check_clauses("location_id")),
        (
            "dim_vendors",
            "SELECT DISTINCT vendorid AS vendor_id FROM staged",
            _key_check_clauses("vendor_id"),
        ),
        ("fact_trips", "FROM staged", FACT_CHECK_CLAUSES),
        ("monthly_revenue_per_location", _REVENUE_FROM_STAGED, _REVENUE_CHECK_CLAUSES),
    )
)

VIEW_RESULTS_SQL = f"""{WITH_TRIPS},
shown AS (
    SELECT service, file_month, pickup, exact_total FROM staged
    UNION ALL SELECT service, file_month, pickup, NULL FROM trips WHERE dispatching_base_num IS NOT NULL
),
asked AS (
    FROM (VALUES (1), (2)) AS r(reading), (VALUES ('prod'), ('dev')) AS w(warehouse),
        (VALUES ('yellow'), ('green'), ('fhv')) AS s(service)
)
SELECT reading, warehouse, 'stg_' || asked.service || '_tripdata' AS view_name, count(shown.service) AS row_count,
    max(pickup) AS latest_pickup, sum(exact_total) AS total_amount
FROM asked LEFT JOIN shown ON asked.service = shown.service
    AND IF(warehouse = 'dev', year(file_month) >= 2020, reading = 2 OR year(file_month) < 2020)
GROUP BY ALL"""

ZONE_VERSIONS_SQL = f"""{WITH_TRIPS},
edition AS (
    SELECT DISTINCT ON (id) {safe_cast_sql("f[1]", "bigint")} AS id, f[2] AS b, f[3] AS z, f[4] AS s
    FROM (SELECT line_id, {split_fields("line_text")} AS f FROM zone_csv_lines ORDER BY line_id OFFSET 1)
    WHERE id IS NOT NULL ORDER BY line_id
),
lookup AS (SELECT locationid AS id, borough AS b, zone_name AS z, service_zone AS s FROM taxi_zone_lookup),
versions AS (
    SELECT *, 1 AS version, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
    FROM (FROM lookup INTERSECT FROM edition)
    UNION ALL SELECT *, 1, NULL, TIMESTAMP '2020-01-01' FROM (FROM lookup EXCEPT FROM edition)
    UNION ALL SELECT *, IF(id IN (SELECT id FROM lookup), 2, 1), TIMESTAMP '2020-01-01', NULL
    FROM (FROM edition EXCEPT FROM lookup)
)
SELECT id AS location_id, version, b AS borough, z AS "zone", s AS service_zone, valid_from, valid_to,
    count(pickup) AS pickups, coalesce(sum(exact_total), 0)::DECIMAL(38,3) AS revenue
FROM versions LEFT JOIN staged ON id = pulocationid
    AND coalesce(pickup >= valid_from, true) AND coalesce(pickup < valid_to, true)
GROUP BY ALL"""
