"""DuckDB reference queries for the layout jobs, excluding results that depend on the physical file layout."""

from __future__ import annotations

from cabstand.sources.duckdb_sql import WITH_LINES, safe_cast_sql, field_by_name_sql

_JUNE_FILTER = "tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2019-06-30'"
_VENDOR_SINCE_JUNE_FILTER = (
    "vendorid = 1 AND tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2020-12-31'"
)

JUNE_VENDORS_SQL = f"SELECT DISTINCT vendorid FROM yellow_tripdata WHERE {_JUNE_FILTER}"

VENDOR_TRIP_COUNT_SQL = (
    f"SELECT count(*) AS trips FROM yellow_tripdata WHERE {_VENDOR_SINCE_JUNE_FILTER}"
)

PARTITION_ROWS_SQL = """
SELECT 'yellow_tripdata_partitioned' AS table_name,
    coalesce(strftime(tpep_pickup_datetime, '%Y%m%d'), '__NULL__') AS partition_id, count(*) AS total_rows
FROM yellow_tripdata GROUP BY ALL"""

# Omits the bytes-scanned columns.
LAYOUT_RESULTS_SQL = f"""{WITH_LINES},
typed AS (
    SELECT {safe_cast_sql(field_by_name_sql("vendorid"), "bigint")} AS vendorid,
        {safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")} AS tpep_pickup_datetime
    FROM lines WHERE service = 'yellow' AND year(file_month) IN (2019, 2020)
)
SELECT unnest(['plain', 'partitioned', 'clustered']) AS layout, count(*) AS total_rows,
    count(DISTINCT [vendorid]) FILTER ({_JUNE_FILTER}) AS june_vendors, count(*) FILTER ({_VENDOR_SINCE_JUNE_FILTER}) AS trips
FROM typed"""

# Omits the file count columns.
MONTHLY_CONTENTS_SQL = """
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
    sum(total_amount::DECIMAL(18,3)) AS total_amount
FROM yellow_tripdata GROUP BY ALL"""

GLOB_SCANS_SQL = f"""{WITH_LINES}
SELECT reading, file_name, count(*) AS row_count,
    count({safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")}) AS rows_with_pickup,
    sum(({safe_cast_sql(field_by_name_sql("total_amount"), "double")})::DECIMAL(18,3)) AS total_amount
FROM lines JOIN (VALUES (1), (2)) AS readings(reading) ON reading = 2 OR file_month < '2020-07-01'
WHERE service = 'yellow' AND year(file_month) IN (2019, 2020) GROUP BY ALL"""
