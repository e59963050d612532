"""DuckDB SQL for the standard trip schema and CSV parsing rules, over views named after a dataset's tables.

The ``duckdb_sql`` modules are independent reference implementations that tests compare the Spark jobs against.
"""

from __future__ import annotations

_INTEGER = r"-?[0-9]+(\.0)?"
_NUMBER = r"-?([0-9]+|[0-9]*\.[0-9]+)"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Defines the CTEs trips (all services), taxi (yellow and green), dated (2019 and 2020) and staged.
WITH_TRIPS = f"""
WITH RECURSIVE delivered AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, *
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
           * REPLACE (CASE WHEN regexp_full_match(trim(ratecodeid, ' '), '{_NUMBER}')
                      THEN TRY_CAST(round(TRY_CAST(ratecodeid AS DECIMAL(38,12))) AS BIGINT) END AS ratecodeid)
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT 'fhv' AS service, * RENAME (pickup_datetime AS pickup, dropoff_datetime AS dropoff) FROM fhv_tripdata
),
trips AS (
    SELECT *, date_trunc('month', pickup)::DATE AS pickup_month, date_diff('second', pickup, dropoff) AS seconds,
           fare_amount::DECIMAL(18,3) AS exact_fare, total_amount::DECIMAL(18,3) AS exact_total
    FROM delivered
),
taxi AS (SELECT * FROM trips WHERE service != 'fhv'),
dated AS (SELECT * FROM trips WHERE year(pickup) IN (2019, 2020)),
staged AS (
    SELECT *, md5(coalesce(vendorid || '|' || pickup || '|' || pulocationid || '|' || service, '')) AS trip_id
    FROM dated WHERE vendorid IS NOT NULL
)"""


def split_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields, with empty fields as null."""
    unquoted = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"list_transform({fields}, lambda f: nullif({unquoted}, ''))"


def safe_cast_sql(field: str, dtype: str) -> str:
    """Return SQL that casts a string field to the DuckDB equivalent of a Spark type, or null if malformed."""
    if dtype == "string":
        return field
    pattern = (
        _TIME
        if dtype == "timestamp_ntz"
        else _INTEGER if dtype in ("int", "bigint") else _NUMBER
    )
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {dtype.removesuffix('_ntz')}) END"


def field_by_name_sql(name: str) -> str:
    """Return SQL that looks up a field by header name in the ``lines`` CTE."""
    return f"fields[list_position(header, '{name}')]"


# Defines the CTE lines: every CSV line with its parsed fields and header, with timestamp column names standardized.
WITH_LINES = f"""
WITH lines AS (
    SELECT *, {split_fields("line_text")} AS fields,
           {split_fields("regexp_replace(lower(header_line), '[tl]pep_', '', 'g')")} AS header
    FROM trip_csv_lines JOIN trip_files USING (file_name)
)"""
