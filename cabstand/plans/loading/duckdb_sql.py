"""DuckDB SQL equivalents of the file loading queries."""

from __future__ import annotations

from collections.abc import Sequence

from cabstand.services import FHV, GREEN, STANDARD_TYPES, YELLOW, Service, TypeMapping
from cabstand.sources.duckdb_sql import (
    WITH_LINES,
    safe_cast_sql,
    field_by_name_sql,
    split_fields,
)

_COMMON_TAXI_COLUMNS = """vendorid, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, trip_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, ehail_fee"""
_TWO_YEAR_FILTER = "year(file_month) IN (2019, 2020)"
_TWO_MONTH_FILTER = "file_month IN ('2019-01-01', '2019-02-01')"


def _select_by_name_sql(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{safe_cast_sql(field_by_name_sql(name), STANDARD_TYPES.of(name))} AS {name}"
        for name in columns
    )


def _merged_table_sql(
    service: Service, pipeline: str, file_filter: str, load_order: str = "file_month"
) -> str:
    """Build SQL that merges the selected files in order, reading by position and skipping files with malformed lines."""
    type_mapping = (
        TypeMapping("string", "int", "double")
        if pipeline == "etl"
        else TypeMapping("string", "bigint", "decimal(38,9)")
    )
    raw_fields = {
        name: f"fields[{position}]" for position, name in enumerate(service.columns, 1)
    }
    typed_fields = {
        name: safe_cast_sql(expr, type_mapping.of(name))
        for name, expr in raw_fields.items()
    }
    hash_inputs = [
        raw_fields[name]
        for name in (
            "vendorid",
            service.pickup,
            service.dropoff,
            "pulocationid",
            "dolocationid",
        )
    ]
    malformed_conditions = [
        f"({raw_fields[name]} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in typed_fields.items()
    ]
    if pipeline == "etl":
        measures = (typed_fields["fare_amount"], typed_fields["trip_distance"])
        hash_inputs += [
            rf"regexp_replace(({measure} + 0)::TEXT, '\.0$', '')"
            for measure in measures
        ]
        malformed_conditions.append(f"len(fields) != {len(raw_fields)}")
    return f"""
    SELECT md5(concat({", ".join(hash_inputs)})) AS unique_row_id, file_name AS filename,
        {", ".join(f"{expr} AS {name}" for name, expr in typed_fields.items())}
    FROM (
        SELECT * FROM lines WHERE service = '{service.name}' AND {file_filter}
        QUALIFY NOT bool_or({" OR ".join(malformed_conditions)}) OVER (PARTITION BY file_name)
    )
    QUALIFY rank() OVER (PARTITION BY unique_row_id ORDER BY {load_order}) = 1"""


def _backfill_sql(pipeline: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"""SELECT '{service.name}' AS service, {service.pickup} AS pickup_datetime,
        {service.dropoff} AS dropoff_datetime, * FROM ({_merged_table_sql(service, pipeline, _TWO_YEAR_FILTER)})"""
        for service in (YELLOW, GREEN)
    )


DATABASE_TRIPS_SQL = f"""{WITH_LINES}
SELECT row_number() OVER (ORDER BY line_id) - 1 AS "index", {_select_by_name_sql(["vendorid"])},
    {safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")} AS tpep_pickup_datetime,
    {safe_cast_sql(field_by_name_sql("dropoff_datetime"), "timestamp_ntz")} AS tpep_dropoff_datetime,
    {_select_by_name_sql(YELLOW.columns[3:])}
FROM lines WHERE file_name = 'yellow_tripdata_2021-01.csv'"""

DATABASE_ZONES_SQL = f"""
WITH lines AS (
    SELECT row_number() OVER (ORDER BY line_id) - 2 AS "index", {split_fields("line_text")} AS fields,
        first_value({split_fields("lower(line_text)")}) OVER (ORDER BY line_id) AS header
    FROM zone_csv_lines
)
SELECT "index", {safe_cast_sql(field_by_name_sql("locationid"), "int")} AS locationid, {field_by_name_sql("borough")} AS borough,
    {field_by_name_sql("zone")} AS "zone", {field_by_name_sql("service_zone")} AS service_zone
FROM lines WHERE "index" >= 0"""

LANDED_LINES_SQL = """
SELECT service, strftime(file_month, '%Y-%m') AS period, file_name, line_text
FROM trip_csv_lines JOIN trip_files USING (file_name) WHERE service != 'fhv'"""

ETL_MONTHS_SQL = WITH_LINES + _merged_table_sql(
    GREEN, "etl", _TWO_MONTH_FILTER, load_order="file_month DESC"
)

ETL_BACKFILL_SQL = f"{WITH_LINES} SELECT service, unique_row_id, filename, {_COMMON_TAXI_COLUMNS} FROM ({_backfill_sql('etl')})"

ELT_MONTHS_SQL = f"""{WITH_LINES}
SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM ({_merged_table_sql(YELLOW, "elt", _TWO_MONTH_FILTER)})"""

ELT_BACKFILL_SQL = f"""{WITH_LINES}
SELECT service, unique_row_id, filename, {_COMMON_TAXI_COLUMNS}, pickup_datetime::DATE AS pickup_date
FROM ({_backfill_sql("elt")})"""

CONVERTED_TAXI_SQL = f"""{WITH_LINES}
SELECT service, file_month, {_select_by_name_sql([*_COMMON_TAXI_COLUMNS.replace(",", " ").split(), "airport_fee"])}
FROM lines WHERE service != 'fhv' AND {_TWO_YEAR_FILTER}"""

CONVERTED_FHV_SQL = f"""{WITH_LINES}
SELECT file_month, {_select_by_name_sql(FHV.columns)} FROM lines WHERE service = 'fhv' AND year(file_month) = 2019"""

FILE_STATUS_SQL = f"""{WITH_LINES},
requested AS (
    SELECT unnest(['yellow', 'green', 'fhv']) AS service, month::DATE AS file_month
    FROM generate_series(DATE '2019-01-01', DATE '2021-02-01', INTERVAL 1 MONTH) months(month)
),
counted AS (
    SELECT file_name, bool_or(len(fields) > len(header)) AS too_wide, count(*) AS n_lines,
        count({safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")}) AS n_pickups
    FROM lines GROUP BY file_name
)
SELECT service, strftime(file_month, '%Y-%m') AS period,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN too_wide THEN 'unreadable' ELSE 'loaded' END AS status,
    CASE WHEN status = 'loaded' THEN coalesce(n_pickups, 0) END AS rows_loaded,
    CASE WHEN status = 'loaded' THEN coalesce(n_lines - n_pickups, 0) END AS rows_dropped,
    NOT bool_or(status = 'loaded') OVER (PARTITION BY file_month) AS month_failed
FROM requested LEFT JOIN trip_files USING (service, file_month) LEFT JOIN counted USING (file_name)"""

_WITH_CELLS = f"""{WITH_LINES},
cells AS (
    SELECT line_id, file_name, header_line, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal
    FROM lines
)"""

INFERRED_TYPES_SQL = f"""{_WITH_CELLS},
headers AS (SELECT file_name, {split_fields("header_line")} AS names FROM trip_files),
declared AS (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal FROM headers)
SELECT file_name, ordinal::INT AS ordinal, column_name, CASE count(field)
    WHEN 0 THEN 'string'
    WHEN count({safe_cast_sql("field", "bigint")}) FILTER (field NOT LIKE '%.%') THEN 'bigint'
    WHEN count({safe_cast_sql("field", "double")}) THEN 'double'
    WHEN count({safe_cast_sql("field", "timestamp_ntz")}) THEN 'timestamp'
    ELSE 'string' END AS inferred_type
FROM declared LEFT JOIN cells USING (file_name, ordinal) GROUP BY ALL"""

QUARANTINED_LINES_SQL = f"""{_WITH_CELLS},
unfit AS (
    SELECT line_id, min_by(name, ordinal) AS unfit_column
    FROM (SELECT *, split_part(lower(header_line), ',', ordinal) AS name FROM cells WHERE field IS NOT NULL)
    WHERE CASE
        WHEN name LIKE '%datetime' THEN {safe_cast_sql("field", "timestamp_ntz")} IS NULL
        WHEN name IN ('store_and_fwd_flag', 'dispatching_base_num', 'affiliated_base_number') THEN false
        WHEN name LIKE '%id' OR name IN ('passenger_count', 'payment_type', 'trip_type', 'sr_flag')
            THEN {safe_cast_sql("field", "bigint")} IS NULL
        ELSE {safe_cast_sql("field", "double")} IS NULL END
    GROUP BY line_id
)
SELECT line_id, file_name,
    CASE WHEN len(fields) < len(header) THEN 'too_few_fields' WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN unfit_column IS NOT NULL THEN 'bad_value' END AS reason,
    CASE WHEN reason = 'bad_value' THEN unfit_column END AS column_name, line_text
FROM lines LEFT JOIN unfit USING (line_id) WHERE reason IS NOT NULL"""

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS "index", line_id, file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS file_index
FROM trip_csv_lines"""

_KEY_COLUMNS = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)
_WITH_HASHED = f"""
WITH hashed AS (
    SELECT *, md5(concat({_KEY_COLUMNS})) AS unique_row_id,
        min(file_month) OVER (PARTITION BY unique_row_id) AS first_month
    FROM yellow_tripdata
)"""

YEARLY_MERGES_SQL = f"""{_WITH_HASHED},
years AS (
    SELECT year(file_month)::INT AS file_year, count(*) AS offered,
        count(*) FILTER (file_month = first_month) AS inserted,
        sum(IF(file_month = first_month, coalesce(total_amount, 0), 0)::DECIMAL(18,3)) AS total
    FROM hashed GROUP BY ALL
)
SELECT file_year, offered, inserted, (sum(inserted) OVER so_far)::BIGINT - inserted AS rows_before,
    (sum(inserted) OVER so_far)::BIGINT AS rows_after_stop, (sum(inserted) OVER so_far)::BIGINT AS rows_after,
    sum(total) OVER so_far AS total_after
FROM years WINDOW so_far AS (ORDER BY file_year)"""

TRIPS_WITHOUT_JUNE_FILE_SQL = f"""{_WITH_HASHED}
SELECT unique_row_id, file_month, {_KEY_COLUMNS}, fare_amount, total_amount, file_month > first_month AS restored
FROM hashed WHERE file_month != '2019-06-01'
QUALIFY rank() OVER (PARTITION BY unique_row_id ORDER BY file_month) = 1"""

_TYPED_FIELDS = {
    field_by_name_sql(name.removeprefix("tpep_")): STANDARD_TYPES.of(name)
    for name in YELLOW.columns
    if name != "ratecodeid"
}
_CAST_FAILURE_FILTER = " OR ".join(
    f"{expr} IS NOT NULL AND {safe_cast_sql(expr, dtype)} IS NULL"
    for expr, dtype in _TYPED_FIELDS.items()
)

REBUILD_OUTCOMES_SQL = f"""{WITH_LINES},
offers AS (
    SELECT make_date(year(file_month), IF(month(file_month) < 7, 1, 7), 1) AS half_year,
        NOT bool_or({_CAST_FAILURE_FILTER}) AS sound, count(line_id) AS n,
        max({safe_cast_sql(field_by_name_sql("pickup_datetime"), "timestamp_ntz")}) AS pickup,
        sum(({safe_cast_sql(field_by_name_sql("tip_amount"), "double")})::DECIMAL(18,3)) AS tips,
        sum(({safe_cast_sql(field_by_name_sql("total_amount"), "double")})::DECIMAL(18,3)) AS total
    FROM trip_files LEFT JOIN (SELECT file_name, line_id, fields, header FROM lines) USING (file_name)
    WHERE service = 'yellow' GROUP BY ALL
)
SELECT half_year, IF(sound, 'replaced', 'failed') AS status, (sum(IF(sound, n, 0)) OVER so_far)::BIGINT AS row_count,
    max(IF(sound, pickup, NULL)) OVER so_far AS latest_pickup, sum(IF(sound, tips, NULL)) OVER so_far AS tip_amount,
    sum(IF(sound, total, NULL)) OVER so_far AS total_amount
FROM offers WINDOW so_far AS (ORDER BY half_year)"""
