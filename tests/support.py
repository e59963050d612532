"""Helpers for building test data and asserting on results."""

import gzip
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cabstand.operators.projection import conform_schema
from cabstand.services import FHV, GREEN, YELLOW
from cabstand.sources.dataset import TABLE_SCHEMAS
from cabstand.sources.inline import inline_table
from cabstand.sources.trips import TRIP_SCHEMA, with_source_column_names

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
_ARROW_TYPE_NAMES = {
    "bigint": "int64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def open_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    types = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(t, t)) for name, t in zip(expected.columns, types)
    ]
    assert_rows(df, expected.fetchall())


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(map(tuple, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    summary = f"{len(extra)} surplus, {len(missing)} missing"
    assert (sorted(extra, key=str)[:3], sorted(missing, key=str)[:3]) == (
        [],
        [],
    ), summary


def table(spark, schema, *rows):
    """Build a DataFrame from a ``"name type; name type"`` schema and rows. Dates and timestamps can be strings."""
    return inline_table(
        spark, rows, dict(column.split() for column in schema.split(";"))
    )


DEFAULT_TRIP = {
    "service_type": "yellow",
    "file_month": "2019-05-01",
    "vendor_id": 1,
    "pickup_datetime": "2019-05-06 10:00:00",
    "dropoff_datetime": "2019-05-06 10:15:00",
    "pickup_location_id": 1,
    "dropoff_location_id": 2,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "payment_type": 1,
    "fare_amount": 10.0,
    "total_amount": 10.0,
}


def trips(spark, *overrides):
    """Build trips in the canonical schema, one row per dict of overrides to ``DEFAULT_TRIP``."""
    rows = [
        [(DEFAULT_TRIP | override).get(column) for column in TRIP_SCHEMA]
        for override in overrides
    ]
    return inline_table(spark, rows, TRIP_SCHEMA)


def zones(spark, *rows):
    """Build a location dimension from (id, borough, zone) rows. Defaults to three zones in two boroughs."""
    rows = rows or [
        (1, "North", "Harbour"),
        (2, "North", "Market"),
        (3, "South", "Airport"),
    ]
    schema = "location_id bigint; borough string; zone string; service_zone string"
    return table(spark, schema, *((*row, None) for row in rows))


def write_gzip(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


YELLOW_HEADER = ",".join(YELLOW.columns)


def make_yellow_line(**overrides):
    """Build a yellow taxi CSV line from default values and the given field overrides."""
    defaults = "1,2019-01-05 10:00:00,2019-01-05 10:10:00,1,.90,1,N,1,2,1,7,0,0.5,0,0,0.3,7.8,".split(
        ","
    )
    return ",".join(
        str(overrides.get(name, default))
        for name, default in zip(YELLOW.columns, defaults, strict=True)
    )


def write_monthly_csv(output_dir, month, *lines):
    """Write a gzipped yellow taxi CSV file for one month and return its path."""
    path = output_dir / YELLOW.file_name(month, "csv.gz")
    write_gzip(path, YELLOW_HEADER, *lines)
    return path


def make_raw_trips(spark, service, *overrides):
    """Build trips in a service's raw schema, one row per dict of overrides to ``DEFAULT_TRIP``."""
    timestamp_renames = {
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
    }
    raw_df = with_source_column_names(trips(spark, *overrides)).withColumnsRenamed(
        timestamp_renames
    )
    return conform_schema(raw_df, TABLE_SCHEMAS[service.table])


def write_monthly_parquet(spark, output_dir, service, month, *overrides):
    """Write a monthly Parquet file with one trip per dict of overrides to ``DEFAULT_TRIP``."""
    source_df = make_raw_trips(spark, service, *overrides).drop("file_month")
    source_df.write.parquet(str(output_dir / service.file_name(month, "parquet")))


def write_dataset(output_dir, yellow=(), green=(), fhv=()):
    """Write a dataset directory with three zones, three payment codes, and one trip per dict of overrides.

    Override keys are raw table column names, except for the ``pickup`` and ``dropoff`` aliases.
    """
    defaults = {
        "file_month": "2019-05-01",
        "pickup": "2019-05-06 10:00:00",
        "dropoff": "2019-05-06 10:15:00",
    }
    defaults |= {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "dispatching_base_num": "B1",
    }
    defaults |= {"fare_amount": 10, "total_amount": 10}
    tables = {
        "taxi_zone_lookup": [
            (1, "North", "Harbour", None),
            (2, "North", "Market", None),
            (3, None, "Airport", None),
        ],
        "payment_type_lookup": [(0, "Flex"), (1, "Card"), (2, "Cash")],
        "payment_lookup": [(0, "flex"), (1, "card"), (2, "Cash")],
    }
    for service, overrides in ((YELLOW, yellow), (GREEN, green), (FHV, fhv)):
        aliases = {service.pickup: "pickup", service.dropoff: "dropoff"}
        names = [aliases.get(name, name) for name in TABLE_SCHEMAS[service.table]]
        tables[service.table] = [
            [(defaults | override).get(name) for name in names]
            for override in overrides
        ]
    for name, rows in tables.items():
        columns = {
            column: pa.array([row[index] for row in rows]).cast(
                _ARROW_TYPE_NAMES.get(dtype, dtype)
            )
            for index, (column, dtype) in enumerate(TABLE_SCHEMAS[name].items())
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def payments(spark):
    return table(
        spark,
        "payment_type_id bigint; payment_type_name string",
        (1, "card"),
        (2, "cash"),
    )
