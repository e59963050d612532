"""The raw tables: source trip records, the CSV archive and the lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.projection import parse_fields, union_all
from cabstand.operators.sizing import with_small_tasks
from cabstand.services import FHV, GREEN, STANDARD_TYPES, TAXIS, YELLOW, Schema, Service
from cabstand.sources.csv_files import scan_file
from cabstand.sources.trips import standardize_trips
from cabstand.sqltext import schema_to_ddl, quote_name

TABLE_SCHEMAS: dict[str, Schema] = {
    YELLOW.table: {**STANDARD_TYPES.schema(YELLOW.columns), "file_month": "date"},
    GREEN.table: {
        **STANDARD_TYPES.schema(GREEN.columns),
        "ratecodeid": "string",
        "file_month": "date",
    },
    FHV.table: {**STANDARD_TYPES.schema(FHV.columns), "file_month": "date"},
    "trip_files": {
        "file_name": "string",
        "service": "string",
        "file_month": "date",
        "header_line": "string",
    },
    "trip_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "zone_csv_lines": {"line_id": "bigint", "line_text": "string"},
    "taxi_zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "payment_type_lookup": {"payment_type": "bigint", "description": "string"},
    "payment_lookup": {"payment_type_id": "bigint", "payment_type_name": "string"},
}
LOOKUPS = ("taxi_zone_lookup", "payment_type_lookup", "payment_lookup")


@dataclass(frozen=True)
class Dataset:
    """The tables in ``TABLE_SCHEMAS``, each stored as a file or directory at ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        """Read a table with an explicit schema, so no file is opened until an action runs."""
        return self.spark.read.schema(schema_to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.root}/{name}.parquet"
        )

    def sql_name(self, name: str) -> str:
        """Return the table's SQL identifier, e.g. for use in a persistent view."""
        return f"parquet.{quote_name(f'{self.root}/{name}.parquet')}"

    def trips(self, services: Sequence[Service] = TAXIS) -> DataFrame:
        """Return all source rows for the services, unfiltered, in the standard trip schema."""
        return union_all(
            standardize_trips(self.table(service.table), service)
            for service in services
        )

    def zones(self) -> DataFrame:
        return build_zone_dimension(self.table("taxi_zone_lookup"))

    def in_small_tasks(self, services: Sequence[Service] = TAXIS) -> Dataset:
        """Return this dataset in a sibling session where more trips produce more tasks rather than larger ones."""
        return replace(
            self,
            spark=with_small_tasks(
                *(self.table(service.table) for service in services)
            ),
        )


class CatalogDataset(Dataset):
    """A dataset backed by the catalog namespace ``root``, populated by conversion and seed jobs."""

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def sql_name(self, name: str) -> str:
        return f"{quote_name(self.root)}.{name}"


def seed_lookup(
    spark: SparkSession, path: str, lookup_name: str, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Read one of the ``LOOKUPS`` from a CSV file by header name. ``N/A`` stays a string unless in ``null_markers``."""
    schema = TABLE_SCHEMAS[lookup_name]
    raw_df = (
        scan_file(spark, path).withColumnRenamed("zone", "zone_name").select(*schema)
    )
    return parse_fields(raw_df.replace(list(null_markers), None), schema, strict=True)


def build_zone_dimension(lookup_df: DataFrame) -> DataFrame:
    """Build the zone dimension from the lookup: ``location_id``, ``borough``, ``zone`` and ``service_zone``."""
    return lookup_df.selectExpr(
        "locationid AS location_id", "borough", "zone_name AS zone", "service_zone"
    )
