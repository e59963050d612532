"""Compare two snapshots of the zone lookup before switching to the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, from_csv, struct

from cabstand.operators.dedupe import dedupe_by_key
from cabstand.operators.filters import filter_not_null
from cabstand.operators.projection import parse_fields
from cabstand.sources.csv_files import CSV_DIALECT
from cabstand.sqltext import schema_to_ddl

_ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse zones from CSV lines by field position, keeping the first line for each id.

    Lines without an integer id, including the header, are skipped.
    """
    fields = from_csv(
        "line_text",
        schema_to_ddl(dict.fromkeys(("location_id", *_ZONE_ATTRIBUTES), "string")),
        CSV_DIALECT,
    )
    parsed_lines = lines.withColumn("fields", fields).select("line_id", "fields.*")
    valid_zones = filter_not_null(
        parse_fields(parsed_lines, {"location_id": "bigint"}), "location_id"
    )
    return dedupe_by_key(valid_zones, ["location_id"], [asc("line_id")]).drop("line_id")


def compare_zone_snapshots(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return added, removed and changed zones, each with the number of affected ``pickups``."""
    changes = (
        old_zones.select("location_id", struct(*_ZONE_ATTRIBUTES).alias("old"))
        .join(
            new_zones.select("location_id", struct(*_ZONE_ATTRIBUTES).alias("new")),
            "location_id",
            "full",
        )
        .filter("NOT old <=> new")
    )
    pickup_counts = trips.groupBy(
        col("pickup_location_id").alias("location_id")
    ).count()
    return changes.join(pickup_counts, "location_id", "left").selectExpr(
        "location_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.borough AS old_borough",
        "new.borough AS new_borough",
        "old.zone AS old_zone",
        "new.zone AS new_zone",
        "coalesce(count, 0) AS pickups",
    )
