"""Type 2 slowly changing dimension (SCD) for zones, so trips keep their zone attributes as of pickup time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from cabstand.functions.clock import timestamp_ntz_lit
from cabstand.functions.money import TOTAL_TYPE, exact_sum
from cabstand.operators.joins import lookup_join
from cabstand.operators.sizing import broadcast_if_small
from cabstand.quality.primary_key import require_primary_key
from cabstand.scratch import materialize
from cabstand.services import Schema
from cabstand.sinks.warehouse import Warehouse

_ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
VERSION_SCHEMA: Schema = {
    "location_id": "bigint",
    "version": "int",
    **dict.fromkeys(_ZONE_ATTRIBUTES, "string"),
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


class ZoneHistory:
    """SCD Type 2 zone history. Each version is valid over ``[valid_from, valid_to)``; null means unbounded."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.versions = warehouse.table("dim_zone_versions")
        self.trips = warehouse.trip_table("trips_by_zone_version")
        self.versions.ensure(VERSION_SCHEMA)

    def apply(self, snapshot: DataFrame, effective: datetime | None) -> None:
        """Apply a zone snapshot: expire changed and deleted zones, and insert versions for changed and new zones.

        Reapplying the latest snapshot is a no-op. A snapshot with changes must take effect after the previous
        change, and ``effective`` may be None only for the initial load.
        """
        history = self.versions.read()
        attributes = struct(*_ZONE_ATTRIBUTES)
        current = history.groupBy("location_id").agg(
            F.max("version").alias("latest"),
            F.max(when(isnull("valid_to"), attributes)).alias("old"),
        )
        incoming = require_primary_key(snapshot, "location_id").select(
            "location_id", attributes.alias("new")
        )
        changes = materialize(
            current.join(incoming, "location_id", "full").filter("NOT old <=> new")
        )
        if changes.isEmpty():
            return
        version_count, last_change = history.agg(
            count("*"), F.max(greatest("valid_from", "valid_to"))
        ).first()
        if version_count and (effective or datetime.min) <= (
            last_change or datetime.min
        ):
            raise ValueError(
                f"an edition effective {effective} cannot follow one effective {last_change}"
            )

        effective_ts = (
            timestamp_ntz_lit(effective)
            if effective
            else lit(None).cast("timestamp_ntz")
        )
        with_expiry = lookup_join(
            history,
            changes.select("location_id", effective_ts.alias("closed")),
            "location_id",
        )
        updated_history = with_expiry.withColumn(
            "valid_to", coalesce("valid_to", "closed")
        ).drop("closed")
        new_versions = changes.filter("new IS NOT NULL").select(
            "location_id",
            expr("coalesce(latest, 0) + 1 AS version"),
            "new.*",
            effective_ts.alias("valid_from"),
        )
        self.versions.replace(
            updated_history.unionByName(new_versions, allowMissingColumns=True)
        )

    def credit(self, trips: DataFrame) -> DataFrame:
        """Write and return one row per trip with its point-in-time ``pickup_zone_version`` (null if unmatched)."""
        versions = self.versions.read().select(
            "location_id", "version", "valid_from", "valid_to"
        )
        join_condition = expr(
            "pickup_location_id = location_id AND coalesce(pickup_datetime >= valid_from, valid_from IS NULL) "
            "AND coalesce(pickup_datetime < valid_to, valid_to IS NULL)"
        )
        joined = trips.join(broadcast_if_small(versions), join_condition, "left")
        versioned_trips = joined.select(
            *trips.columns, col("version").alias("pickup_zone_version")
        )
        return self.trips.replace(versioned_trips, self.trips.sizes_of(trips))

    def pickups_by_version(self) -> DataFrame:
        """Return every zone version with ``pickups`` and ``revenue`` aggregated from the stored trips."""
        per_version = self.trips.read().groupBy(
            "pickup_location_id", "pickup_zone_version"
        )
        totals = per_version.agg(count("*"), exact_sum("total_amount")).toDF(
            "location_id", "version", "n", "total"
        )
        return lookup_join(
            self.versions.read(), totals, ["location_id", "version"]
        ).selectExpr(
            *VERSION_SCHEMA,
            "coalesce(n, 0) AS pickups",
            f"CAST(coalesce(total, 0) AS {TOTAL_TYPE}) AS revenue",
        )
