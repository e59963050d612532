"""Traffic reports by location and time for the yellow, green and for-hire services."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    when,
)

from cabstand.functions.clock import month_start, to_day
from cabstand.functions.codes import normalize_code
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import filter_by_lookup
from cabstand.operators.quantiles import exact_quantiles
from cabstand.operators.sizing import broadcast_if_small
from cabstand.services import ALL_SERVICES
from cabstand.sources.trips import (
    ROUTE_COLUMNS,
    with_source_column_names,
    with_duration_seconds,
)

_POSITIVE_DURATION_FILTER = "dropoff_datetime > pickup_datetime"


def compute_route_travel_times(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration per service and route between zones in ``locations``."""
    valid_trips = filter_by_lookup(
        with_duration_seconds(trips.filter(_POSITIVE_DURATION_FILTER)),
        ROUTE_COLUMNS,
        locations,
        "location_id",
    )
    quantiles = exact_quantiles(
        valid_trips,
        ["service_type", *ROUTE_COLUMNS],
        "seconds",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
    )
    return with_source_column_names(quantiles.withColumnRenamed("count", "trips"))


def find_busiest_routes(trips: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of their service's trips.

    Route cardinality is bounded by the zone count, so each task's exact counts are as compact as a sketch.
    """
    route_counts = (
        filter_not_null(trips, *ROUTE_COLUMNS)
        .groupBy("service_type", *ROUTE_COLUMNS)
        .agg(count("*").alias("trips"))
    )
    with_totals = route_counts.withColumn(
        "service_trips", F.sum("trips").over(Window.partitionBy("service_type"))
    )
    return with_source_column_names(
        with_totals.filter(col("trips") * share_denominator >= col("service_trips"))
    )


def compute_service_shares(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Pivot pickup counts by service for each zone and month. Null and unmatched zones form one group."""
    zones = broadcast_if_small(locations.selectExpr("location_id", "zone AS zone_name"))
    count_columns = {service.name: f"{service.name}_trips" for service in ALL_SERVICES}
    pivoted = (
        trips.join(zones, col("pickup_location_id") == col("location_id"), "left")
        .groupBy(
            "location_id",
            month_start("pickup_datetime").alias("pickup_month"),
            "zone_name",
        )
        .agg(
            *(
                count_if(col("service_type") == name).alias(column)
                for name, column in count_columns.items()
            )
        )
    )
    max_trips = greatest(*count_columns.values())
    return pivoted.withColumns(
        {
            "fhv_share": expr(f"fhv_trips / ({' + '.join(count_columns.values())})"),
            "leader": coalesce(
                *(
                    when(col(count_columns[name]) == max_trips, name)
                    for name in sorted(count_columns)
                )
            ),
        }
    )


def summarize_base_activity(trips: DataFrame) -> DataFrame:
    """Count total, shared and borrowed trips, active days and pickup zones per for-hire base and month.

    Days are tracked in a bitmask and zones are pre-aggregated, so neither distinct count expands rows.
    """
    normalized = trips.withColumns(
        {
            "base": normalize_code("dispatching_base_num"),
            "owner": normalize_code("affiliated_base_number"),
        }
    )
    zone_stats = normalized.groupBy(
        "base",
        month_start("pickup_datetime").alias("pickup_month"),
        "pickup_location_id",
    ).agg(
        expr("count(*) AS trips"),
        expr("count_if(sr_flag = 1) AS shared_trips"),
        expr("count_if(owner != base) AS borrowed_trips"),
        expr("bit_or(shiftleft(1L, day(pickup_datetime))) AS days"),
    )
    return (
        zone_stats.filter("base IS NOT NULL")
        .groupBy("base", "pickup_month")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("trips", "shared_trips", "borrowed_trips")
            ),
            bit_count(bit_or("days")).cast("bigint").alias("active_days"),
            count("pickup_location_id").alias("pickup_zones"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count at any pickup time, and its first occurrence, per service and day.

    Pickups and dropoffs are aggregated to a net change per second, so a day has at most 86,400 rows at any volume.
    One running sum is computed within each day, and a second across days carries over trips that span midnight.
    """
    deltas = (
        trips.filter(_POSITIVE_DURATION_FILTER)
        .selectExpr(
            "service_type AS service",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (moment, step)",
        )
        .groupBy("service", "moment")
        .agg(F.sum("step").alias("net"), expr("max(step) = 1 AS is_pickup"))
        .withColumn("trip_date", to_day("moment"))
    )
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    intraday_window = (
        Window.partitionBy("service", "trip_date")
        .orderBy("moment")
        .rowsBetween(*cumulative_frame)
    )
    daily_stats = (
        deltas.withColumn("gain", F.sum("net").over(intraday_window))
        .groupBy("service", "trip_date")
        .agg(
            F.sum("net").alias("net"),
            expr("min(IF(is_pickup, struct(-gain AS loss, moment), NULL)) AS peak"),
        )
    )
    cross_day_window = (
        Window.partitionBy("service")
        .orderBy("trip_date")
        .rowsBetween(*cumulative_frame)
    )
    active_at_day_start = F.sum("net").over(cross_day_window) - col("net")
    peaks = daily_stats.select(
        "service",
        "trip_date",
        (active_at_day_start - col("peak.loss")).alias("peak_trips"),
        col("peak.moment").alias("peak_time"),
    )
    return peaks.filter("peak_time IS NOT NULL")
