"""Zone graph reports. Trips are first aggregated to one edge per route, so the zone count bounds all later work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from cabstand.operators.graphs import shortest_paths, stationary_distribution
from cabstand.operators.joins import filter_by_lookup, lookup_join
from cabstand.operators.quantiles import exact_quantiles
from cabstand.scratch import materialize
from cabstand.services import Service
from cabstand.sources.trips import ROUTE_COLUMNS, filter_plausible_duration

# With fewer trips, a route's travel time estimate is too unreliable to use as an edge weight.
MIN_LEG_TRIPS = 3


def compute_flow_rank(
    trips: DataFrame, locations: DataFrame, services: Sequence[Service]
) -> DataFrame:
    """Score zones per service by the stationary distribution of a random walk over the observed trips."""
    valid_trips = filter_by_lookup(trips, ROUTE_COLUMNS, locations, "location_id")
    edges = (
        valid_trips.groupBy("service_type", *ROUTE_COLUMNS)
        .count()
        .toDF("graph", "src", "dst", "weight")
    )
    service_names = lit([service.name for service in services])
    nodes = locations.select(
        explode(service_names).alias("graph"), col("location_id").alias("node")
    )
    return stationary_distribution(edges, nodes).toDF("service", "location_id", "score")


def find_fastest_paths(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the shortest-path and direct travel times between each pair of zones, using observed routes.

    Each route is weighted by the lower median of its plausible trip durations.
    """
    interzone_trips = filter_plausible_duration(
        trips.filter("pickup_location_id != dropoff_location_id")
    )
    valid_trips = filter_by_lookup(
        interzone_trips, ROUTE_COLUMNS, locations, "location_id"
    )
    medians = exact_quantiles(
        valid_trips, ROUTE_COLUMNS, "seconds", {"median": 0.5}, interpolate=False
    )
    edges = materialize(
        medians.filter(col("count") >= MIN_LEG_TRIPS)
        .drop("count")
        .toDF("src", "dst", "weight")
    )
    fastest_paths = shortest_paths(edges).toDF("from_id", "to_id", "best_seconds")
    return lookup_join(
        fastest_paths,
        edges.toDF("from_id", "to_id", "direct_seconds"),
        ["from_id", "to_id"],
    )
