"""Cluster zones by their hourly pickup distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cabstand.operators.joins import filter_by_lookup, lookup_join
from cabstand.scratch import materialize

MIN_ZONE_TRIPS = 20
_HOURS = range(24)
_MAX_FIT_ATTEMPTS = 10


def build_hourly_profiles(
    trips: DataFrame, locations: DataFrame, min_trips: int = MIN_ZONE_TRIPS
) -> DataFrame:
    """Return ``trips``, ``peak_hour`` and a ``profile`` of 24 hourly shares for each known zone with enough pickups."""
    matched_trips = filter_by_lookup(
        trips, ["pickup_location_id"], locations, "location_id"
    )
    hourly = matched_trips.groupBy(
        col("pickup_location_id").alias("location_id"),
        F.hour("pickup_datetime").alias("hour"),
    )
    counts = expr(
        f"array({', '.join(f'sum(IF(hour = {hour}, count, 0))' for hour in _HOURS)}) AS counts"
    )
    zone_counts = (
        hourly.count().groupBy("location_id").agg(F.sum("count").alias("trips"), counts)
    )
    return zone_counts.filter(col("trips") >= min_trips).selectExpr(
        "location_id",
        "trips",
        "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
        "transform(counts, n -> n / trips) AS profile",
    )


def cluster_zones(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Replace each zone's profile with its ``cluster_id`` and Euclidean ``distance`` to the cluster centroid."""
    profiles = materialize(profiles.orderBy("location_id"))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    features = profiles.withColumn("features", array_to_vector("profile"))
    clustered = (
        _fit_kmeans(features, num_clusters).transform(features)
        if num_clusters > 1
        else features.withColumn("cluster_id", lit(0))
    )
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
    )
    squared_diffs = (
        "zip_with(profile, centre, (share, mean) -> (share - mean) * (share - mean))"
    )
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    with_centroids = lookup_join(
        clustered, clustered.groupBy("cluster_id").agg(centroid), "cluster_id"
    )
    return with_centroids.selectExpr(
        "location_id", "trips", "peak_hour", "cluster_id", distance
    )


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if a poor initialization leaves a cluster empty."""
    for attempt in range(1, _MAX_FIT_ATTEMPTS + 1):
        kmeans = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 * attempt,
            tol=1e-9,
            maxIter=500,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"found no grouping that uses all {num_clusters} clusters")
