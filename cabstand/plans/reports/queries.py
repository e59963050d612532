"""Report queries that run on a dataset directory's trips for the reporting years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.reports import network, revenue, traffic
from cabstand.plans.star.models import filter_reportable_trips
from cabstand.services import ALL_SERVICES, FHV
from cabstand.sources.dataset import Dataset
from cabstand.sources.trips import filter_by_pickup_window


def top_zones_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pickup zones by revenue per month and taxi service, with their revenue share."""
    dataset = Dataset(spark, data_dir)
    return revenue.get_top_zones(
        revenue.compute_zone_revenue(
            filter_reportable_trips(dataset.trips()), dataset.zones()
        ),
        k,
    )


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per zone with month-over-month growth, year-over-year growth and year-to-date totals."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_revenue_growth(
        revenue.compute_zone_revenue(
            filter_reportable_trips(dataset.trips()), dataset.zones()
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by quarter, borough and payment description, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return revenue.build_revenue_cube(
        filter_reportable_trips(dataset.trips()),
        dataset.zones(),
        dataset.table("payment_type_lookup"),
    )


def rate_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by taxi service and rate code, treating unparseable codes as null."""
    return revenue.aggregate_fares_by_rate_code(
        filter_reportable_trips(Dataset(spark, data_dir).trips())
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per taxi service and month; these are more robust to outliers than the mean."""
    return revenue.compute_fare_quantiles(
        filter_reportable_trips(Dataset(spark, data_dir).trips())
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time per service and route."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_route_travel_times(
        filter_by_pickup_window(dataset.trips(ALL_SERVICES)), dataset.zones()
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2 percent of a service's source trips across all years."""
    return traffic.find_busiest_routes(Dataset(spark, data_dir).trips(ALL_SERVICES))


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickup counts per zone and month."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_service_shares(
        filter_by_pickup_window(dataset.trips(ALL_SERVICES)), dataset.zones()
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly activity per for-hire base after normalizing the base numbers."""
    return traffic.summarize_base_activity(
        filter_by_pickup_window(Dataset(spark, data_dir).trips([FHV]))
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return traffic.compute_peak_concurrency(
        filter_by_pickup_window(Dataset(spark, data_dir).trips(ALL_SERVICES))
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by the stationary distribution of each service's trip graph."""
    dataset = Dataset(spark, data_dir)
    return network.compute_flow_rank(
        filter_by_pickup_window(dataset.trips(ALL_SERVICES)),
        dataset.zones(),
        ALL_SERVICES,
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path travel times over observed routes, including zone pairs with no direct trips."""
    dataset = Dataset(spark, data_dir)
    return network.find_fastest_paths(
        filter_by_pickup_window(dataset.trips(ALL_SERVICES)), dataset.zones()
    )
