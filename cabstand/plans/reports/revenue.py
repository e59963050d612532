"""Revenue and fare reports over taxi trips.

Trips are pre-aggregated, so ranks, growth and subtotals operate on one row per zone and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    grouping_id,
    percentile_approx,
    trunc,
    try_divide,
    when,
    year,
)

from cabstand.functions.clock import month_index, month_start, to_day
from cabstand.functions.money import TOTAL_TYPE, exact_sum, exact_sum_or_zero
from cabstand.operators.dedupe import top_per_key
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import lookup_join
from cabstand.plans.star.models import (
    REVENUE_KEY,
    with_payment_description,
    with_revenue_key,
    with_zones,
)
from cabstand.services import RATE_NAMES
from cabstand.sources.inline import inline_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_zone_revenue(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by pickup zone, month and service."""
    keyed_trips = with_revenue_key(with_zones(trips, locations, ("pickup",)))
    return keyed_trips.groupBy(*REVENUE_KEY).agg(
        exact_sum_or_zero("total_amount").alias("revenue")
    )


def get_top_zones(revenue: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones by revenue per service and month, with their share of all zones' revenue."""
    partition_columns = ("service_type", "revenue_month")
    total_revenue = F.sum("revenue").over(Window.partitionBy(*partition_columns))
    shares = revenue.withColumn(
        "revenue_share", _safe_divide(col("revenue"), total_revenue)
    )
    top_zones = top_per_key(
        shares, partition_columns, [desc("revenue"), asc("pickup_zone")], k
    )
    return top_zones.select(
        *partition_columns, "place", "pickup_zone", "revenue", "revenue_share"
    )


def compute_revenue_growth(revenue: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue per zone and service.

    Growth is null when the comparison month has no trips or its revenue is not positive.
    """
    partition_columns = ("pickup_zone", "service_type")
    month_window = Window.partitionBy(*partition_columns).orderBy(
        month_index("revenue_month")
    )
    ytd_window = Window.partitionBy(*partition_columns, year("revenue_month")).orderBy(
        "revenue_month"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(
            prior_revenue > 0,
            _safe_divide(col("revenue") - prior_revenue, prior_revenue),
        )

    return revenue.select(
        *partition_columns,
        "revenue_month",
        "revenue",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )


def build_revenue_cube(
    trips: DataFrame, locations: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Build a cube of trips, revenue and tips by quarter, borough and payment type, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for quarter, 2 for borough and 1 for payment type.
    """
    dimensions = ("pickup_quarter", "borough", "payment_description")
    enriched_trips = with_payment_description(
        with_zones(trips, locations, ("pickup",)), payment_types
    )
    preaggregated = enriched_trips.groupBy(
        trunc(to_day("pickup_datetime"), "quarter").alias("pickup_quarter"),
        col("pickup_borough").alias("borough"),
        col("payment_type_description").alias("payment_description"),
    ).agg(
        count("*").alias("trips"),
        exact_sum_or_zero("total_amount").alias("revenue"),
        exact_sum_or_zero("tip_amount").alias("tips"),
    )
    cube = preaggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("tips").cast(TOTAL_TYPE).alias("tips"),
    )
    return cube.select("rollup_level", *dimensions, "trips", "revenue", "tips")


def aggregate_fares_by_rate_code(trips: DataFrame) -> DataFrame:
    """Aggregate trips and fares by service and rate code, adding the rate name where one exists."""
    totals = trips.groupBy("service_type", "rate_code_id").agg(
        count("*").alias("trips"), exact_sum("fare_amount").alias("total_fare")
    )
    rate_lookup = inline_table(
        trips.sparkSession,
        RATE_NAMES.items(),
        {"rate_code_id": "bigint", "rate_name": "string"},
    )
    enriched_totals = lookup_join(totals, rate_lookup, "rate_code_id")
    return enriched_totals.select(
        "service_type", "rate_code_id", "rate_name", "trips", "total_fare"
    )


def compute_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per service and month using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "fare_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(trips, "fare_amount")
        .groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
        .agg(count("*").alias("trips"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator.cast("double"), denominator.cast("double"))
