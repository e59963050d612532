"""Estimate each vendor's effective tariff by least squares to detect meters that charge differently."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabstand.sources.trips import filter_plausible_trips

MIN_TRIPS = 30
MAX_FARE = 500

# Distance, duration and fare as integers: hundredths of a mile, seconds and cents.
_VARIABLES = {
    "d": "bigint(rint(trip_distance * 100))",
    "t": "seconds",
    "f": "bigint(rint(fare_amount * 100))",
}
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
# Treat distance and duration as collinear when the unexplained variance fraction (1 - r^2) is below this value.
_COLLINEARITY_TOLERANCE = 1e-14


def fit_tariffs(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Fit fare = ``base_fare`` + ``per_mile`` * miles + ``per_minute`` * minutes for each service and vendor.

    A single aggregation computes the sufficient statistics for all vendors. The sums are exact integers, so
    centring loses no precision and row order does not matter. Coefficients are null if the fit is not unique.
    """
    group_keys = ("service_type", "vendor_id")
    valid_trips = filter_plausible_trips(
        trips.filter(f"fare_amount > 0 AND fare_amount <= {MAX_FARE}")
    )
    sums = (
        valid_trips.selectExpr(
            *group_keys, *(f"{expr} AS {name}" for name, expr in _VARIABLES.items())
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("trips"),
            *(
                F.expr(f"CAST(sum({name}) AS decimal(19,0)) AS {name}")
                for name in _VARIABLES
            ),
            *(
                F.expr(f"sum(CAST({a} * {b} AS decimal(18,0))) AS {a}{b}")
                for a, b in _PAIRS
            ),
        )
        .filter(col("trips") >= min_trips)
    )
    centred = sums.selectExpr(
        *group_keys,
        "trips",
        *(f"double({name}) / trips AS mean_{name}" for name in _VARIABLES),
        *(f"double(trips * {a}{b} - {a} * {b}) AS {a}{b}" for a, b in _PAIRS),
    )
    determinant = f"IF(dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE}D * dd * tt, dd * tt - dt * dt, NULL)"
    slopes = centred.selectExpr(
        "*",
        f"(df * tt - tf * dt) / {determinant} AS per_d",
        f"(tf * dd - df * dt) / {determinant} AS per_t",
    )
    return slopes.selectExpr(
        *group_keys,
        "trips",
        "(mean_f - per_d * mean_d - per_t * mean_t) / 100 AS base_fare",
        "per_d AS per_mile",
        "per_t * 60 / 100 AS per_minute",
        "sqrt(abs(ff - per_d * df - per_t * tf)) / trips / 100 AS rmse",
    )
