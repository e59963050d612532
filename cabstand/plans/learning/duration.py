"""Predict trip duration from features that do not depend on the dropoff time.

Log duration is modelled as a linear regression on distance, hour, weekend and service, plus offsets for
the pickup and dropoff zones. Training takes two aggregations regardless of the number of trips: one groups
trips with identical features into weighted examples for the regression, and one sums residuals per route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    make_dt_interval,
    rint,
    when,
)

from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize
from cabstand.sources.trips import (
    PLAUSIBLE_DISTANCE,
    ROUTE_COLUMNS,
    filter_plausible_duration,
    with_duration_seconds,
)

_FEATURE_EXPRS = {
    "_log_miles": "rint(ln(trip_distance + 0.1) * 50) / 50",
    "_hour": "hour(pickup_datetime)",
    "_weekend": "int(weekday(pickup_datetime) >= 5)",
    "_green": "int(service_type = 'green')",
}
_REGRESSION_TERMS = (
    "_log_miles",
    "_log_miles * _log_miles",
    "_green",
    "_weekend",
    "_weekend * int(_hour BETWEEN 7 AND 19)",
    *(f"int(_hour = {hour})" for hour in range(1, 24)),
)
# Shrink each zone's offset toward zero, as if the zone had this many extra trips with zero residual.
_PRIOR_TRIPS = 10
_ROLES = ("pickup", "dropoff")


@dataclass(frozen=True)
class DurationModel:
    """A fitted regression and, per role, a lookup table from ``<role>_location_id`` to ``<role>_offset``."""

    regression: LinearRegressionModel
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model. Each trip must have a pickup time, a positive distance and a positive ``seconds`` value."""
        trips = _with_features(trips)
        label = avg(log("seconds")).alias("label")
        groups = materialize(
            trips.groupBy(*_FEATURE_EXPRS).agg(label, count("*").alias("trips"))
        )
        if groups.isEmpty():
            raise ValueError("there are no trips to learn durations from")
        examples = groups.withColumn(
            "features",
            array_to_vector(F.expr(f"array({', '.join(_REGRESSION_TERMS)})")),
        )
        regression = LinearRegression(
            solver="normal", weightCol="trips", regParam=1e-4
        ).fit(examples)

        residual = log("seconds") - _predict_log_seconds(regression)
        routes = materialize(
            trips.groupBy(*ROUTE_COLUMNS).agg(
                F.sum(residual).alias("residual"), count("*").alias("trips")
            )
        )
        smoothed_mean = F.sum("residual") / (F.sum("trips") + _PRIOR_TRIPS)
        offsets = {}
        for role in _ROLES:
            zone_column = f"{role}_location_id"
            offset_column = f"{role}_offset"
            offsets[role] = routes.groupBy(zone_column).agg(
                smoothed_mean.alias(offset_column)
            )
            remaining_residual = F.expr(
                f"residual - trips * coalesce({offset_column}, 0)"
            )
            routes = lookup_join(routes, offsets[role], zone_column).withColumn(
                "residual", remaining_residual
            )
        return cls(regression, offsets)

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already exist."""
        self.regression.save(f"{model_dir}/regression")
        for role, offsets in self.offsets.items():
            offsets.write.parquet(f"{model_dir}/{role}_offsets")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DurationModel:
        offsets = {
            role: spark.read.parquet(f"{model_dir}/{role}_offsets") for role in _ROLES
        }
        return cls(LinearRegressionModel.load(f"{model_dir}/regression"), offsets)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is null unless the trip has a pickup time and a plausible distance."""
        log_seconds = _predict_log_seconds(self.regression)
        joined = _with_features(trips)
        for role, offsets in self.offsets.items():
            joined = lookup_join(joined, offsets, f"{role}_location_id")
            log_seconds += coalesce(f"{role}_offset", lit(0.0))
        has_valid_inputs = F.expr(
            f"pickup_datetime IS NOT NULL AND {PLAUSIBLE_DISTANCE}"
        )
        return joined.select(
            *trips.columns,
            when(has_valid_inputs, exp(log_seconds)).alias("predicted_seconds"),
        )


def impute_dropoff_times(trips: DataFrame, model: DurationModel) -> DataFrame:
    """Return trips with a missing or invalid dropoff time, adding ``problem`` and an imputed ``repaired_dropoff``.

    The imputed value is the pickup time plus the predicted duration. If the distance is also invalid, fall
    back to the geometric mean duration for the route, then for the hour, then for all valid trips.
    """
    problem = F.expr(
        "CASE WHEN dropoff_datetime IS NULL THEN 'missing' WHEN seconds < 0 THEN 'before_pickup' "
        "WHEN seconds = 0 AND trip_distance > 0 THEN 'no_time' WHEN seconds > 86400 THEN 'over_a_day' END"
    )
    with_hour = trips.withColumn("hour", F.hour("pickup_datetime"))
    invalid_trips = model.predict(
        with_duration_seconds(with_hour)
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )

    agg_exprs = F.sum(log("seconds")).alias("logs"), count("*").alias("trips")
    duration_stats = materialize(
        filter_plausible_duration(with_hour)
        .groupBy(*ROUTE_COLUMNS, "hour")
        .agg(*agg_exprs)
    )
    geometric_mean = exp(F.sum("logs") / F.sum("trips"))
    for name, keys in (("of_route", list(ROUTE_COLUMNS)), ("of_hour", ["hour"])):
        invalid_trips = lookup_join(
            invalid_trips,
            duration_stats.groupBy(*keys).agg(geometric_mean.alias(name)),
            keys,
        )
    seconds = coalesce(
        "predicted_seconds",
        "of_route",
        "of_hour",
        lit(duration_stats.agg(geometric_mean).first()[0]),
    )
    imputed_dropoff = col("pickup_datetime") + make_dt_interval(
        secs=rint(seconds).cast("int")
    )
    return invalid_trips.select(
        *trips.columns, "problem", imputed_dropoff.alias("repaired_dropoff")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURE_EXPRS.items()}
    )


def _predict_log_seconds(regression: LinearRegressionModel) -> Column:
    """Express the prediction as SQL arithmetic, so Spark compiles it into the scan stage without building vectors."""
    terms = (
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(regression.coefficients, _REGRESSION_TERMS)
    )
    return F.expr(f"{regression.intercept!r}D + {' + '.join(terms)}")
