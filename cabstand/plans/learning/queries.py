"""Queries that train and apply models on a dataset directory. Trained models are saved to a new scratch directory."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from cabstand.periods import TimeWindow
from cabstand.plans.learning import anomalies, demand, payment, tariff, zone_profiles
from cabstand.plans.learning.duration import DurationModel, impute_dropoff_times
from cabstand.plans.star.models import filter_reportable_trips
from cabstand.scratch import materialize, scratch_path
from cabstand.services import ALL_SERVICES
from cabstand.sources.dataset import Dataset
from cabstand.sources.trips import (
    ROUTE_COLUMNS,
    TIME_COLUMNS,
    filter_by_pickup_window,
    filter_plausible_trips,
)

TRAINING_YEAR = TimeWindow.years(2019, 2019)
HELD_OUT_YEAR = TimeWindow.years(2020, 2020)
DEMAND_HISTORY = TimeWindow.days("2019-01-01", "2020-11-30")
DEMAND_HORIZON = TimeWindow.days("2020-12-01", "2020-12-31")


def learn_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare, per-mile rate and per-minute rate from its staged trips."""
    return tariff.fit_tariffs(filter_reportable_trips(Dataset(spark, data_dir).trips()))


def learn_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations for 2020 taxi trips, using a saved model trained on 2019 trips."""
    trips = filter_plausible_trips(
        filter_reportable_trips(Dataset(spark, data_dir).trips())
    )
    model_path = scratch_path(spark, "duration_model")
    DurationModel.fit(filter_by_pickup_window(trips, TRAINING_YEAR)).save(model_path)
    predictions = DurationModel.load(spark, model_path).predict(
        filter_by_pickup_window(trips, HELD_OUT_YEAR)
    )
    return predictions.selectExpr(
        "service_type",
        "pickup_datetime",
        "pickup_location_id AS pulocationid",
        "dropoff_location_id AS dolocationid",
        "trip_distance",
        "seconds AS actual_seconds",
        "predicted_seconds",
    )


def repair_dropoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a missing or invalid dropoff time, with a replacement imputed from plausible trips."""
    trips = filter_reportable_trips(Dataset(spark, data_dir).trips())
    imputed = impute_dropoff_times(
        trips, DurationModel.fit(filter_plausible_trips(trips))
    )
    return imputed.select(
        "service_type",
        "vendor_id",
        *TIME_COLUMNS,
        *ROUTE_COLUMNS,
        "trip_distance",
        "problem",
        "repaired_dropoff",
    )


def learn_missing_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card probability for 2020 trips with a card, cash or null payment type, using a saved 2019 model."""
    dataset = Dataset(spark, data_dir)
    trips, zones = dataset.trips(), dataset.zones()
    model_path = scratch_path(spark, "payment_model")
    payment.fit_card_model(filter_by_pickup_window(trips, TRAINING_YEAR), zones).save(
        model_path
    )
    is_eligible = isnull("payment_type") | col("payment_type").isin(
        payment.CARD, payment.CASH
    )
    held_out = filter_by_pickup_window(trips, HELD_OUT_YEAR).filter(is_eligible)
    return payment.score_card_payment(
        PipelineModel.load(model_path), held_out, zones
    ).selectExpr(
        "service_type AS service",
        "pickup_datetime",
        "pickup_location_id AS pulocationid",
        "fare_amount",
        "payment_type",
        "card_probability",
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for December 2020, training on the preceding months."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_demand(
        dataset.trips(ALL_SERVICES), dataset.zones(), DEMAND_HISTORY, DEMAND_HORIZON
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    dataset = Dataset(spark, data_dir)
    profiles = zone_profiles.build_hourly_profiles(
        filter_by_pickup_window(dataset.trips(ALL_SERVICES)), dataset.zones()
    )
    return zone_profiles.cluster_zones(profiles)


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi trip with its anomaly score relative to similar trips and its most anomalous signal."""
    dataset = Dataset(spark, data_dir)
    trips, zones = dataset.trips(), dataset.zones()
    scored = anomalies.score_trips(
        trips, zones, materialize(anomalies.compute_peer_baselines(trips, zones))
    )
    trip_columns = (
        "service_type",
        "file_month",
        "vendor_id",
        *TIME_COLUMNS,
        *ROUTE_COLUMNS,
    )
    measure_columns = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    return scored.selectExpr(
        *trip_columns, *measure_columns, *scored.columns[len(trips.columns) :]
    )
