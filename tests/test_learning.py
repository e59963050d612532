"""Tests for model accuracy on held-out data and model behaviour on synthetic rows."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cabstand.periods import TimeWindow
from cabstand.plans.learning import (
    anomalies,
    demand,
    payment,
    queries,
    tariff,
    zone_profiles,
)
from cabstand.plans.learning.duration import DurationModel, impute_dropoff_times
from cabstand.sources.duckdb_sql import WITH_TRIPS
from cabstand.sources.trips import filter_plausible_trips
from tests.support import table, trips, zones

PLAUSIBLE_TRIPS_SQL = f"{WITH_TRIPS} FROM staged WHERE trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"
START = datetime(2019, 5, 6, 10)


def make_ride(miles, minutes, start=START, **overrides):
    end = start + timedelta(seconds=round(minutes * 60))
    return {
        "trip_distance": miles,
        "pickup_datetime": start,
        "dropoff_datetime": end,
        **overrides,
    }


def frame(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_tariffs_match_numpy_least_squares(spark, data_dir, duck):
    expected = {}
    train_pdf = duck.sql(
        f"{PLAUSIBLE_TRIPS_SQL} AND fare_amount > 0 AND fare_amount <= 500"
    ).df()
    for vendor_key, group in train_pdf.groupby(["service", "vendorid"]):
        if len(group) >= 30:
            features = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.seconds / 60]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(features, group.fare_amount)
            expected[vendor_key] = pytest.approx(
                (len(group), *coefficients, math.sqrt(rss / len(group))), rel=1e-8
            )
    assert {
        row[:2]: row[2:] for row in queries.learn_fare_tariff(spark, data_dir).collect()
    } == expected


def test_tariff_fit_recovers_exact_coefficients_and_returns_null_when_collinear(spark):
    trips_df = trips(
        spark,
        *(
            make_ride(n / 10, 2 + n % 7, fare_amount=3 + n / 4 + (2 + n % 7) / 2)
            for n in range(1, 31)
        ),
        *(
            make_ride(n / 10, 1 + 3 * n, vendor_id=2, fare_amount=n)
            for n in range(1, 31)
        ),
        *(make_ride(n, n % 5 + 1, vendor_id=3) for n in range(1, 30)),
    )
    exact_fit, collinear_fit = (
        tariff.fit_tariffs(trips_df).orderBy("vendor_id").collect()
    )
    assert exact_fit[3:] == pytest.approx((3, 2.5, 0.5, 0), abs=1e-6)
    assert collinear_fit[3:] == (None,) * 4


def test_duration_model_outperforms_linear_baseline_on_holdout_year(
    spark, data_dir, duck
):
    train_pdf = duck.sql(f"{PLAUSIBLE_TRIPS_SQL} AND year(pickup) = 2019").df()
    predictions_pdf = frame(queries.learn_trip_duration(spark, data_dir))
    baseline = np.polyval(
        np.polyfit(train_pdf.trip_distance, train_pdf.seconds, 1),
        predictions_pdf.trip_distance,
    )
    assert len(predictions_pdf) == len(
        duck.sql(f"{PLAUSIBLE_TRIPS_SQL} AND year(pickup) = 2020")
    )
    assert predictions_pdf.predicted_seconds.between(60, 10_800).all()
    mae = (
        (predictions_pdf.predicted_seconds - predictions_pdf.actual_seconds)
        .abs()
        .mean()
    )
    assert mae <= 0.95 * (baseline - predictions_pdf.actual_seconds).abs().mean()


def test_duration_model_handles_unseen_zones_and_missing_dropoff(spark):
    train_df = trips(
        spark,
        *(
            make_ride(n / 4, n * pace, pickup_location_id=pace)
            for n in range(4, 60)
            for pace in (1, 2)
        ),
    )
    model = DurationModel.fit(filter_plausible_trips(train_df))
    test_trips = [
        {"trip_distance": 5, "pickup_location_id": zone, "dropoff_datetime": None}
        for zone in (1, None, 99, 2)
    ]
    fast, no_zone, unseen, slow, no_distance = frame(
        model.predict(trips(spark, *test_trips, make_ride(0, 5)))
    ).predicted_seconds
    assert 1200 < fast < no_zone == unseen < slow < 2400
    assert math.isnan(no_distance)


def test_invalid_dropoffs_are_imputed_within_tolerance(spark):
    valid_trips = [make_ride(n / 4, n) for n in range(4, 60)]
    invalid_trips = [
        make_ride(5, 20, dropoff_datetime=None),
        make_ride(5, -1),
        make_ride(5, 3000),
        make_ride(5, 0),
        make_ride(0, 0),
    ]
    trips_df = trips(spark, *valid_trips, *invalid_trips)
    imputed_rows = impute_dropoff_times(
        trips_df, DurationModel.fit(filter_plausible_trips(trips_df))
    ).collect()
    assert [row.problem for row in imputed_rows] == [
        "missing",
        "before_pickup",
        "over_a_day",
        "no_time",
    ]
    assert [
        (row.repaired_dropoff - START).seconds for row in imputed_rows
    ] == pytest.approx([1200] * 4, rel=0.02)


def test_imputation_without_distance_falls_back_to_route_then_hour_then_all_trips(
    spark,
):
    def make_trip_at_hour(hour, zone, miles, minutes):
        pickup = START.replace(hour=hour)
        timestamps = {
            "pickup_datetime": pickup,
            "dropoff_datetime": pickup + timedelta(minutes=minutes),
        }
        return {"pickup_location_id": zone, "trip_distance": miles, **timestamps}

    trips_df = trips(
        spark,
        make_trip_at_hour(1, 1, 2, 10),
        make_trip_at_hour(2, 2, 8, 40),
        make_trip_at_hour(2, 1, 0, -1),
        make_trip_at_hour(2, 3, None, -1),
        make_trip_at_hour(3, 4, 500, -1),
    )
    imputed_rows = impute_dropoff_times(
        trips_df, DurationModel.fit(filter_plausible_trips(trips_df))
    ).collect()
    minutes = {
        row.pickup_location_id: (row.repaired_dropoff - row.pickup_datetime).seconds
        / 60
        for row in imputed_rows
    }
    assert minutes == {1: 10, 3: 40, 4: 20}


def test_all_invalid_dropoffs_are_imputed(spark, data_dir, duck):
    imputed_rows = queries.repair_dropoff_times(spark, data_dir).collect()
    invalid_predicate = "coalesce(seconds, -1) NOT BETWEEN 0 AND 86400 OR seconds = 0 AND trip_distance > 0"
    assert len(imputed_rows) == len(
        duck.sql(f"{WITH_TRIPS} FROM staged WHERE {invalid_predicate}")
    )
    assert all(row.repaired_dropoff > row.pickup_datetime for row in imputed_rows)


def test_payment_model_meets_auc_threshold_on_holdout_year(spark, data_dir, duck):
    scored_pdf = frame(queries.learn_missing_payment(spark, data_dir))
    expected = duck.sql(
        f"{WITH_TRIPS} FROM taxi WHERE year(pickup) = 2020 AND coalesce(payment_type, 1) IN (1, 2)"
    )
    assert len(scored_pdf) == len(expected)
    assert scored_pdf.card_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="payment_type")
    is_card = labelled_pdf.payment_type == 1
    assert (
        labelled_pdf.card_probability.rank()[is_card].mean() - (is_card.sum() + 1) / 2
    ) / (~is_card).sum() >= 0.65


def test_payment_model_avoids_target_leakage_and_accepts_nulls(spark):
    train_df = trips(
        spark, *[{"tip_amount": 2}, {"payment_type": 2, "pickup_location_id": 3}] * 40
    )
    model = payment.fit_card_model(train_df, zones(spark))
    leaky_features = {"tip_amount": 0, "total_amount": 1, "payment_type": 2}
    null_features = dict.fromkeys(
        ["pickup_datetime", "pickup_location_id", "passenger_count", "fare_amount"]
    )
    test_df = trips(spark, {}, leaky_features, null_features, {"pickup_location_id": 3})
    card_score, leaky_score, null_score, cash_score = frame(
        payment.score_card_payment(model, test_df, zones(spark))
    ).card_probability
    assert card_score == leaky_score > null_score > cash_score


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, data_dir, duck
):
    forecast_pdf = frame(queries.forecast_zone_demand(spark, data_dir))
    known_zone_trips_sql = f"{WITH_TRIPS} FROM dated SEMI JOIN taxi_zone_lookup ON locationid = pulocationid"
    recent_pickup_zones = (
        duck.sql(
            f"{known_zone_trips_sql} WHERE pickup_month IN ('2020-10-01', '2020-11-01')"
        )
        .df()
        .pulocationid
    )
    assert len(forecast_pdf) == 31 * len(duck.table("taxi_zone_lookup"))
    assert forecast_pdf.actual_trips.sum() == len(
        duck.sql(f"{known_zone_trips_sql} WHERE pickup_month = '2020-12-01'")
    )
    assert (forecast_pdf.predicted_trips >= 0).all()
    baseline = forecast_pdf.location_id.map(
        recent_pickup_zones.value_counts() / 61
    ).fillna(0)
    squared_error = (
        (forecast_pdf.predicted_trips - forecast_pdf.actual_trips) ** 2
    ).sum()
    assert squared_error <= 1.05 * ((baseline - forecast_pdf.actual_trips) ** 2).sum()


def test_forecast_applies_past_spike_to_its_zone_only_and_ignores_future_data(spark):
    days = [datetime(2019, 1, 1) + timedelta(days=day) for day in range(181)]
    baseline_trips = [
        {"pickup_datetime": day, "pickup_location_id": zone}
        for day in days
        for zone in (1, 2)
    ]
    past_spike = [
        {"pickup_datetime": "2019-06-20 10:00:00", "pickup_location_id": 2}
    ] * 200
    future_spike = [{"pickup_datetime": "2019-07-02 10:00:00"}] * 200
    history = TimeWindow.days("2019-01-01", "2019-06-30")
    horizon = TimeWindow.days("2019-07-01", "2019-07-07")
    trips_df = trips(spark, *baseline_trips, *past_spike, *future_spike)
    forecast_pdf = frame(
        demand.forecast_demand(trips_df, zones(spark), history, horizon)
    )
    assert forecast_pdf.actual_trips.sum() == 200
    assert (
        forecast_pdf[forecast_pdf.location_id == 1]
        .predicted_trips.between(0.99, 1.01)
        .all()
    )
    assert (
        forecast_pdf[forecast_pdf.location_id == 2]
        .predicted_trips.between(3.5, 4.2)
        .all()
    )
    assert (forecast_pdf[forecast_pdf.location_id == 3].predicted_trips == 0).all()


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, duck):
    clusters_pdf = (
        frame(queries.cluster_zone_profiles(spark, data_dir))
        .set_index("location_id")
        .sort_index()
    )
    pickups_pdf = duck.sql(
        f"{WITH_TRIPS} FROM dated SEMI JOIN taxi_zone_lookup ON locationid = pulocationid"
    ).df()
    hourly_counts = pd.crosstab(pickups_pdf.pulocationid, pickups_pdf.pickup.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    assert clusters_pdf.trips.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert clusters_pdf.peak_hour.to_dict() == hourly_counts.idxmax(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}

    profiles = hourly_counts.to_numpy() / clusters_pdf.trips.to_numpy()[:, None]
    centroids = np.array(
        [
            profiles[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(clusters_pdf.distance) == pytest.approx(
        distances[range(len(clusters_pdf)), clusters_pdf.cluster_id]
    )
    assert (clusters_pdf.distance <= distances.min(axis=1) + 1e-6).all()


@pytest.mark.parametrize("different", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, different):
    hours = [*range(different), *[0] * 20 * bool(different)]
    rows = [
        (zone, 20, hour, [float(h == hour) for h in range(24)])
        for zone, hour in enumerate(hours)
    ]
    profiles_df = table(
        spark,
        "location_id bigint; trips bigint; peak_hour int; profile array<double>",
        *rows,
    )
    assignments = zone_profiles.cluster_zones(profiles_df).collect()
    assert {(row.cluster_id, row.distance) for row in assignments} == {
        (cluster, 0) for cluster in range(different)
    }


def test_anomalous_combinations_of_plausible_values_score_highest(spark):
    rng = random.Random(9)

    def make_normal_trip(zone, miles):
        miles *= rng.uniform(0.9, 1.1)
        fare = 3 + 2.5 * miles
        charges = {
            "fare_amount": fare,
            "tip_amount": fare / 5,
            "total_amount": fare * 1.2 + 1,
        }
        return make_ride(
            miles, miles * rng.uniform(3.5, 4.5), dropoff_location_id=zone, **charges
        )

    # Each outlier uses a value that is normal for the other route but anomalous for its own.
    outliers = {
        "distance": make_normal_trip(2, 12),
        "duration": make_normal_trip(2, 2) | make_ride(2, 48),
        "fare": make_normal_trip(2, 2)
        | {"fare_amount": 33, "tip_amount": 6.6, "total_amount": 40.6},
    }
    null_features = dict.fromkeys(
        ["trip_distance", "dropoff_datetime", "fare_amount", "pickup_location_id"]
    )
    normal_trips = [
        make_normal_trip(zone, miles) for zone, miles in [(2, 2), (3, 12)] * 100
    ]
    trips_df = trips(
        spark,
        *normal_trips,
        null_features,
        *(trip | {"store_and_fwd_flag": name} for name, trip in outliers.items()),
    )
    scored_df = anomalies.score_trips(
        trips_df, zones(spark), anomalies.compute_peer_baselines(trips_df, zones(spark))
    )
    ranked_rows = scored_df.orderBy("anomaly_score", ascending=False).collect()
    assert len(ranked_rows) == len(normal_trips) + 1 + len(outliers)
    assert {(row.store_and_fwd_flag, row.main_signal) for row in ranked_rows[:3]} == {
        (name, name) for name in outliers
    }
    assert (ranked_rows[-1].anomaly_score, ranked_rows[-1].main_signal) == (0, None)


def test_all_source_trips_are_scored_and_extreme_outliers_score_high(
    spark, data_dir, duck
):
    scored_pdf = frame(queries.score_trip_anomalies(spark, data_dir))
    assert len(scored_pdf) == len(duck.sql(f"{WITH_TRIPS} FROM taxi"))
    assert np.isfinite(scored_pdf.anomaly_score).all()
    is_outlier = (scored_pdf.trip_distance > 500) | (scored_pdf.fare_amount > 5000)
    assert scored_pdf.anomaly_score[
        is_outlier
    ].median() > scored_pdf.anomaly_score.quantile(0.95)
