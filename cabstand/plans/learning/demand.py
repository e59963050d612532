"""Forecast each zone's daily pickups as a baseline level times a citywide day-of-week factor."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import mean, median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from cabstand.functions.clock import dates_in_window, to_day, in_time_window
from cabstand.operators.joins import filter_by_lookup, lookup_join
from cabstand.periods import TimeWindow
from cabstand.scratch import materialize
from cabstand.sources.trips import filter_by_pickup_window

# Estimate the level from whole recent weeks so that each day of the week has equal weight.
RECENT_WEEKS = 9
# Prior strength: a zone's long-run share of citywide demand has the weight of this many recent pickups.
_PRIOR_PICKUPS = 30


def compute_daily_demand(
    trips: DataFrame, locations: DataFrame, window: TimeWindow
) -> DataFrame:
    """Count pickups (``actual_trips``) for each zone in ``locations`` and day in the window, filling gaps with zero."""
    matched = filter_by_lookup(
        filter_by_pickup_window(trips, window),
        ["pickup_location_id"],
        locations,
        "location_id",
    )
    date_spine = locations.select(
        "location_id",
        explode(dates_in_window(window)).alias("trip_date"),
        lit(0).alias("trips"),
    )
    pickups = matched.select("pickup_location_id", to_day("pickup_datetime"), lit(1))
    return (
        date_spine.union(pickups)
        .groupBy("location_id", "trip_date")
        .agg(F.sum("trips").alias("actual_trips"))
    )


def forecast_demand(
    trips: DataFrame, locations: DataFrame, history: TimeWindow, horizon: TimeWindow
) -> DataFrame:
    """Fit on ``history`` and return ``predicted_trips`` and ``actual_trips`` per zone and day in ``horizon``.

    A high-volume zone's level is close to its recent mean. A low-volume zone's recent mean is noisy, so its
    level is shrunk toward its long-run share of recent citywide demand.
    """
    if horizon.start < history.end:
        raise ValueError(f"the horizon {horizon} must follow the history {history}")
    demand = materialize(
        compute_daily_demand(trips, locations, TimeWindow(history.start, horizon.end))
    )
    lookback = TimeWindow(
        max(history.start, history.end - timedelta(weeks=RECENT_WEEKS)), history.end
    )

    training = demand.filter(in_time_window("trip_date", history))
    training = training.withColumn(
        "recent_trips", when(in_time_window("trip_date", lookback), col("actual_trips"))
    )
    agg_exprs = F.sum("actual_trips").alias("ever"), F.sum("recent_trips").alias(
        "lately"
    )

    recent_share, factors = _estimate_city_seasonality(
        dict(training.groupBy("trip_date").sum("actual_trips").collect()), lookback
    )
    weekday_factor = lit(factors)[F.weekday("trip_date")]

    expected = col("ever") * recent_share
    level = (
        expected
        * (col("lately") + _PRIOR_PICKUPS)
        / (expected + _PRIOR_PICKUPS)
        / col("days")
    )
    zone_stats = training.groupBy("location_id").agg(
        *agg_exprs, F.count("recent_trips").alias("days")
    )
    future = lookup_join(
        demand.filter(in_time_window("trip_date", horizon)), zone_stats, "location_id"
    )
    return future.select(
        "location_id",
        "trip_date",
        "actual_trips",
        (level * weekday_factor).alias("predicted_trips"),
    )


def _estimate_city_seasonality(
    daily_pickups: Mapping[date, int], lookback: TimeWindow
) -> tuple[float, list[float]]:
    """Estimate the lookback window's share of citywide baseline demand and the seven day-of-week factors.

    Both use medians, so an outlier day in one zone raises that zone's level without affecting other forecasts.
    """
    by_month = defaultdict(list)
    by_weekday = defaultdict(list)
    for day, count in daily_pickups.items():
        by_month[day.replace(day=1)].append(count)
    monthly_levels = {
        month: median(counts) or mean(counts) for month, counts in by_month.items()
    }
    baselines = {day: monthly_levels[day.replace(day=1)] for day in daily_pickups}
    for day in filter(baselines.get, daily_pickups):
        by_weekday[day.weekday()].append(daily_pickups[day] / baselines[day])
    ratios = [median(by_weekday[weekday] or [1.0]) for weekday in range(7)]
    recent_share = sum(
        level for day, level in baselines.items() if day >= lookback.first_day
    ) / (sum(baselines.values()) or 1)
    return recent_share, [
        ratio / mean(ratios) if any(ratios) else 1.0 for ratio in ratios
    ]
