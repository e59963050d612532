"""Delivery audits: row counts, late-arriving data, vendor feed gaps and daily volume anomalies.

Each job first aggregates trips to one row per file or per day, so the input to its window functions is
bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
)

from cabstand.functions.clock import (
    dates_in_window,
    epoch_seconds,
    month_index,
    period_label,
    seconds_between,
    to_day,
    in_time_window,
)
from cabstand.functions.keys import fingerprint
from cabstand.functions.money import exact_sum_or_zero, from_thousandths, to_thousandths
from cabstand.operators.joins import lookup_join
from cabstand.periods import TimeWindow
from cabstand.services import Service
from cabstand.sources.inline import inline_table
from cabstand.sources.trips import COMPOSITE_KEY, filter_by_pickup_window

# 2^16 registers: 32 KiB per file and a standard error of about 0.4 percent.
SKETCH_PRECISION = 16
BASELINE_WEEKS = 4
LOOKBACK_DAYS = (0, 1, 3, 7, 31, 92, 366)


def row_counts(trips: DataFrame) -> DataFrame:
    """Return row counts and pickup time ranges per file, per service and overall."""
    per_file = _group_by_file(trips).agg(
        count("*").alias("row_count"),
        count("pickup_datetime").alias("rows_with_pickup"),
        F.min("pickup_datetime").alias("earliest_pickup"),
        F.max("pickup_datetime").alias("latest_pickup"),
    )
    return _with_subtotals(
        per_file,
        F.sum("row_count").alias("row_count"),
        F.sum("rows_with_pickup").alias("rows_with_pickup"),
        F.min("earliest_pickup").alias("earliest_pickup"),
        F.max("latest_pickup").alias("latest_pickup"),
    )


def trip_sketches(trips: DataFrame) -> DataFrame:
    """Return each file's row count and a HyperLogLog ``sketch`` of its composite keys."""
    sketch = hll_sketch_agg(fingerprint(COMPOSITE_KEY), SKETCH_PRECISION)
    return _group_by_file(trips).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per file, per service and overall from any subset of stored sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return _with_subtotals(
        sketches,
        F.sum("row_count").alias("row_count"),
        estimate.alias("distinct_trips"),
    )


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Report the trips and revenue a high-water mark load would miss, by service, file and months late."""
    is_missed = col("pickup_datetime") <= col("mark")
    months_late = month_index("file_month") - month_index("pickup_datetime")
    return (
        _with_high_water_mark(trips)
        .groupBy("service_type", "file_month", months_late.alias("months_late"))
        .agg(
            count("*").alias("trips"),
            count_if(is_missed).alias("lost_trips"),
            exact_sum_or_zero("total_amount", where=is_missed).alias("lost_amount"),
        )
    )


def lookback_losses(
    trips: DataFrame, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Report the trips and revenue a monthly load would still miss, by service and candidate lookback in days."""
    days_behind = floor(seconds_between("pickup_datetime", "mark") / 86_400).alias(
        "days_behind"
    )
    per_day = (
        _with_high_water_mark(trips)
        .groupBy("service_type", days_behind)
        .agg(
            count("*").alias("trips"),
            F.sum(to_thousandths("total_amount")).alias("amount"),
        )
        .withColumn("lookback_days", explode(lit(list(lookback_days))))
    )

    def sum_missed(metric: str) -> Column:
        return expr(
            f"coalesce(sum({metric}) FILTER (WHERE days_behind >= lookback_days), 0)"
        )

    return per_day.groupBy("service_type", "lookback_days").agg(
        F.sum("trips").alias("trips"),
        sum_missed("trips").alias("lost_trips"),
        from_thousandths(sum_missed("amount")).alias("lost_amount"),
    )


def feed_gaps(
    trips: DataFrame, threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive pickups for each service and vendor.

    Pickups are grouped into time buckets as wide as the threshold. A qualifying gap cannot fit inside
    a bucket, so only the first and last pickup of each bucket are needed.
    """
    threshold_seconds = int(threshold.total_seconds())
    feed_key = ("service_type", "vendor_id")
    buckets = trips.groupBy(
        *feed_key,
        floor(epoch_seconds("pickup_datetime") / threshold_seconds).alias("slot"),
    ).agg(
        F.min("pickup_datetime").alias("gap_end"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    gap_start = lag("last_pickup").over(Window.partitionBy(*feed_key).orderBy("slot"))
    gaps = buckets.select(*feed_key, gap_start.alias("gap_start"), "gap_end")
    return gaps.withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    ).filter(col("gap_seconds") > threshold_seconds)


def volume_alerts(
    trips: DataFrame, services: Sequence[Service], window: TimeWindow
) -> DataFrame:
    """Compare each service's trip count for every day in the window with a rolling baseline.

    The baseline is the average for the same weekday over the previous four weeks. A day is flagged
    ``low`` below half the baseline and ``high`` above twice the baseline.
    """
    extended_window = TimeWindow(
        window.start - timedelta(weeks=BASELINE_WEEKS), window.end
    )
    date_spine = (
        trips.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([service.name for service in services])).alias("service"))
        .select(
            "service",
            explode(dates_in_window(extended_window)).alias("trip_date"),
            lit(0).alias("trips"),
        )
    )
    pickups = filter_by_pickup_window(trips, extended_window).select(
        "service_type", to_day("pickup_datetime"), lit(1)
    )
    daily_counts = (
        date_spine.union(pickups)
        .groupBy("service", "trip_date")
        .agg(F.sum("trips").alias("trips"))
    )
    weekday_window = Window.partitionBy("service", dayofweek("trip_date")).orderBy(
        "trip_date"
    )
    alert = expr(
        "CASE WHEN trips < baseline / 2 THEN 'low' WHEN trips > baseline * 2 THEN 'high' ELSE 'none' END"
    )
    return (
        daily_counts.withColumn(
            "baseline",
            avg("trips").over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1)),
        )
        .withColumn("alert", alert)
        .filter(in_time_window("trip_date", window))
    )


def _with_high_water_mark(trips: DataFrame) -> DataFrame:
    """Add each file's high-water ``mark``: the latest pickup in all earlier files, or null if there is none."""
    max_pickup_by_month = dict(
        trips.groupBy("file_month").agg(F.max("pickup_datetime")).dropna().collect()
    )
    months = sorted(max_pickup_by_month)
    high_water_marks = zip(
        months[1:], accumulate((max_pickup_by_month[month] for month in months), max)
    )
    schema = {"file_month": "date", "mark": "timestamp_ntz"}
    return lookup_join(
        trips, inline_table(trips.sparkSession, high_water_marks, schema), "file_month"
    )


def _group_by_file(trips: DataFrame) -> GroupedData:
    return trips.groupBy("service_type", "file_month")


def _with_subtotals(per_file: DataFrame, *aggregates: Column) -> DataFrame:
    """Add service subtotals and a grand total to per-file rows, labelling rolled-up dimensions ``all``.

    Unlike ``rollup``, this returns a grand total with zero counts for empty input.
    """
    rollup_levels = per_file.withColumn("month", period_label("file_month")).selectExpr(
        "*",
        "stack(3, service_type, month, service_type, 'all', 'all', 'all') AS (service, period)",
    )
    empty_total = per_file.sparkSession.sql("SELECT 'all' AS service, 'all' AS period")
    return (
        rollup_levels.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("service", "period")
        .agg(*aggregates)
        .fillna(0)
    )
