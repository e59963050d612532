"""Tests for reports that cannot be expressed in plain SQL, and edge cases of those that can."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cabstand.plans.reports import duckdb_sql, queries, revenue, traffic
from cabstand.services import SERVICES_BY_NAME
from cabstand.sources.duckdb_sql import WITH_TRIPS
from tests import brute_force
from tests.support import assert_rows, table, trips


def test_zone_pagerank_matches_power_iteration(spark, data_dir, duck):
    zone_ids = [
        zone
        for (zone,) in duck.sql("SELECT locationid FROM taxi_zone_lookup").fetchall()
    ]
    flows = duck.sql(duckdb_sql.ZONE_FLOWS_SQL).fetchall()
    expected = {
        (service, zone): score
        for service in SERVICES_BY_NAME
        for zone, score in brute_force.pagerank(
            zone_ids, [flow[1:] for flow in flows if flow[0] == service], 0.85
        ).items()
    }
    ranks = queries.zone_flow_rank(spark, data_dir).collect()
    assert {
        (row.service, row.location_id): row.score for row in ranks
    } == pytest.approx(expected, rel=1e-9)


def test_fastest_paths_match_floyd_warshall(spark, data_dir, duck):
    edges = duck.sql(duckdb_sql.ROUTE_LEGS_SQL).fetchall()
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    expected = [
        (*pair, seconds, direct_seconds.get(pair))
        for pair, seconds in brute_force.shortest_paths(edges).items()
    ]
    assert_rows(queries.fastest_zone_paths(spark, data_dir), expected)


def test_approx_fare_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    fares_by_group = defaultdict(list)
    for *group, fare in duck.sql(
        f"{WITH_TRIPS} SELECT service, pickup_month, fare_amount FROM staged"
    ).fetchall():
        if fare is not None:
            fares_by_group[tuple(group)].append(fare)
    estimates = queries.approx_fare_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.trips for row in estimates} == {
        group: len(fares) for group, fares in fares_by_group.items()
    }
    for row in estimates:
        for p, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, fare in enumerate(sorted(fares_by_group[row[:2]]), 1)
                if fare == estimate
            ]
            assert (
                min(abs(rank - p * row.trips) for rank in ranks)
                <= 1 + 0.001 * row.trips
            )


def test_peak_concurrency_matches_brute_force_count(spark):
    rng, hour = random.Random(8), timedelta(hours=1)
    starts = [datetime(2019, 3, 8) + rng.randrange(200) * hour for _ in range(60)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 5, 30, 100]) * hour)
        for start in starts
    ]
    valid_intervals = [(start, end) for start, end in intervals if end > start]
    daily_peaks = {}
    for pickup_time in sorted({start for start, _ in valid_intervals}):
        concurrency = sum(start <= pickup_time < end for start, end in valid_intervals)
        if concurrency > daily_peaks.get(pickup_time.date(), (0,))[0]:
            daily_peaks[pickup_time.date()] = (concurrency, pickup_time)
    df = trips(
        spark,
        *({"pickup_datetime": a, "dropoff_datetime": b} for a, b in intervals),
        {"dropoff_datetime": None},
    )
    assert_rows(
        traffic.compute_peak_concurrency(df),
        [("yellow", day, *peak) for day, peak in daily_peaks.items()],
    )


def make_revenue_df(spark, *rows):
    schema = "pickup_zone string; revenue_month date; service_type string; revenue decimal(38,3)"
    return table(
        spark,
        schema,
        *((zone, f"{month}-01", "green", amount) for zone, month, amount in rows),
    )


def test_revenue_growth_requires_positive_revenue_in_exact_comparison_month(spark):
    revenue_by_month = {
        "2019-01": 10,
        "2019-02": 0,
        "2019-03": 5,
        "2019-11": 4,
        "2020-01": 15,
    }
    growth_df = revenue.compute_revenue_growth(
        make_revenue_df(spark, *(("A", *item) for item in revenue_by_month.items()))
    )
    metrics_df = growth_df.orderBy("revenue_month").select(
        "month_growth", "year_growth", "year_to_date"
    )
    assert metrics_df.collect() == [
        (None, None, 10),
        (-1, None, 10),
        (None, None, 15),
        (None, None, 19),
        (None, 0.5, 15),
    ]


def test_top_zones_break_ties_by_code_point_and_have_null_share_for_zero_total(spark):
    revenue_df = make_revenue_df(
        spark, ("a", "2019-01", 1), ("Z", "2019-01", 1), ("é", "2019-01", -2)
    )
    ranked_df = revenue.get_top_zones(revenue_df, 2).select(
        "place", "pickup_zone", "revenue_share"
    )
    assert_rows(ranked_df, [(1, "Z", None), (2, "a", None)])
