"""Boundary-condition tests for the audit queries."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

from cabstand.plans.audits import (
    deliveries,
    duckdb_sql,
    identity,
    queries,
    zone_editions,
)
from cabstand.plans.audits.near_copies import cluster_near_duplicates
from tests import brute_force
from tests.support import assert_rows, table, trips, zones


def test_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(7)
    second = timedelta(seconds=1)
    start = datetime(1969, 12, 31, 23, 59)
    offsets = [
        (rng.choice([1, 2]), rng.randrange(120), rng.randrange(120)) for _ in range(400)
    ]
    offsets += [(3, 5 * step, -5 * step) for step in range(60)] + [
        (4, 0, 0),
        (4, 6, 0),
        (5, 0, 0),
        (5, 0, 0),
    ]
    services = ["green", "yellow"]
    records = [
        (zone, start + a * second, start + b * second, rng.choice(services))
        for zone, a, b in offsets
    ]

    def is_near_duplicate(a, b):
        return a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= 5 * second

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(records), 2)
        if is_near_duplicate(a, b)
    ]
    clusters = [
        sorted(records[i] for i in members) for members in brute_force.components(edges)
    ]
    expected = [
        (c[0][0], 2, *c[0][1:3], c[-1][1], len(c), len({record[3] for record in c}))
        for c in clusters
    ]

    columns = (
        "pickup_location_id",
        "pickup_datetime",
        "dropoff_datetime",
        "service_type",
    )
    incomplete = [{"dropoff_datetime": None}, {"pickup_location_id": None}] * 2
    assert_rows(
        cluster_near_duplicates(
            trips(spark, *(dict(zip(columns, r)) for r in records), *incomplete)
        ),
        expected,
    )


def test_distinct_trip_estimates_are_within_three_percent(spark, data_dir, duck):
    exact = {
        row[:3]: row[3] for row in duck.sql(duckdb_sql.DISTINCT_TRIPS_SQL).fetchall()
    }
    estimated = {
        row[:3]: row[3]
        for row in queries.approx_distinct_trips(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.03 * count)
        for key, count in exact.items()
    )


def test_empty_input_returns_grand_total_row(spark):
    assert_rows(deliveries.row_counts(trips(spark)), [("all", "all", 0, 0, None, None)])
    assert_rows(
        deliveries.estimate_distinct_trips(deliveries.trip_sketches(trips(spark))),
        [("all", "all", 0, 0)],
    )


def test_hash_collisions_require_distinct_trips(spark):
    def make_trip(pickup, dropoff, **overrides):
        return {
            "pickup_location_id": pickup,
            "dropoff_location_id": dropoff,
            **overrides,
        }

    trips_df = trips(
        spark,
        *(
            make_trip(1, 23),
            make_trip(1, 23),
            make_trip(12, 3),
            make_trip(None, 123, file_month="2019-06-01"),
        ),
        *(
            make_trip(4, 56),
            make_trip(4, 56),
            make_trip(45, 6, service_type="green"),
            make_trip(5, 6, vendor_id=14),
        ),
        make_trip(7, 8, pickup_datetime=None, dropoff_datetime="2019-05-06 10:00:00"),
        make_trip(7, 8, pickup_datetime="2019-05-06 10:00:00", dropoff_datetime=None),
    )
    assert_rows(
        identity.find_hash_collisions(trips_df).drop("unique_row_id"),
        [("yellow", 3, 4, 2), ("yellow", 2, 2, 1)],
    )


def test_each_charge_matches_at_most_one_reversal(spark):
    fares = [-5, -5, 5, -7, 7, 7, 9, 0]
    matched_df = identity.match_refunds(
        trips(spark, *({"fare_amount": fare, "vendor_id": None} for fare in fares))
    )
    assert_rows(
        matched_df.select("fare", "reversals", "charges", "unmatched"),
        [(5, 2, 1, 1), (7, 1, 2, 0)],
    )


def test_feed_gap_must_exceed_one_day_of_wall_clock_time(spark):
    times = [
        "2019-11-02 12:00:00",
        "2019-11-03 12:00:00",
        "2019-11-03 23:00:00",
        "2019-11-04 23:00:01",
    ]
    gaps_df = deliveries.feed_gaps(
        trips(spark, *({"pickup_datetime": time} for time in times))
    )
    assert_rows(
        gaps_df,
        [
            (
                "yellow",
                1,
                datetime(2019, 11, 3, 23),
                datetime(2019, 11, 4, 23, 0, 1),
                86401,
            )
        ],
    )


def test_trip_at_high_watermark_of_earlier_file_counts_as_missed(spark):
    trips_df = trips(
        spark,
        {"file_month": "2019-04-01"},
        {"file_month": "2020-01-01", "service_type": "green"},
    )
    expected = [
        ("yellow", date(2019, 4, 1), -1, 1, 0, 0),
        ("green", date(2020, 1, 1), 8, 1, 1, 10),
    ]
    assert_rows(deliveries.late_arrivals(trips_df), expected)


def test_zone_snapshot_comparison_is_exact_and_null_safe(spark):
    lines = [
        "LocationID,Borough,Zone",
        "1,North",
        "1,North,Later",
        '2,North,"Market "',
        "x,y,z",
        "4.0",
    ]
    new_df = zone_editions.parse_zone_lines(
        table(spark, "line_id bigint; line_text string", *enumerate(lines))
    )
    old_df = zones(spark, (1, "North", None), (2, "North", "Market"), (3, None, None))
    assert_rows(
        zone_editions.compare_zone_snapshots(
            old_df, new_df, trips(spark, {"pickup_location_id": 2})
        ),
        [
            (2, "changed", "North", "North", "Market", "Market ", 1),
            (3, "removed", None, None, None, None, 0),
            (4, "added", None, None, None, None, 0),
        ],
    )
