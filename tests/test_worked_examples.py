"""End-to-end query tests on small edge-case datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cabstand.plans.audits import queries as audits
from cabstand.plans.daily import queries as daily
from cabstand.plans.layout import queries as layout
from cabstand.plans.reports import queries as reports
from cabstand.plans.star import queries as star
from tests.support import assert_rows, write_dataset

MAY, JULY = date(2019, 5, 1), date(2019, 7, 1)
IN_JUNE = {"file_month": "2019-06-01"}
IN_JULY = {"file_month": "2019-07-01"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **trips_by_service: query(
        spark, write_dataset(tmp_path, **trips_by_service)
    )


def test_trip_is_amended_only_if_latest_total_differs_from_first(run):
    increased = [
        {},
        {"total_amount": -10},
        {**IN_JUNE, "total_amount": 11},
        {**IN_JULY, "total_amount": 12},
    ]
    reverted = [
        {"vendorid": 2, **overrides}
        for overrides in ({}, {**IN_JUNE, "total_amount": 11}, IN_JULY)
    ]
    nulled = [{"vendorid": None}, {"vendorid": None, **IN_JULY, "total_amount": None}]
    amended_df = run(
        audits.amended_trips,
        yellow=increased + reverted + nulled,
        green=[{**IN_JULY, "total_amount": 5}],
    )
    actual_df = amended_df.select(
        "vendorid",
        "first_file_month",
        "latest_file_month",
        "first_total",
        "latest_total",
    )
    assert_rows(actual_df, [(1, MAY, JULY, 10, 12), (None, MAY, JULY, 10, None)])


def test_lookback_coverage_counts_trip_on_boundary_as_missed(run):
    pickups = (
        "2019-05-06 10:00:01",
        "2019-05-06 10:00:00",
        "2019-05-05 10:00:01",
        "2019-05-05 10:00:00",
    )
    coverage_df = run(
        audits.lookback_coverage,
        yellow=[{}, *({**IN_JUNE, "pickup": pickup} for pickup in pickups)],
    )
    expected = [
        ("yellow", 0, 5, 3, 30),
        ("yellow", 1, 5, 1, 10),
        ("yellow", 3, 5, 0, 0),
    ]
    assert_rows(coverage_df.filter("lookback_days <= 3"), expected)


def test_reconciliation_accounts_for_null_vendors_and_cross_service_duplicates(run):
    yellow = [
        {},
        {},
        {"vendorid": None, "fare_amount": 7},
        {"pickup": "2021-01-01 00:00:00"},
    ]
    expected = [("yellow", MAY, 2, 1, 1, 2, 20, 7), ("green", MAY, 0, 1, 1, 0, 0, 10)]
    assert_rows(
        run(audits.report_reconciliation, yellow=yellow, green=[{"vendorid": None}]),
        expected,
    )


def test_trip_key_comparison_counts_duplicates_per_candidate_key(run):
    yellow = [
        {},
        {"trip_distance": 1},
        {"fare_amount": 9},
        {"dolocationid": 3},
        {"vendorid": None},
        {"vendorid": None},
    ]
    assert_rows(
        run(audits.trip_key_comparison, yellow=yellow).drop("service"),
        [
            ("surrogate", 2, 2, 4, 4),
            ("five_columns", 3, 2, 3, 3),
            ("seven_columns", 5, 1, 1, 2),
            ("composite", 3, 1, 3, 4),
        ],
    )


def test_uniqueness_check_detects_null_fare_duplicates_across_services_and_files(run):
    null_fare = {"fare_amount": None}
    duplicates_df = run(
        audits.check_unique_combination,
        yellow=[{}, null_fare, null_fare, null_fare | IN_JUNE],
        fhv=[{}],
    )
    assert_rows(
        duplicates_df,
        [(datetime(2019, 5, 6, 10), datetime(2019, 5, 6, 10, 15), 1, 2, None, 4, 2, 3)],
    )


def test_totals_are_checked_to_the_cent(run):
    matching_total = {"fare_amount": 0.1, "ehail_fee": 0.2, "total_amount": 0.3}
    green = [
        matching_total,
        {"total_amount": 10.01},
        {"congestion_surcharge": 2.5},
        {"total_amount": None},
    ]
    expected = [("green", 1, MAY, 3, 2, Decimal("-2.49"), Decimal("2.51"))]
    assert_rows(run(audits.check_total_adds_up, green=green), expected)


def test_accepted_values_check_uses_exact_string_comparison(run):
    green = [{"ratecodeid": code} for code in ("1", "6", "1.0", "", "", None)] + [
        {"trip_type": 3}
    ]
    yellow = [
        {"store_and_fwd_flag": "y", "vendorid": 3, "payment_type": 7},
        {"vendorid": 4, "payment_type": 0},
    ]
    assert_rows(
        run(audits.check_accepted_values, yellow=yellow, green=green),
        [
            ("green", "ratecodeid", "1.0", 1),
            ("green", "ratecodeid", "", 2),
            ("green", "trip_type", "3", 1),
            ("yellow", "store_and_fwd_flag", "y", 1),
            ("yellow", "vendorid", "3", 1),
            ("yellow", "payment_type", "7", 1),
        ],
    )


def test_volume_at_exactly_half_or_twice_baseline_does_not_alert(run):
    def make_trips(count):
        return [{"pickup": "2019-04-08 10:00:00"}] * 8 + [{}] * count

    alerts = run(
        audits.daily_volume_alerts,
        yellow=make_trips(1),
        green=make_trips(4),
        fhv=make_trips(5),
    ).collect()
    alerts_by_key = {(row.service, str(row.trip_date)): row[2:] for row in alerts}
    assert len(alerts) == 3 * 703 and alerts_by_key["yellow", "2019-04-15"] == (
        0,
        2,
        "low",
    )
    target_date_alerts = [
        alerts_by_key[service, "2019-05-06"] for service in ("yellow", "green", "fhv")
    ]
    assert target_date_alerts == [(1, 2, "none"), (4, 2, "none"), (5, 2, "high")]


def test_rollup_distinguishes_null_borough_from_subtotal(run):
    yellow = [
        {"tip_amount": 2},
        {"pulocationid": 3, "payment_type": None},
        {"payment_type": 7, "total_amount": None},
    ]
    assert_rows(
        run(reports.revenue_rollup, yellow=yellow).filter(
            "rollup_level IN (3, 5, 6, 7)"
        ),
        [
            (3, date(2019, 4, 1), None, None, 3, 20, 2),
            (5, None, "North", None, 2, 10, 2),
            (5, None, None, None, 1, 10, 0),
            (6, None, None, "Card", 1, 10, 2),
            (6, None, None, "Flex", 1, 10, 0),
            (6, None, None, "Unknown", 1, 0, 0),
            (7, None, None, None, 3, 20, 2),
        ],
    )


def test_rate_codes_round_half_away_from_zero_and_invalid_codes_group_as_null(run):
    green = [
        {"ratecodeid": code} for code in (" 1", "1.0", "2.5", "-0.5", "x", "9" * 30)
    ]
    assert_rows(
        run(
            reports.rate_code_report,
            green=green,
            yellow=[{"ratecodeid": 99, "fare_amount": None}],
        ),
        [
            ("green", 1, "Standard", 2, 20),
            ("green", 3, "Newark", 1, 10),
            ("green", -1, None, 1, 10),
            ("green", None, None, 2, 20),
            ("yellow", 99, None, 1, None),
        ],
    )


def test_busiest_routes_include_route_exactly_at_share_threshold(run):
    return_trip = {"pulocationid": 2, "dolocationid": 1}
    yellow = (
        [{}] * 1496 + [return_trip] * 3 + [{"dolocationid": 3}, {"dolocationid": None}]
    )
    expected = [("yellow", 1, 2, 1496, 1500), ("yellow", 2, 1, 3, 1500)]
    assert_rows(run(reports.approx_busiest_routes, yellow=yellow), expected)


def test_service_share_groups_null_with_unmatched_zones_and_breaks_ties_alphabetically(
    run,
):
    trips_by_service = {
        "yellow": [{}, {"pulocationid": 99}],
        "green": [{}],
        "fhv": [{"pulocationid": None}] * 3,
    }
    expected = [
        (1, MAY, "Harbour", 1, 1, 0, 0, "green"),
        (None, MAY, None, 1, 0, 3, 0.75, "fhv"),
    ]
    assert_rows(run(reports.service_share_by_zone, **trips_by_service), expected)


def test_base_number_normalization_only_trims_spaces_and_uppercases_ascii(run):
    fhv = [
        {"affiliated_base_number": " b1", "sr_flag": 1},
        {
            "dispatching_base_num": " b1 ",
            "affiliated_base_number": "B2",
            "pulocationid": None,
        },
        {"affiliated_base_number": " ", "pickup": "2019-05-07 00:00:00"},
        {"dispatching_base_num": "éb\t"},
        {"dispatching_base_num": "  "},
    ]
    assert_rows(
        run(reports.fhv_base_activity, fhv=fhv),
        [("B1", MAY, 3, 1, 1, 2, 1), ("éB\t", MAY, 1, 0, 0, 1, 1)],
    )


def test_top_payment_types_break_ties_by_code_point_with_nulls_last(run):
    flex_trips = [{"payment_type": 0, "fare_amount": fare} for fare in (1, 2)]
    ranked_df = run(
        daily.top_payment_types,
        yellow=[{}, {"fare_amount": 3}, *flex_trips],
        green=[{"payment_type": 2}],
        fhv=[{}],
    )
    assert_rows(
        ranked_df, [(1, "flex", 2), (2, "Cash", 1), (3, "card", 1), (4, None, 1)]
    )


def test_midnight_outlier_and_null_pickups_get_separate_partitions(run):
    pickups = (
        "2019-03-10 02:30:00",
        "2019-03-10 23:59:59",
        "2019-03-11 00:00:00",
        "1970-01-01 00:00:00",
        None,
    )
    counts_df = run(
        layout.partition_row_counts, yellow=[{"pickup": pickup} for pickup in pickups]
    )
    assert_rows(
        counts_df.drop("table_name"),
        [("20190310", 2), ("20190311", 1), ("19700101", 1), ("__NULL__", 1)],
    )


def test_fhv_staging_keeps_empty_base_number_and_drops_null(run):
    fhv = [{"dispatching_base_num": "", "pickup": None}, {"dispatching_base_num": None}]
    assert_rows(
        run(star.stage_fhv, fhv=fhv),
        [("", None, datetime(2019, 5, 6, 10, 15), 1, 2, None, None)],
    )


def test_vendor_dimension_includes_only_vendors_of_staged_trips(run):
    yellow = [
        {"vendorid": 3},
        {"vendorid": None},
        {"vendorid": 1, "pickup": "2021-01-01 00:00:00"},
    ]
    green = [{"vendorid": 3}, {"vendorid": 4, "pickup": "2019-01-01 00:00:00"}]
    assert_rows(
        run(star.vendor_dimension, yellow=yellow, green=green),
        [(3, None), (4, "Unknown")],
    )
