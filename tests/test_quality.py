"""Tests for data quality checks and schema contracts."""

import pytest

from cabstand.periods import REPORTING_YEARS
from cabstand.quality import checks
from cabstand.quality.contract import ContractError, check_contract, enforce_contract
from tests.support import assert_rows, table, trips, zones


def test_checks_count_failures_independently_and_value_checks_ignore_nulls(spark):
    trips_df = trips(
        spark,
        {
            "vendor_id": None,
            "fare_amount": None,
            "pickup_location_id": None,
            "dropoff_datetime": None,
        },
        {
            "vendor_id": None,
            "fare_amount": 0.0,
            "pickup_location_id": None,
            "service_type": "Yellow",
        },
        {"fare_amount": -1.0, "pickup_location_id": 999, "service_type": "Yellow"},
        {"pickup_location_id": 999, "pickup_datetime": "2021-01-01 00:00:00"},
        {"dropoff_datetime": "2019-05-06 10:00:00", "service_type": None},
    )
    expected = [
        (checks.not_null("vendor_id"), 2),
        (checks.non_negative("fare_amount"), 1),
        (checks.positive("fare_amount"), 2),
        (checks.date_range("pickup_datetime", REPORTING_YEARS), 1),
        (checks.time_order("pickup_datetime", "dropoff_datetime"), 1),
        (
            checks.holds("fare_is_total", "total_amount", "fare_amount = total_amount"),
            2,
        ),
        (checks.unique("vendor_id"), 1),
        (checks.unique_combination("vendor_id", "pickup_location_id"), 2),
        (checks.accepted_values("service_type", ["yellow", "green"]), 1),
        (
            checks.relationship_check(
                "pickup_location_id", zones(spark), "location_id"
            ),
            2,
        ),
        (
            checks.relationship_check(
                "dropoff_location_id", zones(spark), "location_id"
            ),
            0,
        ),
    ]
    suite = [check for check, _ in expected]
    assert_rows(
        checks.run_checks(trips_df, suite),
        [(check.name, check.column, n, n == 0) for check, n in expected],
    )
    assert_rows(
        checks.run_checks(trips(spark), suite),
        [(check.name, check.column, 0, True) for check in suite],
    )


def test_failing_row_is_reported_once_per_failed_check(spark):
    df = table(spark, "a int; b int", (-1, None), (1, 1))
    failures_df = checks.get_failing_rows(
        df, [checks.positive("a"), checks.not_null("b"), checks.positive("b")]
    )
    assert_rows(
        failures_df,
        [(-1, None, "positive", "a", "-1"), (-1, None, "not_null", "b", None)],
    )
    assert_rows(checks.positive("a").violations(df), [(-1, None)])


def test_failures_are_logged_and_raise_only_if_required(spark, caplog):
    suites = {"fares": (table(spark, "a int", (None,)), [checks.not_null("a")])}
    assert checks.report_checks(suites) == [("fares", "not_null", "a", 1, False)]
    assert "fares: not_null(a) has 1 failures" in caplog.text
    with pytest.raises(checks.CheckFailedError):
        checks.report_checks(suites, required=True)


DECLARED_SCHEMA = {"id": "bigint", "fare": "decimal(18,3)"}


def test_enforce_contract_normalizes_column_order_and_case(spark):
    result_df = enforce_contract(
        table(spark, "FARE decimal(18,3); Id bigint", (2, 1)), DECLARED_SCHEMA
    )
    assert result_df.columns == ["id", "fare"]
    assert_rows(result_df, [(1, 2)])


def test_contract_reports_all_schema_mismatches(spark):
    drifted_df = table(spark, "fare decimal(18,2); toll double")
    assert sorted(check_contract(drifted_df, DECLARED_SCHEMA)) == [
        ("fare", "wrong_type", "decimal(18,3)", "decimal(18,2)"),
        ("id", "missing", "bigint", None),
        ("toll", "unexpected", None, "double"),
    ]
    with pytest.raises(ContractError):
        enforce_contract(drifted_df, DECLARED_SCHEMA)
