"""Edge-case tests for the star schema and its incremental loads."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from cabstand.plans.star import loads, models
from cabstand.plans.star.build import StarSchema, publish_dimension
from cabstand.plans.star.staging_views import define_staging_view
from cabstand.plans.star.zone_versions import ZoneHistory
from cabstand.quality.checks import CheckFailedError
from cabstand.quality.contract import ContractError
from cabstand.services import YELLOW
from cabstand.sinks.partitioning import by_pickup_month
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.dataset import Dataset
from tests.support import assert_rows, table, trips, write_dataset, zones

EMPTY_STRING_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


@pytest.fixture
def stored(warehouse):
    return warehouse.table("trips", by_pickup_month())


@pytest.fixture
def fact(spark):
    payment_types_df = table(
        spark, "payment_type bigint; description string", (0, "None"), (1, "Card")
    )
    return lambda *overrides: models.build_fact_from_trips(
        trips(spark, *overrides), zones(spark), payment_types_df
    )


@pytest.fixture
def staged(spark):
    return lambda *overrides: models.stage_taxi_trips(
        trips(spark, *overrides), lineage=True
    )


def make_trip_at(pickup_time, **overrides):
    return {"pickup_datetime": pickup_time, **overrides}


def test_staging_keeps_trips_with_vendor_in_half_open_window(staged):
    staged_df = staged(
        make_trip_at("2019-01-01 00:00:00", rate_code_id=2**40, ehail_fee=9.0),
        make_trip_at(
            "2020-12-31 23:59:59", service_type="green", trip_type=2**40, rate_code_id=5
        ),
        make_trip_at("2021-01-01 00:00:00"),
        make_trip_at(None),
        {"vendor_id": None},
    )
    assert_rows(
        staged_df.select("rate_code_id", "trip_type", "ehail_fee"),
        [(None, 1, 0), (5, None, None)],
    )


def test_staging_fails_on_passenger_count_overflow(staged):
    with pytest.raises(PySparkException, match="passenger_count does not fit"):
        staged({"passenger_count": 2**40}).collect()


def test_trips_with_unmatched_zone_are_kept_and_attributed_to_unknown_zone(fact):
    fact_df = fact(
        {"pickup_location_id": None},
        {"pickup_location_id": 999},
        {"service_type": "green"},
    )
    assert (
        fact_df.filter("pickup_location_id IS NULL").first().trip_id == EMPTY_STRING_MD5
    )
    revenue_df = models.monthly_revenue(fact_df).select(
        "pickup_zone", "total_monthly_trips", "revenue_monthly_ehail_fee"
    )
    assert_rows(revenue_df, [("Unknown Zone", 2, 0), ("Harbour", 1, None)])


def test_incremental_load_skips_trips_at_or_before_high_water_mark_until_full_refresh(
    stored, fact
):
    loads.load_trip_fact(stored, fact())
    loads.load_trip_fact(stored, fact(make_trip_at("2019-05-06 10:00:00", vendor_id=1)))
    pickup_times = {2: "09:00:00", 3: "10:00:00", 4: "10:00:01"}
    batch_df = fact(
        *(
            make_trip_at(f"2019-05-06 {time}", vendor_id=vendor)
            for vendor, time in pickup_times.items()
        )
    )
    for _ in range(2):
        loads.load_trip_fact(stored, batch_df)
    assert_rows(stored.read().select("vendor_id"), [(1,), (4,)])
    loads.load_trip_fact(stored, batch_df, full_refresh=True)
    assert_rows(stored.read().select("vendor_id"), [(2,), (3,), (4,)])


def test_schema_mismatch_leaves_fact_table_unchanged(stored, fact):
    violations_df = loads.publish_with_schema_check(
        stored, {"good": fact({}), "bad": fact({}, {}).drop("extra")}
    )
    assert_rows(violations_df, [("bad", "extra", "missing", "decimal(18,3)", None)])
    with pytest.raises(ContractError):
        loads.load_trip_fact(
            stored,
            fact(make_trip_at("2020-01-01 00:00:00")).selectExpr("*", "1 AS more"),
        )
    assert stored.read().count() == 1


def test_lookback_load_includes_only_trips_strictly_within_window(stored, staged):
    loads.load_with_lookback(
        stored, staged(make_trip_at("2019-03-11 12:00:00", total_amount=1))
    )
    batch_df = staged(
        make_trip_at("2019-03-11 12:00:00", total_amount=2, file_month="2019-06-01"),
        make_trip_at("2019-03-11 12:00:00", total_amount=9),
        make_trip_at("2019-03-08 12:00:01", total_amount=3),
        make_trip_at("2019-03-08 12:00:00", total_amount=4),
    )
    for _ in range(2):
        loads.load_with_lookback(stored, batch_df)
        assert_rows(stored.read().select("total_amount"), [(2,), (3,)])
    loads.load_with_lookback(stored, batch_df, timedelta(days=4))
    assert stored.read().count() == 3


def test_upsert_overwrites_with_nulls_and_replay_does_not_flag_updates(stored, staged):
    initial_df = staged({"pickup_location_id": None}, {"pickup_location_id": 1})
    amended_df = staged(
        {"pickup_location_id": None, "total_amount": None, "file_month": "2020-01-01"}
    )
    for batch_df in (initial_df, initial_df, amended_df, amended_df):
        loads.upsert_trips(stored, batch_df)
    current_df = stored.read().select("pickup_location_id", "total_amount", "updated")
    assert_rows(current_df, [(None, None, True), (1, 10, False)])


def test_revenue_refresh_is_idempotent_and_rebuilds_only_affected_months(
    spark, warehouse, staged
):
    refresh = loads.RevenueRefresh(warehouse, zones(spark))
    refresh.apply(
        staged(
            make_trip_at("2019-01-05 10:00:00"), make_trip_at("2019-02-05 10:00:00")
        ),
        1,
    )
    for _ in range(2):
        refresh.apply(staged(make_trip_at("2019-02-05 10:00:00")), 2)
    refresh.apply(staged(), 3)
    report_df = refresh.report.read().select(
        "revenue_month", "total_monthly_trips", "rebuilt_by"
    )
    assert_rows(report_df, [(date(2019, 1, 1), 1, 1), (date(2019, 2, 1), 2, 2)])


def test_publish_dimension_fails_on_duplicate_key(spark, warehouse):
    with pytest.raises(CheckFailedError, match="unique"):
        publish_dimension(
            warehouse.table("zones"),
            zones(spark, (1, "a", "b"), (1, "c", "d")),
            "location_id",
        )


def test_build_is_idempotent_and_failed_checks_do_not_drop_rows(
    spark, data_dir, warehouse
):
    dataset = Dataset(spark, data_dir)
    star = StarSchema(warehouse)

    def build_and_summarize():
        check_results = star.build(dataset)
        return sorted(check_results), {
            row.model: row for row in star.summary().collect()
        }

    check_results, summary = build_and_summarize()
    assert build_and_summarize() == (check_results, summary)
    assert ("fact_trips", "unique") in {
        (row.table_name, row.check_name) for row in check_results if not row.passed
    }
    assert summary["fact_trips"].row_count == summary["int_trips_unioned"].row_count


def test_staging_views_are_isolated_per_warehouse_and_persist_across_sessions(
    spark, tmp_path_factory
):
    views = []
    for row_count in (1, 2):
        dataset = Dataset(
            spark,
            write_dataset(tmp_path_factory.mktemp("data"), yellow=[{}] * row_count),
        )
        warehouse = Warehouse.scratch(spark, "views")
        define_staging_view(warehouse, dataset, YELLOW)
        views.append(warehouse.qualified("stg_yellow_tripdata"))
    assert [spark.newSession().table(view).count() for view in views] == [1, 2]


def test_zone_scd2_closes_and_reopens_versions_and_joins_trips_as_of_pickup(
    spark, warehouse
):
    june = datetime(2019, 6, 1)
    july = datetime(2019, 7, 1)
    history = ZoneHistory(warehouse)
    history.apply(
        zones(spark, (1, "North", "Harbour"), (2, None, None), (3, "South", "Airport")),
        None,
    )
    history.apply(zones(spark, (1, "North", "Harbour "), (2, None, None)), june)
    latest_snapshot_df = zones(
        spark, (1, "North", "Harbour "), (2, None, None), (3, "South", "Airport")
    )
    for _ in range(2):
        history.apply(latest_snapshot_df, july)
    with pytest.raises(ValueError, match="cannot follow"):
        history.apply(zones(spark), june)

    june_trips = [
        {"pickup_location_id": zone, "pickup_datetime": june} for zone in (1, 1, 3)
    ]
    assert (
        history.credit(trips(spark, {}, *june_trips))
        .filter("pickup_zone_version IS NULL")
        .count()
        == 1
    )
    assert_rows(
        history.pickups_by_version().drop("borough", "zone", "service_zone"),
        [
            (1, 1, None, june, 1, 10),
            (1, 2, june, None, 2, 20),
            (2, 1, None, None, 0, 0),
            (3, 1, None, june, 0, 0),
            (3, 2, july, None, 0, 0),
        ],
    )
