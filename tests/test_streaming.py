"""Tests for streaming jobs with late-arriving files, small micro-batches, restarts and interrupted merges."""

import os
from datetime import date, datetime

import pytest

from cabstand.periods import Month
from cabstand.services import FHV, GREEN, YELLOW
from cabstand.sources.filesystem import FileSystem
from cabstand.streaming.borough_demand import BoroughDemandStream
from cabstand.streaming.daily_report import DailyReportStream
from cabstand.streaming.file_ingest import FileIngestStream
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.quality_gate import QualityGateStream
from cabstand.streaming.trip_upsert import TripUpsertStream
from tests.support import (
    assert_rows,
    write_monthly_csv,
    write_monthly_parquet,
    payments,
    make_yellow_line,
    zones,
)

MAY, JUNE, JULY = (Month(2019, month) for month in (5, 6, 7))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def inbox(folder):
    """Return an inbox that reads one file per micro-batch."""
    return Inbox(str(folder), bytes_per_batch=1)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def interrupted_run(monkeypatch):
    """Run a job and fail it between the merge and its commit marker, so the next run replays the rows."""

    def raise_interrupted(*_):
        raise InterruptedError

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "touch", raise_interrupted)
            job.run()

    return run


def test_ingest_merges_files_and_quarantines_malformed_lines_exactly_once(
    warehouse, inbox, folder, state, interrupted_run
):
    # The malformed lines are synthetic test data.
    write_monthly_csv(
        folder,
        MAY,
        make_yellow_line(),
        make_yellow_line(),
        "1,short",
        make_yellow_line(vendorid=2, total_amount="lots"),
    )
    interrupted_run(FileIngestStream(warehouse, inbox, state))
    write_monthly_csv(folder, JULY, make_yellow_line(vendorid=2))
    write_monthly_csv(
        folder,
        JUNE,
        make_yellow_line(),
        make_yellow_line(vendorid=2, extra="ignored") + ",surplus",
    )
    job = FileIngestStream(warehouse, inbox, state)
    for _ in range(2):
        job.run()
        expected = [("1", YELLOW.file_name(MAY))] * 2 + [("2", YELLOW.file_name(JUNE))]
        assert_rows(job.trips.read().select("vendorid", "filename"), expected)
        quarantined_df = job.quarantine.read().selectExpr("reason", "size(fields)")
        assert_rows(quarantined_df, [("too_few_fields", 2), ("bad_value", 18)])


def test_daily_report_deduplicates_trips_across_runs(
    spark, warehouse, inbox, folder, state, interrupted_run
):
    outlier_trip = {
        "pickup_datetime": "1970-01-01 00:00:00",
        "fare_amount": None,
        "payment_type": 7,
    }
    next_day_trip = {"pickup_datetime": "2019-05-07 00:00:00"}
    write_monthly_parquet(
        spark,
        folder,
        GREEN,
        MAY,
        {},
        {},
        outlier_trip,
        next_day_trip,
        {"pickup_datetime": None},
    )
    interrupted_run(DailyReportStream(warehouse, inbox, state, payments(spark)))
    write_monthly_parquet(spark, folder, GREEN, JULY, {}, {"fare_amount": 20})
    job = DailyReportStream(warehouse, inbox, state, payments(spark))
    job.run()
    expected = [
        (date(1970, 1, 1), "green", None, 1, None, None),
        (date(2019, 5, 6), "green", "card", 2, 30, 15),
        (date(2019, 5, 7), "green", "card", 1, 10, 10),
    ]
    assert_rows(job.report.read(), expected)


def test_upsert_appends_late_new_key_and_rewrites_only_updated_partition(
    spark, warehouse, inbox, folder, state
):
    next_day_trip = {"pickup_datetime": "2019-05-07 10:00:00"}
    write_monthly_parquet(spark, folder, YELLOW, MAY, {}, next_day_trip)
    job = TripUpsertStream(warehouse, inbox, state)
    job.run()
    files_before = set(job.current_trips().inputFiles())
    write_monthly_parquet(spark, folder, YELLOW, JULY, {"vendor_id": 2}, next_day_trip)
    job.run()
    (rewritten_file,) = files_before - set(job.current_trips().inputFiles())
    assert "pickup_date=2019-05-07" in rewritten_file
    assert_rows(
        job.current_trips().select("vendor_id", "versions"), [(1, 1), (2, 1), (1, 2)]
    )


def test_upsert_keeps_latest_version_and_is_idempotent_on_replay(
    spark, warehouse, inbox, folder, state, stopping
):
    july_trip = {"pickup_datetime": "2019-07-01 00:00:00"}
    write_monthly_parquet(
        spark,
        folder,
        YELLOW,
        JULY,
        {"total_amount": None},
        {"total_amount": -1},
        july_trip,
    )
    job = TripUpsertStream(warehouse, inbox, state)
    with stopping(1) as interruption:
        job.run()
    assert interruption.happened
    write_monthly_parquet(spark, folder, YELLOW, MAY, {"total_amount": 99})
    TripUpsertStream(warehouse, inbox, state).run()
    current_df = job.current_trips().select("file_month", "total_amount", "versions")
    assert_rows(current_df, [(JULY.first_day, -1, 3), (JULY.first_day, 10, 1)])


def test_demand_windows_use_wall_clock_time_and_include_files_of_any_age(
    spark, warehouse, inbox, folder, state
):
    def run_and_read_totals():
        job = BoroughDemandStream(warehouse, inbox, state, zones(spark))
        job.run()
        return job.totals.read()

    assert_rows(run_and_read_totals(), [])
    write_monthly_parquet(
        spark, folder, YELLOW, MAY, {"pickup_datetime": "2019-03-10 02:30:00"}
    )
    run_and_read_totals()
    write_monthly_parquet(
        spark,
        folder,
        FHV,
        MAY,
        {"pickup_datetime": "2019-03-10 03:29:59"},
        {"pickup_datetime": None},
    )
    for path in folder.glob("fhv*/*"):
        os.utime(path, (10**9, 10**9))
    windows = {(2, 0): (1, 10), (2, 30): (2, 10), (3, 0): (1, 0)}
    assert_rows(
        run_and_read_totals(),
        [
            (datetime(2019, 3, 10, *start), "North", *totals)
            for start, totals in windows.items()
        ],
    )


def test_quality_gate_routes_each_trip_to_one_table_and_reports_first_failed_check(
    spark, inbox, folder, state
):
    unknown_zone = {"dropoff_location_id": 999}
    negative_duration = unknown_zone | {"dropoff_datetime": "2019-01-01 00:00:00"}
    out_of_range = negative_duration | {"pickup_datetime": "2021-01-01 00:00:00"}
    write_monthly_parquet(
        spark,
        folder,
        YELLOW,
        MAY,
        out_of_range | {"vendor_id": None},
        out_of_range,
        negative_duration,
    )
    QualityGateStream(spark, inbox, state, zones(spark)).run()
    write_monthly_parquet(
        spark,
        folder,
        GREEN,
        MAY,
        unknown_zone,
        {"pickup_location_id": None, "dropoff_datetime": None},
    )
    job = QualityGateStream(spark, inbox, state, zones(spark))
    job.run()
    assert_rows(job.clean().select("verdict"), [("passed",)])
    assert_rows(
        job.quarantined().select("verdict"),
        zip(["missing_value", "date_range", "time_order", "unknown_zone"]),
    )
