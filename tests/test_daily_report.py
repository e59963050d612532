"""Tests for the daily job's ingestion, staging and reporting over time windows."""

from datetime import date

import pytest

from cabstand.periods import Month, TimeWindow
from cabstand.plans.daily.duckdb_sql import CANONICAL_TRIPS_SQL
from cabstand.plans.daily.job import DailyReportJob
from cabstand.plans.daily.queries import canonical_ingest
from cabstand.quality.primary_key import PrimaryKeyError
from cabstand.services import GREEN, TAXIS, YELLOW
from cabstand.sources.monthly_files import NoReadableFilesError
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_monthly_parquet,
    payments,
    table,
)

MAY, JUNE = Month(2019, 5), Month(2019, 6)
MAY_WINDOW = TimeWindow.whole_months(MAY, MAY)


@pytest.fixture
def job(warehouse):
    return DailyReportJob(warehouse)


def test_canonical_trips_match_sql_and_share_one_load_timestamp(spark, data_dir, duck):
    ingested_df = canonical_ingest(spark, data_dir)
    assert_matches_sql(ingested_df.drop("extracted_at"), duck, CANONICAL_TRIPS_SQL)
    ((loaded_at,),) = ingested_df.select("extracted_at").distinct().collect()
    assert (
        ingested_df.dtypes[-1] == ("extracted_at", "timestamp")
        and loaded_at is not None
    )


def test_window_report_is_idempotent_and_sorted_by_date_descending(
    spark, job, tmp_path
):
    write_monthly_parquet(
        spark, tmp_path, GREEN, MAY, {"payment_type": None}, {"payment_type": 2}
    )
    write_monthly_parquet(
        spark,
        tmp_path,
        YELLOW,
        MAY,
        {},
        {"pickup_datetime": "2019-05-09 08:00:00", "payment_type": 7},
    )
    for _ in range(2):
        assert job.run(str(tmp_path), payments(spark), MAY_WINDOW, TAXIS).collect() == [
            (date(2019, 5, 9), "yellow", None, 1, 10, 10),
            (date(2019, 5, 6), "green", "cash", 1, 10, 10),
        ]


def test_ingesting_default_service_preserves_rows_of_other_services(
    spark, job, tmp_path
):
    write_monthly_parquet(
        spark, tmp_path, GREEN, MAY, {}, {}, {"pickup_datetime": None}
    )
    write_monthly_parquet(spark, tmp_path, YELLOW, MAY, {})
    assert job.ingest(str(tmp_path), MAY_WINDOW, [YELLOW]) == {"yellow": 1}
    assert job.ingest(str(tmp_path), MAY_WINDOW) == {"green": 2}
    assert job.ingested.read().count() == 3


def test_restarted_backfill_leaves_completed_windows_unchanged(spark, job, tmp_path):
    write_monthly_parquet(
        spark, tmp_path, GREEN, MAY, {}, {"pickup_datetime": "2019-07-01 00:00:00"}
    )
    write_monthly_parquet(
        spark, tmp_path, GREEN, JUNE, {"pickup_datetime": "2019-05-20 08:00:00"}
    )
    for _ in range(2):
        report_df = job.backfill(
            str(tmp_path), payments(spark), TimeWindow.whole_months(MAY, Month(2019, 7))
        )
        assert_rows(
            report_df.select("trip_date"), [(date(2019, 5, 6),), (date(2019, 7, 1),)]
        )


def test_window_without_files_or_with_partial_day_raises(spark, job, tmp_path):
    with pytest.raises(NoReadableFilesError):
        job.run(str(tmp_path), payments(spark), MAY_WINDOW)
    with pytest.raises(ValueError, match="midnight"):
        job.run(
            str(tmp_path),
            payments(spark),
            TimeWindow.parse("2019-05-01", "2019-05-02 12:00"),
        )


@pytest.mark.parametrize("code, faults", [(1, (0, 1, [1])), (None, (1, 0, []))])
def test_duplicate_or_null_payment_code_fails_job_before_any_write(
    spark, job, tmp_path, code, faults
):
    write_monthly_parquet(spark, tmp_path, GREEN, MAY, {})
    lookup_df = payments(spark).union(
        table(spark, "code bigint; name string", (code, "other"))
    )
    with pytest.raises(PrimaryKeyError) as exc_info:
        job.run(str(tmp_path), lookup_df, MAY_WINDOW)
    assert (
        exc_info.value.null_keys,
        exc_info.value.repeated_keys,
        exc_info.value.examples,
    ) == faults
    assert not job.payments.exists() and not job.ingested.exists()
