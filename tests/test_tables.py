"""Tests for warehouse tables: partitioning, incremental loads and compaction."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import PySparkException

from cabstand.operators.merge import AmbiguousMergeError
from cabstand.periods import TimeWindow
from cabstand.sinks import incremental
from cabstand.sinks.compaction import compact, get_partition_file_stats
from cabstand.sinks.partitioning import by_pickup_date, by_pickup_month
from tests.support import assert_rows, table

JAN, FEB, MAR = (datetime(2019, month, 10, 2, 30) for month in (1, 2, 3))
KEY = ["pickup_datetime", "zone"]


@pytest.fixture
def rows(spark):
    return lambda *values: table(
        spark, "pickup_datetime timestamp_ntz; zone int; fare int", *values
    )


@pytest.fixture
def monthly(warehouse):
    return warehouse.table("trips", by_pickup_month())


@pytest.fixture(params=[by_pickup_month(), None], ids=["partitioned", "plain"])
def any_table(request, warehouse):
    return warehouse.table("trips", request.param)


def get_partition_files(trips_table, month):
    return set(trips_table.read_periods([date(2019, month, 1)]).inputFiles())


def test_insert_only_keeps_duplicates_within_batch_and_never_updates(any_table, rows):
    initial_rows = [(JAN, 1, 5), (JAN, 1, 5), (None, None, 6)]
    incremental.merge_insert_only(any_table, rows(*initial_rows), KEY)
    for _ in range(2):
        incremental.merge_insert_only(
            any_table, rows((JAN, 1, 9), (None, None, 9), (FEB, 1, 7)), KEY
        )
    assert_rows(any_table.read(), [*initial_rows, (FEB, 1, 7)])


def test_delete_insert_replaces_all_rows_with_matching_key(any_table, rows):
    any_table.append(
        rows(
            (JAN, 1, 1),
            (JAN, 1, 2),
            (JAN, 1, 3),
            (JAN, 2, 4),
            (None, 1, 5),
            (MAR, 1, 6),
        )
    )
    batch = [(JAN, 1, 9), (None, 1, 8), (None, 1, 8), (FEB, 1, 7)]
    for _ in range(2):
        incremental.delete_insert(any_table, rows(*batch), KEY)
    assert_rows(any_table.read(), [*batch, (JAN, 2, 4), (MAR, 1, 6)])


def test_delete_insert_matches_across_partitions_when_key_excludes_partition_column(
    monthly, rows
):
    monthly.append(rows((JAN, 1, 1), (FEB, 2, 2)))
    incremental.delete_insert(monthly, rows((MAR, 1, 3)), ["zone"])
    assert_rows(monthly.read(), [(FEB, 2, 2), (MAR, 1, 3)])


def test_large_partition_is_rewritten_only_if_late_row_matches_existing_key(
    monthly, rows, monkeypatch
):
    monkeypatch.setattr(incremental, "SPARE_MIN_ROWS", 20)
    initial_rows = [
        (pickup_time, zone, 1) for pickup_time in (JAN, FEB, MAR) for zone in range(20)
    ]
    monthly.append(rows(*initial_rows))
    files_before = [get_partition_files(monthly, month) for month in (1, 2, 3)]
    late_rows = [(JAN, 99, 2), (FEB, 0, 2)]
    incremental.delete_insert(monthly, rows(*late_rows), KEY)
    assert files_before[0] < get_partition_files(monthly, 1)
    assert files_before[1].isdisjoint(get_partition_files(monthly, 2))
    assert files_before[2] == get_partition_files(monthly, 3)
    incremental.delete_insert(monthly, rows(*late_rows), KEY)
    assert_rows(
        monthly.read(),
        [*late_rows, *(row for row in initial_rows if row != (FEB, 0, 1))],
    )


def test_upsert_rejects_duplicates_only_when_they_match_existing_key(any_table, rows):
    any_table.append(rows((JAN, None, 1), (JAN, 1, 1)))
    with pytest.raises(AmbiguousMergeError):
        incremental.merge_upsert(
            any_table, rows((JAN, None, 2), (JAN, None, 3), (MAR, 1, 1)), KEY
        )
    incremental.merge_upsert(
        any_table, rows((JAN, 1, None), (FEB, 1, 2), (FEB, 1, 3)), KEY
    )
    assert_rows(
        any_table.read(), [(JAN, None, 1), (JAN, 1, None), (FEB, 1, 2), (FEB, 1, 3)]
    )


@pytest.mark.parametrize(
    "layout", [by_pickup_month(), by_pickup_date()], ids=["months", "days"]
)
@pytest.mark.parametrize(
    "batch", [[], [(datetime(2019, 3, 2), 9, 9)]], ids=["empty", "one row"]
)
def test_replace_time_interval_overwrites_entire_interval_and_preserves_other_rows(
    warehouse, rows, layout, batch
):
    window = TimeWindow(datetime(2019, 1, 15), datetime(2019, 4, 15))
    rows_outside_window = [(JAN, 1, 1), (window.end, 1, 1), (None, 1, 1)]
    trips_table = warehouse.table("trips", layout)
    trips_table.append(
        rows(*rows_outside_window, (window.start, 1, 1), (FEB, 1, 1), (MAR, 1, 1))
    )
    for _ in range(2):
        incremental.replace_time_interval(
            trips_table, rows(*batch), "pickup_datetime", window
        )
        assert_rows(trips_table.read(), rows_outside_window + batch)


def test_replace_time_interval_accepts_rows_read_from_target_table(monthly, rows):
    monthly.append(rows((JAN, 1, 1), (JAN, 2, 1), (FEB, 2, 1)))
    filtered_df = monthly.read().filter("zone = 1")
    incremental.replace_time_interval(
        monthly, filtered_df, "pickup_datetime", TimeWindow.years(2019, 2019)
    )
    assert_rows(monthly.read(), [(JAN, 1, 1)])


@pytest.mark.parametrize("moment", [MAR, None])
def test_replace_time_interval_rejects_out_of_range_batch(monthly, rows, moment):
    with pytest.raises(ValueError, match="is not in"):
        incremental.replace_time_interval(
            monthly, rows((moment, 1, 1)), "pickup_datetime", TimeWindow(JAN, FEB)
        )


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    spark, any_table, rows
):
    incremental.append_with_schema_evolution(any_table, rows((JAN, 1, 5)))
    files_before = set(any_table.read().inputFiles())
    evolved_df = table(
        spark, "toll double; ZONE int; pickup_datetime timestamp_ntz", (1.5, 2, JAN)
    )
    incremental.append_with_schema_evolution(any_table, evolved_df)
    assert_rows(any_table.read(), [(JAN, 1, 5, None), (JAN, 2, None, 1.5)])
    assert files_before < set(any_table.read().inputFiles())


def test_append_rejects_unknown_columns(any_table, rows):
    any_table.append(rows((JAN, 1, 5)))
    with pytest.raises(ValueError, match="has no columns"):
        any_table.append(rows((JAN, 1, 5)).selectExpr("*", "1 AS toll"))


def test_high_water_mark_of_missing_null_only_and_populated_tables(any_table, rows):
    assert incremental.get_high_water_mark(any_table, "pickup_datetime") is None
    any_table.append(rows((None, 1, 1)))
    assert incremental.get_high_water_mark(any_table, "pickup_datetime") is None
    any_table.append(rows((MAR, 1, 1), (JAN, 1, 1)))
    assert incremental.get_high_water_mark(any_table, "pickup_datetime") == MAR


def test_partition_overwrite_preserves_other_partitions_of_externally_created_table(
    spark, monthly, rows
):
    rows((JAN, 1, 1)).selectExpr(
        "*", "DATE'2019-01-01' AS pickup_month"
    ).write.saveAsTable(monthly.name, partitionBy="pickup_month")
    monthly.write(rows((FEB, 1, 1)), replacing=[date(2019, 2, 1)])
    assert_rows(monthly.read(), [(JAN, 1, 1), (FEB, 1, 1)])


def test_write_is_atomic_when_interrupted_at_any_step(warehouse, rows, stopping):
    april = datetime(2019, 4, 1)
    initial_rows = [(JAN, 1, 1), (FEB, 1, 1), (MAR, 1, 1), (None, 1, 1)]
    batch = [(JAN, 2, 2), (FEB, 2, 2), (april, 2, 2), (None, 2, 2)]
    for steps in count():
        trips_table = warehouse.table(f"trips_{steps}", by_pickup_month())
        trips_table.replace(rows(*initial_rows), sizes={})
        with stopping(steps) as interruption:
            trips_table.write(
                rows(*batch),
                [date(2019, 2, 1), date(2019, 3, 1)],
                sizes={},
                notes={"batch": "2"},
            )
        assert trips_table.notes() == ({"batch": "2"} if steps else {})
        assert_rows(
            trips_table.read(),
            [initial_rows[0], initial_rows[3], *batch] if steps else initial_rows,
        )
        if not interruption.happened:
            break
    assert steps >= 7


@pytest.mark.parametrize(
    "steps", range(4), ids=["staged", "noted", "one move", "unregistered"]
)
def test_retried_merge_matches_uninterrupted_merge(any_table, rows, stopping, steps):
    any_table.append(rows((JAN, 1, 1), (FEB, 1, 1)), sizes={})
    batch_df = rows((JAN, 1, 9), (JAN, 2, 2), (FEB, 2, 2), (MAR, 2, 2), (MAR, 2, 2))
    with stopping(steps):
        incremental.merge_insert_only(any_table, batch_df, KEY)
    incremental.merge_insert_only(any_table, batch_df, KEY)
    assert_rows(any_table.read(), [(JAN, 1, 1), (FEB, 1, 1), *batch_df.collect()[1:]])


def test_replace_is_atomic_on_failure_or_interruption(any_table, rows, stopping):
    any_table.replace(rows((JAN, 1, 1)))
    with pytest.raises(PySparkException):
        any_table.replace(
            rows((FEB, 2, 2)).selectExpr(*KEY, "int(raise_error('bad')) AS fare")
        )
    with stopping(0):
        any_table.replace(rows((FEB, 2, 2)))
    assert_rows(any_table.read(), [(JAN, 1, 1)])
    with stopping(1) as interruption:
        any_table.replace(rows((MAR, 3, 3)))
    assert interruption.happened
    assert_rows(any_table.read(), [(MAR, 3, 3)])


def test_late_keys_are_found_in_large_partitions_by_any_timestamp_column(
    spark, monthly, monkeypatch
):
    monkeypatch.setattr(incremental, "SPARE_MIN_ROWS", 20)
    monkeypatch.setattr(incremental, "is_small", lambda df: False)
    schema = "id int; pickup_datetime timestamp_ntz; dropoff timestamp_ntz"
    time_columns = ["pickup_datetime", "dropoff"]
    monthly.append(table(spark, schema, *((row_id, JAN, None) for row_id in range(40))))
    late_df = table(spark, schema, (1, JAN, None), (2, None, JAN), (99, JAN, None))
    assert_rows(
        incremental.read_merge_candidates(
            monthly, late_df, ["id"], time_columns
        ).select("id"),
        [(1,), (2,)],
    )


def test_compaction_sizes_files_by_bytes_regardless_of_row_and_core_count(
    spark, monthly
):
    monthly.append(
        spark.range(200_000).selectExpr(
            "TIMESTAMP_NTZ'2019-01-01 00:00:00' AS pickup_datetime", "id"
        )
    )
    _, file_count, total_bytes = get_partition_file_stats(monthly).first()
    assert (
        file_count > 2
        and compact(monthly, target_file_bytes=total_bytes // file_count) == []
    )
    compact(monthly)
    assert (
        get_partition_file_stats(monthly).first().files,
        monthly.read().count(),
    ) == (1, 200_000)


def test_table_metadata_persists_until_table_is_replaced(monthly, rows):
    monthly.append(rows((JAN, 1, 1)))
    monthly.record({"loaded.2019-01": "it's done"})
    assert monthly.notes() == {"loaded.2019-01": "it's done"}
    monthly.replace(rows((FEB, 1, 1)))
    assert monthly.notes() == {}


def test_external_table_cannot_replace_managed_table(
    warehouse, monthly, rows, tmp_path
):
    monthly.append(rows((JAN, 1, 1)))
    with pytest.raises(ValueError, match="owns its data"):
        warehouse.external_csv_table("trips", ["a"], str(tmp_path))
    assert monthly.read().count() == 1


def test_interrupted_compaction_completes_on_retry_and_table_stays_writable(
    monthly, rows, stopping
):
    initial_rows = [
        (pickup_time, batch_id, 1)
        for batch_id in range(3)
        for pickup_time in (JAN, FEB, None)
    ]
    for batch_id in range(3):
        monthly.append(rows(*initial_rows[3 * batch_id : 3 * batch_id + 3]))
    with stopping(2) as interruption:
        compact(monthly)
    assert interruption.happened
    assert_rows(monthly.spark.table(monthly.name).drop("pickup_month"), initial_rows)

    assert compact(monthly) == []
    assert [row.files for row in get_partition_file_stats(monthly).collect()] == [
        1,
        1,
        1,
    ]

    monthly.append(rows((FEB, 7, 7)))
    incremental.delete_insert(monthly, rows((JAN, 0, 9)), KEY)
    assert_rows(monthly.read(), [(FEB, 7, 7), (JAN, 0, 9), *initial_rows[1:]])


def test_files_replaced_by_compaction_do_not_reappear(monthly, rows):
    for batch_id in range(2):
        monthly.append(rows((JAN, batch_id, 1), (FEB, batch_id, 1)))
    compact(monthly)
    incremental.replace_time_interval(
        monthly, rows(), "pickup_datetime", TimeWindow.years(2019, 2019)
    )
    monthly.append(rows((JAN, 9, 9)))
    assert_rows(monthly.read(), [(JAN, 9, 9)])
    assert incremental.get_high_water_mark(monthly, "pickup_datetime") == JAN
