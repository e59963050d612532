"""How many rows the loads shuffle, and how many of them one task has to hold."""

from datetime import date, datetime

import pytest

from cabstand.operators import merge, sizing
from cabstand.operators.joins import with_keys_of
from cabstand.operators.projection import conform_schema
from cabstand.periods import Month
from cabstand.plans.audits.queries import (
    check_unique_trip_id,
    column_profile,
    run_checks,
)
from cabstand.plans.daily import models as daily_models
from cabstand.plans.daily import queries as daily
from cabstand.plans.loading import first_deliveries
from cabstand.plans.star import queries as star
from cabstand.quality import checks
from cabstand.services import ALL_SERVICES, YELLOW
from cabstand.sinks import incremental
from cabstand.sinks.compaction import compact, get_partition_file_stats
from cabstand.sinks.partitioning import Partitioning, by_pickup_date, by_pickup_month
from cabstand.sources.archive import restore_parquet_files
from cabstand.sources.dataset import TABLE_SCHEMAS, CatalogDataset, Dataset
from tests.support import assert_rows, get_physical_plan, table, write_dataset

JAN = datetime(2019, 1, 10)
FEB = datetime(2019, 2, 10)
TRIPS_SCHEMA = "pickup_datetime timestamp_ntz; zone int; fare int"


def count_rows_per_partition(rows):
    return [
        row["count"]
        for row in rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.fixture
def dealt(monkeypatch):
    """The number of rows that each writing task got from a shuffle."""
    counts, gather = [], Partitioning.gather

    def counted(*args):
        rows = gather(*args)
        counts.extend(count_rows_per_partition(rows))
        return rows

    monkeypatch.setattr(Partitioning, "gather", counted)
    return counts


@pytest.mark.parametrize("few_keys", [True, False])
def test_late_rows_do_not_send_their_old_partitions_through_a_shuffle(
    spark, warehouse, dealt, monkeypatch, few_keys
):
    monkeypatch.setattr(incremental, "SPARE_MIN_ROWS", 20)
    monkeypatch.setattr(incremental, "is_small", lambda rows: few_keys)
    old = [
        (moment, zone, 1)
        for moment in (JAN, FEB, None)
        for zone in (None, None, *range(30))
    ]
    late = [(JAN, None, 2), (JAN, 99, 2), (FEB, None, 2), (None, None, 2)]
    stored = warehouse.table("trips", by_pickup_month())
    stored.append(table(spark, TRIPS_SCHEMA, *old))
    dealt.clear()
    incremental.delete_insert(
        stored, table(spark, TRIPS_SCHEMA, *late), ["pickup_datetime", "zone"]
    )
    assert sum(dealt) == len(late)
    assert_rows(stored.read(), [*late, *(row for row in old if row[1] is not None)])


def test_a_batch_that_is_already_stored_is_not_moved_again(spark):
    batch = spark.range(100).selectExpr(
        "nullif(id % 40, 0) AS k", "id div 50 AS month", "id"
    )
    added = merge.get_rows_to_insert(batch, batch, ["k"], "month")
    assert "Exchange" not in get_physical_plan(added) and added.isEmpty()
    assert_rows(
        merge.get_rows_to_insert(batch.filter("k IS NOT NULL"), batch, ["k"], "month"),
        [(None, 0, 0), (None, 0, 40)],
    )


def test_hex_keys_are_stored_as_they_came(spark, warehouse):
    schema = "id string; pickup_datetime timestamp_ntz; file int"
    stored = warehouse.table("trips", by_pickup_month())
    first = [("00ff", JAN, 1), (None, None, 1)]
    second = [("00ff", JAN, 2), ("0aff", FEB, 2), ("0aff", FEB, 3)]
    for batch in (first, second, first):
        incremental.merge_insert_only(
            stored, table(spark, schema, *batch), ["id"], delivery="file", hex_keys=True
        )
    assert_rows(stored.read(), [*first, second[1]])


@pytest.mark.parametrize(
    "layout",
    [by_pickup_date(), by_pickup_month()],
    ids=["small periods", "large periods"],
)
def test_a_larger_write_gets_more_tasks_and_not_fuller_ones(
    spark, warehouse, monkeypatch, layout
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 1000)
    pickup = "timestampadd(DAY, int(id % 90), TIMESTAMP_NTZ'2019-01-01 00:00:00') AS pickup_datetime"
    rows, _ = warehouse.table("trips", layout).deal_out(
        spark.range(40_000).selectExpr(pickup, "id")
    )
    counts = count_rows_per_partition(rows)
    assert sum(counts) == 40_000 and max(counts) <= 1200
    assert "Sort" not in get_physical_plan(rows)


def test_periods_that_the_given_sizes_miss_are_written_too(spark, warehouse):
    rows = [(JAN, 1, 1), (FEB, 1, 1), (None, 1, 1)]
    stored = warehouse.table("trips", by_pickup_month())
    stored.append(
        table(spark, TRIPS_SCHEMA, *rows),
        sizes={JAN.date().replace(day=1): 1_000_000, None: 0},
    )
    assert_rows(stored.read(), rows)


@pytest.mark.parametrize(
    "job",
    [
        star.star_schema_checks,
        star.trip_fact,
        star.star_schema_build,
        daily.daily_payment_report,
    ],
    ids=lambda job: job.__name__,
)
def test_no_writing_task_of_a_job_gets_much_more_than_its_share(
    spark, data_dir, dealt, monkeypatch, job
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 1000)
    job(spark, data_dir)
    assert max(dealt) <= 1200


def test_a_withdrawal_compares_only_the_later_rows_that_can_be_copies(
    spark, warehouse, monkeypatch
):
    compared = []

    def counted(rows, *args):
        compared.append(rows.count())
        return with_keys_of(rows, *args)

    monkeypatch.setattr(first_deliveries, "with_keys_of", counted)
    june, july = date(2019, 6, 1), date(2019, 7, 1)
    wrong = [(JAN, FEB, june), (JAN, None, june), (None, FEB, june)]
    copies = [(JAN, FEB, july), (None, JAN, july), (FEB, None, july)]
    other = (FEB, FEB, july)
    schema = f"{YELLOW.pickup} timestamp_ntz; {YELLOW.dropoff} timestamp_ntz; file_month date"
    deliveries = conform_schema(
        table(spark, schema, *wrong, *copies, other), TABLE_SCHEMAS[YELLOW.table]
    )
    stored = warehouse.table("trips", by_pickup_date(YELLOW.pickup))
    first_deliveries.merge_source_files(stored, YELLOW, deliveries)
    first_deliveries.withdraw_source_file(stored, YELLOW, deliveries, Month(2019, 6))
    left = stored.read().select(YELLOW.pickup, YELLOW.dropoff, "file_month", "restored")
    assert_rows(left, [*((*row, True) for row in copies), (*other, False)])
    assert compared == [len(copies)]


@pytest.fixture
def large_files(spark, tmp_path, monkeypatch):
    """A dataset in which each service has 40,000 trips in one file, several times what a task should read."""
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 64 * 1024)
    for service in ALL_SERVICES:
        pickup = f"timestampadd(SECOND, int(id), TIMESTAMP_NTZ'2019-01-01 00:00:00') AS {service.pickup}"
        trips = spark.range(40_000, numPartitions=1).selectExpr(
            pickup, "DATE'2019-01-01' AS file_month"
        )
        writer = conform_schema(trips, TABLE_SCHEMAS[service.table]).write.option(
            "parquet.block.size", 32 * 1024
        )
        writer.parquet(f"{tmp_path}/{service.table}.parquet")
    return Dataset(spark, str(tmp_path))


def test_monthly_files_are_restored_by_tasks_of_bounded_size(spark, large_files):
    restored = spark.read.parquet(
        f"{restore_parquet_files(large_files, [YELLOW])}/*.parquet"
    )
    counts = [
        row["count"]
        for row in restored.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(counts) == 40_000 and max(counts) <= 20_000


@pytest.mark.parametrize("small", [[], [(FEB, 1, 1)]], ids=["all large", "one small"])
def test_large_partitions_are_compacted_without_a_shuffle(
    spark, warehouse, dealt, monkeypatch, small
):
    load = [
        *small,
        *((moment, zone, 1) for moment in (JAN, None) for zone in range(10)),
    ]
    stored = warehouse.table("trips", by_pickup_month())
    for _ in range(2):
        stored.append(table(spark, TRIPS_SCHEMA, *load))
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 10)
    dealt.clear()
    compact(stored)
    assert sum(dealt) == 2 * len(small)
    assert {row.files for row in get_partition_file_stats(stored).collect()} == {1}
    assert_rows(stored.read(), load * 2)


def test_the_tasks_of_a_profile_grow_in_number_with_the_input(spark, large_files):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", "profile")
    try:
        profile = column_profile(spark, large_files.root).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [row.distinct_count for row in profile if row.distinct_count] == [40_000] * 3
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("profile")
        for stage in tracker.getJobInfo(job).stageIds
    }
    size = sum(
        sizing.estimated_bytes(large_files.table(service.table))
        for service in ALL_SERVICES
    )
    scans = sorted(stages)[: len(ALL_SERVICES)]
    assert (
        sum(tracker.getStageInfo(stage).numTasks for stage in scans)
        >= size / sizing.MAX_TASK_BYTES
        > 6
    )


@pytest.fixture
def many_trips(spark, tmp_path, monkeypatch):
    """A dataset folder with lookups, and per service one file of 40,000 different trips that every report counts."""
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 64 * 1024)
    folder = write_dataset(tmp_path)
    for zone, service in enumerate(ALL_SERVICES, 1):
        pickup = f"timestampadd(SECOND, int(id), TIMESTAMP_NTZ'2019-02-01 00:00:00') AS {service.pickup}"
        values = (
            pickup,
            "1 AS vendorid",
            f"{zone} AS pulocationid",
            "DATE'2019-02-01' AS file_month",
        )
        trips = conform_schema(
            spark.range(40_000, numPartitions=1).selectExpr(*values),
            TABLE_SCHEMAS[service.table],
        )
        writer = trips.write.option("parquet.block.size", 32 * 1024)
        writer.parquet(f"{folder}/{service.table}.parquet", mode="overwrite")
    return folder


@pytest.fixture
def two_reducers(unmerged):
    """A session with far fewer shuffle partitions than ``many_trips`` calls for."""
    unmerged.conf.set("spark.sql.shuffle.partitions", "2")
    return unmerged


@pytest.fixture
def offered(monkeypatch):
    """The number of rows that each task sent into the shuffle of a partitioned write."""
    counts, gather = [], Partitioning.gather

    def counted(layout, rows, *args):
        counts.extend(count_rows_per_partition(rows))
        return gather(layout, rows, *args)

    monkeypatch.setattr(Partitioning, "gather", counted)
    return counts


def test_the_fact_is_shuffled_by_tasks_of_bounded_size(spark, many_trips, offered):
    settings = spark.conf.getAll
    assert star.trip_fact(spark, many_trips).count() == 80_000
    assert sum(offered) == 80_000 and max(offered) <= 20_000
    assert spark.conf.getAll == settings


def test_a_table_of_unknown_size_leaves_the_number_of_shuffle_partitions_alone(
    spark, warehouse
):
    warehouse.trip_table(YELLOW.table).append(
        table(spark, TRIPS_SCHEMA, (JAN, 1, 1), (FEB, 1, 1))
    )
    data = CatalogDataset(spark, warehouse.namespace).in_small_tasks([YELLOW])
    assert data.spark.conf.get("spark.sql.shuffle.partitions") == spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    assert data.table(YELLOW.table).distinct().count() == 2


@pytest.mark.parametrize(
    "job",
    [
        star.star_schema_checks,
        star.star_schema_build,
        run_checks,
        check_unique_trip_id,
    ],
    ids=lambda job: job.__name__,
)
def test_trip_ids_are_checked_by_tasks_of_bounded_size(
    two_reducers, many_trips, monkeypatch, job
):
    held, repeated_keys = [], checks.repeated_keys

    def counted(rows, keys):
        if "trip_id" in keys:
            held.extend(
                [
                    count_rows_per_partition(rows),
                    count_rows_per_partition(rows.groupBy(*keys).count()),
                ]
            )
        return repeated_keys(rows, keys)

    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 10_000)
    monkeypatch.setattr(checks, "repeated_keys", counted)
    job(two_reducers, many_trips)
    assert set(map(sum, held)) == {80_000} and max(map(max, held)) <= 20_000


@pytest.mark.parametrize(
    "job",
    [daily.daily_payment_report, daily.stage_window, daily.top_payment_types],
    ids=lambda job: job.__name__,
)
def test_a_window_is_deduplicated_by_tasks_of_bounded_size(
    two_reducers, many_trips, monkeypatch, job
):
    held = []
    dedupe_by_key = daily_models.dedupe_by_key

    def counted(rows, *args):
        kept = dedupe_by_key(rows, *args)
        held.extend([count_rows_per_partition(rows), count_rows_per_partition(kept)])
        return kept

    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 10_000)
    monkeypatch.setattr(daily_models, "dedupe_by_key", counted)
    job(two_reducers, many_trips)
    assert set(map(sum, held)) == {120_000} and max(map(max, held)) <= 20_000
