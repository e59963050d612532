"""Tests for query plan properties that determine whether jobs scale to large, skewed inputs."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import rand, spark_partition_id

from cabstand.operators import joins, merge, sizing
from cabstand.operators.dedupe import dedupe_by_key, desc_nulls_last_order
from cabstand.periods import TimeWindow
from cabstand.plans.audits import queries as audits
from cabstand.plans.layout import study
from cabstand.plans.reports import queries as reports
from cabstand.plans.star import models
from cabstand.plans.star.build import StarSchema
from cabstand.scratch import materialize, get_checkpoint_dir
from cabstand.services import YELLOW
from cabstand.session import clone_session
from cabstand.sinks.partitioning import by_pickup_month
from cabstand.sources.dataset import Dataset
from tests.support import assert_rows, get_final_plan, get_physical_plan


def shuffles(plan):
    return len(re.findall(r"(?<![a-z])Exchange ", plan))


def test_fact_build_does_not_shuffle(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    plan = get_physical_plan(
        models.build_fact_from_trips(
            dataset.trips(), dataset.zones(), dataset.table("payment_type_lookup")
        )
    )
    assert (shuffles(plan), plan.count("BroadcastHashJoin")) == (0, 3)


def test_fact_write_shuffles_once_before_surrogate_keys_and_lookup_joins(
    data_dir, warehouse, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    dataset = Dataset(warehouse.spark, data_dir)
    StarSchema(warehouse).load_fact(
        dataset.trips(), dataset.zones(), dataset.table("payment_type_lookup")
    )
    (plan,) = plans
    post_shuffle_plan, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "md5" in post_shuffle_plan and "md5" not in pre_shuffle_plan
    assert post_shuffle_plan.count("BroadcastHashJoin") == 3


def test_monthly_revenue_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, data_dir
):
    dataset = Dataset(
        clone_session(spark, {"spark.sql.maxMetadataStringLength": "2000"}), data_dir
    )
    enriched_df = models.with_zones(
        models.filter_reportable_trips(dataset.trips()), dataset.zones(), ("pickup",)
    )
    plan = get_physical_plan(models.monthly_revenue(enriched_df))
    assert (
        "IsNotNull(vendorid)" in plan
        and "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    )
    assert "dolocationid" not in plan and "ratecodeid" not in plan
    assert shuffles(plan) == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.run_checks,
        audits.column_profile,
        audits.daily_volume_alerts,
        audits.vendor_feed_gaps,
        reports.peak_trips_in_progress,
        reports.route_travel_times,
        reports.revenue_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, data_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        get_physical_plan(query(spark, data_dir)),
    )


def test_date_range_filter_prunes_partitions(spark, data_dir, warehouse):
    trips_table = study.partitioned_table(warehouse)
    yellow_df = Dataset(spark, data_dir).table(YELLOW.table)
    trips_table.replace(study.BY_DATE.restrict(yellow_df, study.JUNE_2019))
    files = study.distinct_vendors(
        trips_table.scan(), TimeWindow.days("2019-06-03", "2019-06-04")
    ).inputFiles()
    assert {re.search("pickup_date=(.*)/", file)[1] for file in files} == {
        "2019-06-03",
        "2019-06-04",
    }


def test_clustering_enables_data_skipping_for_vendor_filter(spark, warehouse):
    pickup_expr = f"TIMESTAMP_NTZ'2019-06-03 10:00:00' AS {YELLOW.pickup}"
    single_day_df = spark.range(1_000_000).selectExpr("id % 4 AS vendorid", pickup_expr)
    scan_sizes = []
    for trips_table in (
        study.partitioned_table(warehouse),
        study.clustered_table(warehouse),
    ):
        trips_table.replace(single_day_df, sizes={})
        profiler = study.ScanProfiler(spark, trips_table)
        result, scan_size = profiler.ask(
            lambda df: study.count_vendor_trips(df, 1, study.JUNE_2019)
        )
        assert result.trips == 250_000
        scan_sizes.append(scan_size)
    assert scan_sizes[1] < scan_sizes[0] / 3


def test_lookup_table_over_size_threshold_is_not_broadcast(spark, monkeypatch):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(session.range(10), session.range(1000), "id")
    )
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(session.range(10), session.range(1000), "id")
    )


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with a third of its rows on key 0, in a session with AQE thresholds lowered to kilobytes."""
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    return (
        clone_session(spark, conf)
        .range(90_000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS k", "id", "id % 2 AS month")
    )


def test_merge_joins_split_skewed_partitions(skewed):
    target_df = skewed.where("id % 5 != 1")
    unmatched_df = joins.anti_join_on_keys(skewed, target_df, ["k"]).repartition(
        4, "month"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(unmatched_df)
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        merge.get_rows_to_insert(target_df, skewed, ["k"], "month")
    )


def test_hot_key_is_deduplicated_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        dedupe_by_key(skewed, ["k"], desc_nulls_last_order("id"))
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_write_splits_skewed_partition_of_identical_rows_but_not_small_partitions(
    spark, warehouse
):
    pickup_expr = "make_timestamp_ntz(2019, IF(id % 3 = 0, 1, 2 + id % 11), 1, 0, 0, 0) AS pickup_datetime"
    df = spark.range(300_000, numPartitions=1).selectExpr(pickup_expr)
    trips_table = warehouse.table("trips", by_pickup_month())
    trips_table.append(df)
    file_row_counts = (
        trips_table.scan()
        .groupBy("pickup_month", "_metadata.file_name")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in file_row_counts) == 300_000
    assert max(row["count"] for row in file_row_counts) <= 50_000
    assert (
        len([row for row in file_row_counts if row.pickup_month != date(2019, 1, 1)])
        == 11
    )


@pytest.mark.parametrize(
    "months", [1, 12], ids=["one hot period", "many large periods"]
)
def test_repartitioning_is_deterministic_when_task_retry_reorders_input(spark, months):
    pickup_expr = f"make_timestamp_ntz(2019, 1 + id % {months}, 1, 0, id % 7, 0) AS pickup_datetime"
    df = spark.range(2_000, numPartitions=2).selectExpr(
        pickup_expr, "nullif(id % 50, 0) AS fare"
    )
    splits_by_month = {date(2019, month + 1, 1): 3 for month in range(months)}

    def assign_writers(seed):
        repartitioned_df = by_pickup_month().gather(
            df.sortWithinPartitions(rand(seed)), splits_by_month
        )
        return repartitioned_df.withColumn("writer", spark_partition_id())

    assert (
        assign_writers(1).select("pickup_month", "writer").distinct().count() > months
    )
    assert_rows(assign_writers(1), assign_writers(2).collect())


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
