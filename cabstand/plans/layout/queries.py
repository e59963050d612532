"""Layout jobs that run on a dataset directory. Each run writes its tables to a new scratch namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, regexp_extract

from cabstand.functions.money import exact_sum
from cabstand.operators.joins import join_on_keys
from cabstand.periods import Month, TimeWindow, months_of
from cabstand.plans.layout import study
from cabstand.scratch import materialize, scratch_path
from cabstand.services import ALL_SERVICES, YELLOW
from cabstand.sinks.compaction import compact, get_partition_file_stats
from cabstand.sinks.partitioning import by_pickup_month
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.archive import restore_csv_files
from cabstand.sources.dataset import Dataset
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.monthly_files import match_monthly_files
from cabstand.sources.trips import split_into_batches


def preview_trips(spark: SparkSession, data_dir: str, num_rows: int = 100) -> DataFrame:
    """Return arbitrary yellow trips to verify that the table loaded. The scan stops once it has ``num_rows`` rows."""
    return (
        _read_yellow_trips(spark, data_dir).selectExpr(*YELLOW.columns).limit(num_rows)
    )


def distinct_vendors(
    spark: SparkSession, data_dir: str, window: TimeWindow = study.JUNE_2019
) -> DataFrame:
    """Return the distinct vendors with yellow trips in a date range."""
    return study.distinct_vendors(_read_yellow_trips(spark, data_dir), window)


def filtered_trip_count(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int = study.BENCHMARK_VENDOR_ID,
    window: TimeWindow = study.SINCE_JUNE_2019,
) -> DataFrame:
    """Write yellow trips to a partitioned, clustered table and count one vendor's trips in a date range."""
    table = study.clustered_table(Warehouse.scratch(spark, "layout"))
    table.replace(_read_yellow_trips(spark, data_dir))
    return study.count_vendor_trips(table.scan(), vendor_id, window)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips partitioned by pickup date and count rows per partition to spot skew and outlier dates."""
    table = study.partitioned_table(Warehouse.scratch(spark, "layout"))
    table.replace(_read_yellow_trips(spark, data_dir))
    return study.count_rows_per_partition(table)


def layout_study(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020)
) -> DataFrame:
    """Load the yellow CSV files for ``years`` into three layouts and compare the bytes scanned by two queries."""
    source = restore_csv_files(Dataset(spark, data_dir), [YELLOW], months_of(*years))
    warehouse = Warehouse.scratch(spark, "layout")
    return study.compare_layouts(
        warehouse,
        study.define_external_table(warehouse, source, years).drop("file_path"),
    )


def external_glob_table(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020)
) -> DataFrame:
    """Return per-file stats for a glob-based table of yellow trips, as of July 2020 and after all files arrive."""
    source = restore_csv_files(Dataset(spark, data_dir), ALL_SERVICES, gzipped=False)
    warehouse = Warehouse.scratch(spark, "layout")
    lake_dir = scratch_path(spark, "lake")
    fs = FileSystem(spark)

    def move_files_to_lake(before: Month | None) -> None:
        for file in match_monthly_files(spark, source, ["*"]):
            if before is None or file.month < before:
                fs.move(file.path, f"{lake_dir}/{file.name}")

    def snapshot_file_stats(snapshot_id: int) -> DataFrame:
        file_name = regexp_extract(
            "file_path", rf".*/({YELLOW.table}_[^/]*\.csv)", 1
        ).alias("file_name")
        by_file = warehouse.read_glob_table(study.EXTERNAL_TABLE).groupBy(file_name)
        count_exprs = count("*").alias("row_count"), count(YELLOW.pickup).alias(
            "rows_with_pickup"
        )
        file_stats = by_file.agg(
            *count_exprs, exact_sum("total_amount").alias("total_amount")
        )
        return materialize(file_stats.select(lit(snapshot_id).alias("reading"), "*"))

    move_files_to_lake(before=Month(2020, 7))
    study.define_external_table(warehouse, lake_dir, years)
    first_snapshot = snapshot_file_stats(1)
    move_files_to_lake(before=None)
    return first_snapshot.unionByName(snapshot_file_stats(2))


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yellow trips in quarterly batches, compact the table, and return per-partition totals and file counts."""
    table = Warehouse.scratch(spark, "layout").table(
        YELLOW.table, by_pickup_month(YELLOW.pickup)
    )
    for batch in split_into_batches(_read_yellow_trips(spark, data_dir), months=3):
        table.append(batch)
    files_before = materialize(
        get_partition_file_stats(table).selectExpr(
            "pickup_month", "files AS files_before"
        )
    )
    compact(table)
    files_after = get_partition_file_stats(table).selectExpr(
        "pickup_month", "files AS files_after"
    )
    agg_exprs = count("*").alias("row_count"), exact_sum("total_amount").alias(
        "total_amount"
    )
    totals = table.scan().groupBy("pickup_month").agg(*agg_exprs)
    return join_on_keys(
        join_on_keys(totals, files_before, ["pickup_month"], "left"),
        files_after,
        ["pickup_month"],
        "left",
    )


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table(YELLOW.table)
