"""Benchmark the bytes scanned by two queries across three table layouts of the yellow trips."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, desc, lit

from cabstand.functions.clock import period_label
from cabstand.functions.codes import fill_default
from cabstand.operators.filters import filter_equals
from cabstand.periods import TimeWindow
from cabstand.services import STANDARD_TYPES, YELLOW
from cabstand.session import map_concurrently, clone_session
from cabstand.sinks.partitioning import by_pickup_date
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.inline import inline_table

BY_DATE = by_pickup_date(YELLOW.pickup)
EXTERNAL_TABLE = f"external_{YELLOW.table}"

# Benchmark query parameters: distinct vendors in one month, and one vendor's trip count over many months.
JUNE_2019 = TimeWindow.days("2019-06-01", "2019-06-30")
SINCE_JUNE_2019 = TimeWindow.days("2019-06-01", "2020-12-31")
BENCHMARK_VENDOR_ID = 1

_BENCHMARK_COLUMNS = (
    "total_rows",
    "june_vendors",
    "trips",
    "june_bytes",
    "trips_bytes",
)


def define_external_table(
    warehouse: Warehouse, source_dir: str, years: Sequence[int]
) -> DataFrame:
    """Define an external table over the uncompressed or gzipped yellow CSV files for ``years``."""
    patterns = [f"{YELLOW.table}_{year}-*.csv*" for year in years]
    return warehouse.external_glob_table(
        EXTERNAL_TABLE, STANDARD_TYPES.schema(YELLOW.columns), source_dir, patterns
    )


def plain_table(warehouse: Warehouse) -> Table:
    return warehouse.table(f"{YELLOW.table}_plain")


def partitioned_table(warehouse: Warehouse) -> Table:
    """Return a table partitioned by pickup date, so date filters can prune partitions."""
    return warehouse.table(f"{YELLOW.table}_partitioned", BY_DATE)


def clustered_table(warehouse: Warehouse) -> Table:
    """Return a date-partitioned table clustered by vendor, so vendor filters can skip row groups and pages."""
    return warehouse.table(
        f"{YELLOW.table}_clustered", BY_DATE, cluster_by=["vendorid"]
    )


def distinct_vendors(trips: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the distinct vendor IDs, including null, of the yellow trips picked up in the window."""
    return BY_DATE.restrict(trips, window).select("vendorid").distinct()


def count_vendor_trips(
    trips: DataFrame, vendor_id: int, window: TimeWindow
) -> DataFrame:
    """Count a vendor's yellow trips picked up in the window, returning one row with a ``trips`` column."""
    return filter_equals(BY_DATE.restrict(trips, window), "vendorid", vendor_id).agg(
        count("*").alias("trips")
    )


def count_rows_per_partition(table: Table) -> DataFrame:
    """Count rows per non-empty partition, largest first. Counts come from file footers, so no columns are read."""
    partition_column = table.partitioning.column
    counts = table.scan().groupBy(partition_column).agg(count("*").alias("total_rows"))
    return counts.select(
        lit(table.short_name).alias("table_name"),
        fill_default(period_label(partition_column, "yyyyMMdd"), "__NULL__").alias(
            "partition_id"
        ),
        "total_rows",
    ).orderBy(desc("total_rows"), "partition_id")


def compare_layouts(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write the trips in each layout and return the results and bytes scanned for both benchmark queries."""
    spark = warehouse.spark
    layouts = {
        "plain": plain_table(warehouse),
        "partitioned": partitioned_table(warehouse),
        "clustered": clustered_table(warehouse),
    }
    stored_trips = layouts["plain"].replace(trips)
    partition_sizes = BY_DATE.sizes_of(stored_trips)

    def benchmark_layout(layout: str) -> tuple:
        table = layouts[layout]
        if table.partitioning:
            table.replace(stored_trips, partition_sizes)
        profiler = ScanProfiler(spark, table)
        vendors_row, june_bytes = profiler.ask(
            lambda df: distinct_vendors(df, JUNE_2019).groupBy().count()
        )
        trips_row, trips_bytes = profiler.ask(
            lambda df: count_vendor_trips(df, BENCHMARK_VENDOR_ID, SINCE_JUNE_2019)
        )
        return (
            layout,
            profiler.total_rows,
            vendors_row[0],
            trips_row[0],
            june_bytes,
            trips_bytes,
        )

    schema = {"layout": "string", **dict.fromkeys(_BENCHMARK_COLUMNS, "bigint")}
    return inline_table(
        spark, map_concurrently(spark, benchmark_layout, layouts), schema
    )


class ScanProfiler:
    """Run single-row queries against a table and estimate the bytes scanned.

    The estimate covers the data a scan has to decode: the rows left after partition pruning and row group
    and page skipping, times the width of the columns read. File sizes would reflect neither column
    pruning nor clustering, and would depend on compression.
    """

    def __init__(self, spark: SparkSession, table: Table) -> None:
        # Disable adaptive query execution so the scan is a leaf of the physical plan and its metrics are accessible.
        self._rows = clone_session(
            spark, {"spark.sql.adaptive.enabled": "false"}
        ).table(table.name)
        self.total_rows = self._rows.count()

    def ask(self, build_query: Callable[[DataFrame], DataFrame]) -> tuple[Row, int]:
        """Run the query and return its single result row and the estimated bytes scanned."""
        query = build_query(self._rows)
        (result,) = query.collect()
        scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
        return (
            result,
            scan.metrics().apply("numOutputRows").value()
            * scan.requiredSchema().defaultSize(),
        )
