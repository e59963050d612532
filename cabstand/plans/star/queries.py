"""Star schema jobs that run on a dataset directory. Each run writes its tables to a new scratch namespace."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cabstand.functions.money import TOTAL_TYPE, exact_sum, exact_sum_or_zero
from cabstand.operators.projection import union_all
from cabstand.operators.sizing import small_task_session
from cabstand.periods import Month, months_of
from cabstand.plans.audits.zone_editions import parse_zone_lines
from cabstand.plans.loading.convert import Converter
from cabstand.plans.star import loads, models
from cabstand.plans.star.build import StarSchema, publish_dimension
from cabstand.plans.star.staging_views import define_staging_view, staging_view_name
from cabstand.plans.star.zone_versions import ZoneHistory
from cabstand.quality.checks import run_suites
from cabstand.scratch import materialize, scratch_path
from cabstand.services import ALL_SERVICES, FHV, GREEN, TAXIS, YELLOW, Service
from cabstand.session import map_concurrently, clone_session
from cabstand.sinks.partitioning import by_pickup_month
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.archive import restore_csv_files
from cabstand.sources.dataset import CatalogDataset, Dataset
from cabstand.sources.trips import (
    SURROGATE_KEY,
    delivered_before,
    delivered_since,
    split_into_batches,
)


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the 20-column staging view of yellow trips with a non-null vendor and a 2019 or 2020 pickup."""
    return define_staging_view(
        Warehouse.scratch(spark, "staging"), Dataset(spark, data_dir), YELLOW
    )


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of green trips, as in :func:`stage_yellow`. Unparseable rate codes become null."""
    return define_staging_view(
        Warehouse.scratch(spark, "staging"), Dataset(spark, data_dir), GREEN
    )


def stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of for-hire trips with a non-null dispatching base."""
    return define_staging_view(
        Warehouse.scratch(spark, "staging"), Dataset(spark, data_dir), FHV
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unioned staged trips, then write and return them with a trip ID and payment description."""
    dataset, star = _open(spark, data_dir)
    unioned = star.unioned.replace(models.stage_taxi_trips(dataset.trips()))
    return star.enriched.replace(
        models.enrich_trips(unioned, dataset.table("payment_type_lookup"))
    )


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write and return the location dimension."""
    dataset, star = _open(spark, data_dir)
    return publish_dimension(star.locations, dataset.zones(), "location_id")


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write and return the vendor dimension derived from the staged trips."""
    dataset, star = _open(spark, data_dir)
    vendors = models.build_vendor_dimension(
        models.filter_reportable_trips(dataset.trips())
    )
    return publish_dimension(star.vendors, vendors, "vendor_id")


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 27-column trip fact table, partitioned by pickup month, and read it back."""
    dataset, star = _open(small_task_session(spark), data_dir)
    _load_fact(star, dataset.trips(), dataset)
    return star.fact.read()


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return the main report: revenue by pickup zone, month and taxi service."""
    dataset, star = _open(spark, data_dir)
    return star.publish_revenue(
        models.with_zones(
            models.filter_reportable_trips(dataset.trips()),
            dataset.zones(),
            ("pickup",),
        )
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the full star schema, and return each model's row count and total amount."""
    dataset, star = _open_with_sized_shuffle(spark, data_dir)
    star.build(dataset)
    return star.summary()


def star_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the failure count of every data quality check on its models."""
    dataset, star = _open_with_sized_shuffle(spark, data_dir)
    star.build_models(dataset)
    return run_suites(star.check_suites())


def files_to_monthly_revenue(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020)
) -> DataFrame:
    """Convert the gzipped taxi CSV files to Parquet, load the raw and fact tables, and return monthly revenue."""
    dataset, star = _open(small_task_session(spark), data_dir)
    source = restore_csv_files(dataset, TAXIS, months_of(*years))
    converter = Converter(dataset.spark, source, scratch_path(spark, "converted"))
    return star.build_from_files(
        converter, years, dataset.zones(), dataset.table("payment_type_lookup")
    )


def trip_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three high-water mark loads: the 2019 files, all files, then all files again."""
    dataset, star = _open(small_task_session(spark), data_dir)
    trips = dataset.trips()
    for batch in (delivered_before(trips, Month(2020, 1)), trips, trips):
        _load_fact(star, batch, dataset)
    return star.fact.read().select(
        "trip_id",
        "vendor_id",
        "service_type",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "pickup_zone",
        "dropoff_zone",
        "total_amount",
    )


def trip_fact_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = loads.DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row per trip after four half-yearly incremental loads with a lookback window."""
    staged = _read_trip_versions(Dataset(spark, data_dir))
    table = Warehouse.scratch(spark, "lookback").trip_table("trips")
    for cutoff_month in (Month(2019, 7), Month(2020, 1), Month(2020, 7)):
        loads.load_with_lookback(
            table, delivered_before(staged, cutoff_month), lookback
        )
    loads.load_with_lookback(table, staged, lookback)
    return table.read().select(*SURROGATE_KEY, "file_month", "total_amount")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yearly batches in order and return one row per trip, flagged if a later batch updated it."""
    staged = _read_trip_versions(Dataset(spark, data_dir))
    table = Warehouse.scratch(spark, "upsert").trip_table("trips")
    for batch in split_into_batches(staged, months=12):
        loads.upsert_trips(table, batch)
    return table.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an incremental table's trip counts and revenue by service and month before and after a full refresh."""
    trips = Dataset(small_task_session(spark), data_dir).trips()
    staged = models.stage_taxi_trips(trips)
    table = Warehouse.scratch(trips.sparkSession, "refresh").table(
        "trips", by_pickup_month()
    )
    keys = ["service_type", "pickup_month"]

    def aggregate_totals(suffix: str) -> DataFrame:
        totals = count("*").alias(f"rows_{suffix}"), exact_sum_or_zero(
            "total_amount"
        ).alias(f"total_{suffix}")
        return table.scan().groupBy(*keys).agg(*totals)

    loads.load_new_trips(
        table, models.stage_taxi_trips(delivered_before(trips, Month(2020, 1)))
    )
    loads.load_new_trips(table, staged)
    before_df = materialize(aggregate_totals("before"))
    loads.load_new_trips(table, staged, full_refresh=True)
    comparison_df = aggregate_totals("after").join(before_df, keys, "left")
    return comparison_df.selectExpr(
        *keys,
        "coalesce(rows_before, 0) AS rows_before",
        "rows_after",
        f"CAST(coalesce(total_before, 0) AS {TOTAL_TYPE}) AS total_before",
        "total_after",
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue after three incremental batches, with the ID of the batch that last rebuilt each month."""
    dataset = Dataset(spark, data_dir)
    staged = models.stage_taxi_trips(dataset.trips(), lineage=True)
    january, july = Month(2020, 1), Month(2020, 7)
    refresh = loads.RevenueRefresh(Warehouse.scratch(spark, "revenue"), dataset.zones())
    refresh.apply(delivered_before(staged, january), batch_id=1)
    refresh.apply(delivered_before(delivered_since(staged, january), july), batch_id=2)
    refresh.apply(delivered_since(staged, july), batch_id=3)
    value_columns = (
        "total_monthly_trips",
        "revenue_monthly_total_amount",
        "rebuilt_by",
    )
    return refresh.report.read().select(*models.REVENUE_KEY, *value_columns)


def warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prod and dev staging views, then again from a new session after appending dev's rows to prod."""
    dataset = Dataset(spark, data_dir)
    cutoff_month = Month(2020, 1)
    warehouses = {env: Warehouse.scratch(spark, env) for env in ("prod", "dev")}
    prod, dev = warehouses.values()
    metrics_path = scratch_path(spark, "readings")

    def set_up_staging(service: Service) -> None:
        for warehouse, month_filter in (
            (prod, delivered_before),
            (dev, delivered_since),
        ):
            warehouse.table(service.table).replace(
                month_filter(dataset.table(service.table), cutoff_month)
            )
            define_staging_view(
                warehouse, CatalogDataset(spark, warehouse.namespace), service
            )

    def write_view_metrics(session: SparkSession, snapshot_id: int) -> None:
        view_metrics = (
            session.table(warehouse.qualified(staging_view_name(service))).agg(
                lit(snapshot_id).alias("reading"),
                lit(env).alias("warehouse"),
                lit(staging_view_name(service)).alias("view_name"),
                count("*").alias("row_count"),
                F.max("pickup_datetime").alias("latest_pickup"),
                (
                    lit(None).cast(TOTAL_TYPE)
                    if service == FHV
                    else exact_sum("total_amount")
                ).alias("total_amount"),
            )
            for env, warehouse in warehouses.items()
            for service in ALL_SERVICES
        )
        union_all(view_metrics).write.parquet(metrics_path, mode="append")

    map_concurrently(spark, set_up_staging, ALL_SERVICES)
    write_view_metrics(spark, 1)
    map_concurrently(
        spark,
        lambda service: prod.table(service.table).append(
            dev.table(service.table).read()
        ),
        ALL_SERVICES,
    )
    write_view_metrics(clone_session(spark, {}), 2)
    return spark.read.parquet(metrics_path)


def zone_history(
    spark: SparkSession, data_dir: str, effective_from: datetime = datetime(2020, 1, 1)
) -> DataFrame:
    """Apply the zone file to the lookup as an SCD Type 2 update and return each zone version with its pickups."""
    dataset = Dataset(spark, data_dir)
    history = ZoneHistory(Warehouse.scratch(spark, "zones"))
    history.apply(dataset.zones(), effective=None)
    for _ in range(2):
        history.apply(parse_zone_lines(dataset.table("zone_csv_lines")), effective_from)
    history.credit(models.stage_taxi_trips(dataset.trips()))
    return history.pickups_by_version()


def _open(spark: SparkSession, data_dir: str) -> tuple[Dataset, StarSchema]:
    return Dataset(spark, data_dir), StarSchema(Warehouse.scratch(spark, "star"))


def _open_with_sized_shuffle(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, StarSchema]:
    """Call :func:`_open` with shuffle partitions scaled to the trip volume, for jobs that group by trip ID."""
    return _open(Dataset(spark, data_dir).in_small_tasks().spark, data_dir)


def _load_fact(star: StarSchema, trips: DataFrame, dataset: Dataset) -> None:
    star.load_fact(trips, dataset.zones(), dataset.table("payment_type_lookup"))


def _read_trip_versions(dataset: Dataset) -> DataFrame:
    """Return staged trips with only the key columns and the columns used to rank versions of a trip."""
    staged = models.stage_taxi_trips(dataset.trips(), lineage=True)
    return staged.select(
        *SURROGATE_KEY, "dropoff_datetime", "fare_amount", "total_amount", "file_month"
    )
