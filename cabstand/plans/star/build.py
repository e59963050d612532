"""Build and validate the star schema tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from cabstand.functions.money import TOTAL_TYPE
from cabstand.operators.projection import union_all
from cabstand.periods import REPORTING_YEARS, TimeWindow, months_of
from cabstand.plans.loading.convert import Converter
from cabstand.plans.star import declared_checks, models
from cabstand.plans.star.loads import load_trip_fact
from cabstand.plans.star.staging_views import define_staging_view, staging_view_name
from cabstand.quality.checks import Suites, report_checks
from cabstand.scratch import materialize
from cabstand.services import ALL_SERVICES, GREEN, TAXIS, YELLOW, Service
from cabstand.session import run_concurrently, map_concurrently
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.dataset import Dataset, build_zone_dimension
from cabstand.sources.trips import standardize_trips


def publish_dimension(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Overwrite a dimension after validating that its key is non-null and unique, to prevent join fan-out."""
    dimension_df = materialize(df)
    report_checks(
        {table.name: (dimension_df, declared_checks.dimension_checks(key))},
        required=True,
    )
    return table.replace(dimension_df)


class StarSchema:
    """The tables of the star schema in one warehouse."""

    def __init__(
        self, warehouse: Warehouse, window: TimeWindow = REPORTING_YEARS
    ) -> None:
        self.warehouse = warehouse
        self.window = window
        self.zone_lookup = warehouse.table("taxi_zone_lookup")
        self.payment_lookup = warehouse.table("payment_type_lookup")
        self.unioned = warehouse.table("int_trips_unioned")
        self.enriched = warehouse.table("int_trips")
        self.locations = warehouse.table("dim_locations")
        self.vendors = warehouse.table("dim_vendors")
        self.fact = warehouse.trip_table("fact_trips")
        self.revenue = warehouse.table("monthly_revenue_per_location")

    def build(self, dataset: Dataset, full_refresh: bool = False) -> list[Row]:
        """Build all models, run their data quality checks, log failures and return all check results."""
        self.build_models(dataset, full_refresh)
        return report_checks(self.check_suites())

    def build_models(self, dataset: Dataset, full_refresh: bool = False) -> None:
        """Build the models in dependency order, writing independent models concurrently.

        The fact table is loaded incrementally unless ``full_refresh`` is set. All other tables are overwritten.
        """
        spark = self.warehouse.spark
        staged = self.define_views(dataset)
        unioned, zones, payment_types = run_concurrently(
            spark,
            lambda: self.unioned.replace(union_all([staged[GREEN], staged[YELLOW]])),
            lambda: self.zone_lookup.replace(dataset.table("taxi_zone_lookup")),
            lambda: self.payment_lookup.replace(dataset.table("payment_type_lookup")),
        )
        enriched, locations, _ = run_concurrently(
            spark,
            lambda: self.enriched.replace(models.enrich_trips(unioned, payment_types)),
            lambda: self.locations.replace(build_zone_dimension(zones)),
            lambda: self.vendors.replace(models.build_vendor_dimension(unioned)),
        )
        load_trip_fact(
            self.fact,
            enriched,
            full_refresh,
            partial(models.trip_fact, locations=locations),
        )
        self.revenue.replace(models.monthly_revenue(self.fact.read()))

    def define_views(self, dataset: Dataset) -> dict[Service, DataFrame]:
        """Define the three staging views in the warehouse."""
        define_view = partial(
            define_staging_view, self.warehouse, dataset, window=self.window
        )
        return dict(
            zip(
                ALL_SERVICES,
                map_concurrently(self.warehouse.spark, define_view, ALL_SERVICES),
            )
        )

    def build_from_files(
        self,
        converter: Converter,
        years: Sequence[int],
        locations: DataFrame,
        payment_types: DataFrame,
    ) -> DataFrame:
        """Build the raw tables, fact table and revenue report from gzipped monthly CSV files."""
        raw_tables = converter.build_raw_tables(
            self.warehouse, TAXIS, months_of(*years)
        )
        trips = union_all(
            standardize_trips(raw_df, service) for service, raw_df in raw_tables.items()
        )
        self.load_fact(trips, locations, payment_types, full_refresh=True)
        return self.publish_revenue(self.fact.read())

    def load_fact(
        self,
        trips: DataFrame,
        locations: DataFrame,
        payment_types: DataFrame,
        full_refresh: bool = False,
    ) -> None:
        """Load source taxi trips into the fact table without intermediate tables, shuffling only staging columns."""

        def enrich(staged: DataFrame) -> DataFrame:
            return models.trip_fact(
                models.enrich_trips(staged, payment_types), locations
            )

        load_trip_fact(
            self.fact, models.stage_taxi_trips(trips, self.window), full_refresh, enrich
        )

    def publish_revenue(self, trips: DataFrame) -> DataFrame:
        """Overwrite the revenue report and log its check results. ``trips`` must have a ``pickup_zone`` column."""
        report = self.revenue.replace(models.monthly_revenue(trips))
        report_checks({self.revenue.name: (report, declared_checks.revenue_checks())})
        return report

    def check_suites(self) -> Suites:
        """Return each model's stored data and data quality checks, keyed by model name."""
        staging_checks = declared_checks.staging_checks(self.window)
        view_suites = {
            name: (self.warehouse.view(name), staging_checks)
            for name in map(staging_view_name, TAXIS)
        }
        table_checks = {
            self.enriched: declared_checks.enriched_checks(),
            self.locations: declared_checks.dimension_checks("location_id"),
            self.vendors: declared_checks.dimension_checks("vendor_id"),
            self.fact: declared_checks.fact_checks(self.locations.read()),
            self.revenue: declared_checks.revenue_checks(),
        }
        return view_suites | {
            table.short_name: (table.read(), checks)
            for table, checks in table_checks.items()
        }

    def summary(self) -> DataFrame:
        """Return each model's materialization, row count and total amount. Totals must reconcile across layers."""
        view_names = map(staging_view_name, ALL_SERVICES)
        tables = (
            self.unioned,
            self.enriched,
            self.locations,
            self.vendors,
            self.revenue,
        )
        return union_all(
            [
                *(
                    _summarize_model(name, "view", self.warehouse.view(name))
                    for name in view_names
                ),
                *(
                    _summarize_model(table.short_name, "table", table.read())
                    for table in tables
                ),
                _summarize_model(self.fact.short_name, "incremental", self.fact.read()),
            ]
        )


def _summarize_model(model_name: str, materialization: str, df: DataFrame) -> DataFrame:
    amount_expr = next(
        (name for name in df.columns if name.endswith("total_amount")), "NULL"
    )
    return df.agg(
        lit(model_name).alias("model"),
        lit(materialization).alias("stored_as"),
        expr("count(*) AS row_count"),
        expr(f"CAST(sum({amount_expr}) AS {TOTAL_TYPE}) AS total_amount"),
    )
