"""Incremental load strategies for trip tables and the revenue report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from cabstand.operators.dedupe import dedupe_by_key, desc_nulls_last_order
from cabstand.operators.merge import high_water_filter
from cabstand.operators.projection import add_constants
from cabstand.plans.star.models import FACT_SCHEMA, monthly_revenue, with_zones
from cabstand.quality.contract import ContractError, SchemaDifference, enforce_contract
from cabstand.scratch import materialize
from cabstand.sinks.incremental import (
    append_with_schema_evolution,
    get_high_water_mark,
    merge_by_key,
    merge_upsert,
)
from cabstand.sinks.partitioning import Partitioning, by_pickup_month
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.inline import inline_table
from cabstand.sources.trips import SURROGATE_KEY

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK = timedelta(days=3)

# Derives the target table's columns from trips. Must preserve every row and its pickup time.
EnrichmentFn = Callable[[DataFrame], DataFrame]


def load_new_trips(
    table: Table,
    trips: DataFrame,
    full_refresh: bool = False,
    enrich: EnrichmentFn | None = None,
) -> None:
    """Append trips picked up strictly after the high-water mark, or all trips on the initial load.

    This is the cheapest strategy and is idempotent, but it misses late-arriving trips. ``full_refresh``
    recovers them by overwriting the table with all of ``trips``. ``enrich`` runs in the write tasks,
    so the ID and text columns it adds are never shuffled.
    """
    high_water_mark = (
        None if full_refresh else get_high_water_mark(table, "pickup_datetime")
    )
    log.info("loading %s from its high-water mark %s", table.name, high_water_mark)
    repartitioned_df, target = table.deal_out(
        high_water_filter(trips, "pickup_datetime", high_water_mark)
    )
    output_df = enrich(repartitioned_df) if enrich else repartitioned_df
    if full_refresh:
        target.replace(output_df)
    else:
        append_with_schema_evolution(target, output_df)


def load_trip_fact(
    table: Table,
    trips: DataFrame,
    full_refresh: bool = False,
    enrich: EnrichmentFn | None = None,
) -> None:
    """Load trips with :func:`load_new_trips`, enforcing the ``FACT_SCHEMA`` contract after enrichment."""

    def to_fact(df: DataFrame) -> DataFrame:
        return enforce_contract(enrich(df) if enrich else df, FACT_SCHEMA)

    # Fail fast on a schema mismatch, before any rows are read.
    to_fact(trips)
    load_new_trips(table, trips, full_refresh, to_fact)


def publish_with_schema_check(
    table: Table, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to overwrite the fact table with each candidate and return the schema differences of those rejected."""
    violations = []
    for name, candidate in candidates.items():
        try:
            load_trip_fact(table, candidate, full_refresh=True)
        except ContractError as error:
            log.warning("refused %s as %s: %s", name, table.name, error)
            violations += [(name, *difference) for difference in error.differences]
    return inline_table(
        table.spark,
        violations,
        dict.fromkeys(("candidate", *SchemaDifference._fields), "string"),
    )


def get_latest_versions(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip key, preferring the latest file, then the highest total, highest fare and latest dropoff."""
    order = desc_nulls_last_order(
        "file_month", "total_amount", "fare_amount", "dropoff_datetime"
    )
    return dedupe_by_key(trips, SURROGATE_KEY, order)


def load_with_lookback(
    table: Table, trips: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> None:
    """Upsert the latest version of each trip picked up after the high-water mark minus ``lookback``.

    Late-arriving and updated trips within the lookback window are loaded; older ones are missed.
    """
    recent_trips = high_water_filter(
        trips,
        "pickup_datetime",
        get_high_water_mark(table, "pickup_datetime"),
        lookback,
    )
    if table.exists():
        merge_upsert(
            table, materialize(get_latest_versions(recent_trips)), SURROGATE_KEY
        )
    else:
        table.append(get_latest_versions(recent_trips), table.sizes_of(recent_trips))


def upsert_trips(table: Table, batch: DataFrame) -> None:
    """Upsert the batch's latest version of each trip, setting ``updated`` if it replaces a row from another file.

    The batch is deduplicated first, so it never has the duplicate keys that :func:`merge_upsert` rejects.
    """

    def merge_versions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        # A struct join key makes the join null-safe. Each side has one row per key, so there is no key skew.
        join_key = struct(*SURROGATE_KEY).alias("key")
        old_df = target_df.select(
            join_key, struct(*source_df.columns).alias("old"), "updated"
        )
        new_df = get_latest_versions(source_df).select(
            join_key, struct(*source_df.columns).alias("new")
        )
        updated_flag = expr(
            "coalesce(updated OR old.file_month != new.file_month, false) AS updated"
        )
        merged_df = old_df.join(new_df, "key", "full").select(
            coalesce("new", "old").alias("trip"), updated_flag
        )
        return merged_df.select("trip.*", "updated")

    if table.exists():
        merge_by_key(table, batch, SURROGATE_KEY, merge_versions)
    else:
        table.append(
            add_constants(get_latest_versions(batch), {"updated": False}),
            table.sizes_of(batch),
        )


class RevenueRefresh:
    """Refreshes monthly revenue for only the months affected by a batch, with the same result as a full rebuild."""

    def __init__(self, warehouse: Warehouse, locations: DataFrame) -> None:
        self.locations = locations
        self.trips = warehouse.table("revenue_trips", by_pickup_month())
        self.report = warehouse.table(
            "monthly_revenue", Partitioning("report_month", "revenue_month", "month")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch of staged trips and rebuild its pickup months. Reusing a ``batch_id`` replaces that batch."""
        month_sizes = self.trips.partitioning.sizes_of(batch)
        batch_with_id = add_constants(batch, {"batch_id": batch_id})
        self.trips.ensure(dict(batch_with_id.dtypes))
        existing_df = self.trips.read_periods(month_sizes)
        if existing_df.filter(col("batch_id") == batch_id).isEmpty():
            self.trips.append(batch_with_id, month_sizes)
        else:
            self.trips.write(
                existing_df.filter(col("batch_id") != batch_id).unionByName(
                    batch_with_id
                ),
                month_sizes,
            )

        revenue = monthly_revenue(
            with_zones(
                self.trips.read_periods(month_sizes), self.locations, ("pickup",)
            )
        )
        self.report.write(
            add_constants(revenue, {"rebuilt_by": batch_id}), month_sizes, sizes={}
        )
        log.info(
            "batch %d rebuilt %d months of %s",
            batch_id,
            len(month_sizes),
            self.report.name,
        )
