"""Transformations that build the daily payment report from source trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from cabstand.functions.clock import to_day
from cabstand.functions.money import exact_mean, exact_sum
from cabstand.operators.dedupe import dedupe_by_key
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import lookup_join
from cabstand.operators.projection import add_extracted_at
from cabstand.periods import TimeWindow
from cabstand.services import Schema
from cabstand.sources.trips import COMPOSITE_KEY, filter_by_pickup_window

# The columns of the ingestion table, in order.
CANONICAL_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "store_and_fwd_flag",
    "ratecode_id",
    "dispatching_base_num",
    "affiliated_base_number",
    "sr_flag",
    "taxi_type",
    "extracted_at",
)
# Key for delete+insert loads. It includes the service so that loading green trips never deletes yellow trips.
INGESTION_KEY = ("pickup_datetime", "taxi_type")
REPORT_KEY = ("trip_date", "taxi_type", "payment_type")
REPORT_SCHEMA: Schema = {
    "trip_date": "date",
    "taxi_type": "string",
    "payment_type": "string",
    "trip_count": "bigint",
    "total_fare": "double",
    "avg_fare": "double",
}


def with_ingestion_names(trips: DataFrame) -> DataFrame:
    """Rename the two columns that differ between the common trip schema and the ingestion table."""
    return trips.withColumnsRenamed(
        {"service_type": "taxi_type", "rate_code_id": "ratecode_id"}
    )


def to_canonical_trips(
    trips: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Drop trips with a null pickup time, add the load timestamp and select ``CANONICAL_COLUMNS``."""
    timestamped = add_extracted_at(
        with_ingestion_names(filter_not_null(trips, "pickup_datetime")), extracted_at
    )
    return timestamped.selectExpr(*CANONICAL_COLUMNS)


def with_payment_name(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payment_type_name``, which is null if the code is null or missing from the lookup table."""
    return lookup_join(
        trips,
        payments.withColumnRenamed("payment_type_id", "payment_type"),
        "payment_type",
    )


def stage_window(
    ingested: DataFrame, payments: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return the window's trips with payment names, deduplicated by composite key across all services.

    Ties are broken by service, then payment name, so the result does not depend on input order.
    """
    enriched = with_payment_name(filter_by_pickup_window(ingested, window), payments)
    tiebreakers = ("taxi_type", "payment_type_name")
    order_by = [asc_nulls_last(column) for column in tiebreakers]
    return dedupe_by_key(
        enriched.select(*COMPOSITE_KEY, *tiebreakers), COMPOSITE_KEY, order_by
    )


def daily_payments(staged: DataFrame) -> DataFrame:
    """Aggregate trip count, total fare and mean fare by pickup date, service and payment name (including null)."""
    trip_date = to_day("pickup_datetime").alias("trip_date")
    payment_type = col("payment_type_name").alias("payment_type")
    return staged.groupBy(trip_date, "taxi_type", payment_type).agg(
        count("*").alias("trip_count"),
        exact_sum("fare_amount").cast("double").alias("total_fare"),
        exact_mean("fare_amount").alias("avg_fare"),
    )


def get_top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` payment types in a daily report by trip count, with their rank in ``place``."""
    order_by = [desc("trip_count"), asc_nulls_last("payment_type")]
    top_k = (
        report.groupBy("payment_type")
        .agg(F.sum("trip_count").alias("trip_count"))
        .orderBy(*order_by)
        .limit(k)
    )
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
