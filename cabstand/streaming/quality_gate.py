"""Streaming data quality checks that route taxi trips to a clean or quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from cabstand.operators.joins import role_playing_join
from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.plans.star.declared_checks import time_checks
from cabstand.services import TAXIS
from cabstand.streaming.inbox import Inbox, run_until_caught_up

PASSED = "passed"


def with_verdict(
    trips: DataFrame, locations: DataFrame, window: TimeWindow = REPORTING_YEARS
) -> DataFrame:
    """Add a ``verdict`` column with the first failed rule, or ``passed``. Supports batch and streaming input."""
    zone_lookup = locations.select("location_id", lit(True).alias("listed"))
    joined_df = role_playing_join(
        trips, zone_lookup, "location_id", ["listed"], ["pickup", "dropoff"]
    )
    rules = {
        "missing_value": expr(
            "vendor_id IS NULL OR pickup_datetime IS NULL OR total_amount IS NULL"
        ),
        **{check.name: check.fails for check in time_checks(window)},
        "unknown_zone": expr(
            "pickup_location_id IS NOT NULL AND pickup_listed IS NULL "
            "OR dropoff_location_id IS NOT NULL AND dropoff_listed IS NULL"
        ),
    }
    verdict = coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items()), lit(PASSED)
    )
    return joined_df.withColumn("verdict", verdict).selectExpr(
        *trips.columns, "verdict"
    )


class QualityGateStream:
    """Appends every trip to either the clean or the quarantine table under ``folder``.

    The two tables are partitions of one file sink, so the input is read once and each micro-batch commits
    atomically to both.
    """

    def __init__(
        self, spark: SparkSession, inbox: Inbox, folder: str, locations: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = folder
        destination = when(col("verdict") == PASSED, "clean").otherwise("quarantine")
        self._stream = with_verdict(inbox.trips(spark, TAXIS), locations).withColumn(
            "destination", destination
        )

    def run(self) -> None:
        writer = self._stream.writeStream.format("parquet").partitionBy("destination")
        run_until_caught_up(
            writer.option("path", f"{self.folder}/trips"), f"{self.folder}/checkpoint"
        )

    def clean(self) -> DataFrame:
        return self._table("clean")

    def quarantined(self) -> DataFrame:
        return self._table("quarantine")

    def _table(self, destination: str) -> DataFrame:
        committed_df = self.spark.read.schema(self._stream.schema).parquet(
            f"{self.folder}/trips"
        )
        return committed_df.filter(col("destination") == destination).drop(
            "destination"
        )
