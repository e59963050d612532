"""Streaming sliding-window aggregation of pickups and fares per borough, across all services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, window

from cabstand.functions.money import TOTAL_TYPE, from_thousandths, to_thousandths
from cabstand.plans.star.models import with_zones
from cabstand.services import ALL_SERVICES
from cabstand.session import clone_session
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.filesystem import FileSystem
from cabstand.streaming.inbox import Inbox, run_until_caught_up

TOTALS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "borough": "string",
    "pickups": "bigint",
    "total_fare": TOTAL_TYPE,
}


class BoroughDemandStream:
    """A stateful aggregation over one-hour wall-clock windows that slide every 30 minutes.

    Rows are partially aggregated before the shuffle, and the state has one entry per window and borough
    regardless of trip volume. It is small enough to retain indefinitely and needs few ``state_partitions``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: Inbox,
        state_dir: str,
        locations: DataFrame,
        state_partitions: int = 4,
    ) -> None:
        self.spark = warehouse.spark
        self.checkpoint = f"{state_dir}/checkpoint"
        self.totals = warehouse.table("borough_demand")
        self.totals.ensure(TOTALS_SCHEMA)
        session = clone_session(
            self.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
        self._stream = (
            with_zones(inbox.trips(session, ALL_SERVICES), locations, ("pickup",))
            .groupBy(
                window("pickup_datetime", "60 minutes", "30 minutes"), "pickup_borough"
            )
            .agg(count("*"), F.sum(coalesce(to_thousandths("fare_amount"), lit(0))))
        )

    def run(self) -> None:
        """Aggregate new trips, then overwrite the totals table with the committed state."""
        run_until_caught_up(
            self._stream.writeStream.outputMode("update").format("noop"),
            self.checkpoint,
        )
        if any(FileSystem(self.spark).entries(f"{self.checkpoint}/commits")):
            state_df = (
                self.spark.read.format("statestore")
                .load(self.checkpoint)
                .select("key.*", "value.*")
            )
            totals_df = state_df.toDF("window", "borough", "pickups", "fares").select(
                "window.start", "borough", "pickups", from_thousandths("fares")
            )
            self.totals.replace(totals_df.toDF(*TOTALS_SCHEMA))
