"""Streaming upsert of new and updated records, keeping the latest version of each trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cabstand.plans.star.models import stage_taxi_trips
from cabstand.services import TAXIS
from cabstand.sinks.incremental import merge_by_key
from cabstand.sinks.partitioning import by_pickup_date
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.trips import SURROGATE_KEY
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.journal import Journal

# A trip's latest version is the first record when sorted by these columns, descending with nulls last.
VERSION_COLUMNS = ("file_month", "total_amount", "dropoff_datetime")


class TripUpsertStream:
    """Stores one row per trip key with its latest record and its number of ``versions``.

    These are computed with a max and a sum, so neither depends on arrival order. New keys are appended,
    and only date partitions in which an existing trip changes are rewritten. The last merged run ID is stored in
    the same commit as its rows, which makes the merge idempotent.
    """

    def __init__(self, warehouse: Warehouse, inbox: Inbox, state_dir: str) -> None:
        self.journal = Journal(state_dir)
        self.table = warehouse.table("current_trips", by_pickup_date())
        staged_df = stage_taxi_trips(inbox.trips(warehouse.spark, TAXIS), lineage=True)
        self._stream = staged_df.select(*SURROGATE_KEY, *VERSION_COLUMNS)
        self.table.ensure({**dict(self._stream.dtypes), "versions": "bigint"})

    def run(self) -> None:
        self.journal.process(self._stream, self._merge)

    def current_trips(self) -> DataFrame:
        return self.table.read()

    def _merge(self, pending_df: DataFrame, _journal_df: DataFrame) -> None:
        unmerged_df = pending_df.filter(
            col("run") > int(self.table.notes().get("merged_run", 0))
        )
        if last_run := unmerged_df.agg(F.max("run")).first()[0]:
            updates_df = unmerged_df.selectExpr(
                *SURROGATE_KEY, *VERSION_COLUMNS, "1L AS versions"
            )
            metadata = {"merged_run": str(last_run)}
            merge_by_key(
                self.table,
                updates_df,
                SURROGATE_KEY,
                _merge_latest_versions,
                notes=metadata,
                search_all=True,
            )


def _merge_latest_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    latest = F.max(struct(*VERSION_COLUMNS)).alias("winner")
    version_count = F.sum("versions").alias("versions")
    merged_df = (
        existing_df.unionByName(updates_df)
        .groupBy(*SURROGATE_KEY)
        .agg(latest, version_count)
    )
    return merged_df.select(*SURROGATE_KEY, "winner.*", "versions")
