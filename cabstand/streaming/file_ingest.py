"""Exactly-once ingestion of monthly taxi CSV files into the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from cabstand.functions.keys import row_hash_hex
from cabstand.operators.projection import parse_and_flag, union_all
from cabstand.plans.loading.monthly import EltLoad, get_key_columns
from cabstand.services import TAXIS, Schema, Service
from cabstand.session import run_concurrently
from cabstand.sinks.incremental import merge_insert_only
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.trips import TIME_COLUMNS
from cabstand.streaming.inbox import Inbox
from cabstand.streaming.journal import Journal

_METADATA_SCHEMA: Schema = {
    "service": "string",
    "unique_row_id": "string",
    "filename": "string",
}
_VALUE_SCHEMA = EltLoad.typing.schema(
    (
        "vendorid",
        *TIME_COLUMNS,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "total_amount",
    )
)
TRIP_TABLE_SCHEMA: Schema = {**_METADATA_SCHEMA, **_VALUE_SCHEMA}
QUARANTINE_SCHEMA: Schema = {
    **_METADATA_SCHEMA,
    "reason": "string",
    "fields": "array<string>",
}


class FileIngestStream:
    """Inserts rows with a new five-column hash, and quarantines those with too few fields or malformed values.

    For each hash, all rows from the earliest file are inserted and those from later files are skipped,
    provided that files arrive in month order.
    """

    def __init__(self, warehouse: Warehouse, inbox: Inbox, state_dir: str) -> None:
        self.spark = warehouse.spark
        self.inbox = inbox
        self.journal = Journal(state_dir)
        self.trips = warehouse.trip_table("streamed_trips")
        self.quarantine = warehouse.table("streamed_quarantine")
        self.trips.ensure(TRIP_TABLE_SCHEMA)
        self.quarantine.ensure(QUARANTINE_SCHEMA)
        self._stream = union_all(self._judged_lines(service) for service in TAXIS)

    def run(self) -> None:
        self.journal.process(self._stream, self._merge)

    def _judged_lines(self, service: Service) -> DataFrame:
        lines = self.inbox.csv_lines(self.spark, service).withColumns(
            {
                "unique_row_id": row_hash_hex(get_key_columns(service)),
                "fields": array(*service.columns),
            }
        )
        renames = {
            "file_name": "filename",
            service.pickup: "pickup_datetime",
            service.dropoff: "dropoff_datetime",
        }
        parsed_df = parse_and_flag(
            lines.withColumnsRenamed(renames), _VALUE_SCHEMA, "damaged"
        )
        reason_sql = "CASE WHEN field_count < size(fields) THEN 'too_few_fields' WHEN damaged THEN 'bad_value' END"
        validated_df = parsed_df.withColumn("reason", expr(reason_sql))
        rejected_fields_sql = "CASE WHEN reason IS NOT NULL THEN slice(fields, 1, field_count) END AS fields"
        return validated_df.selectExpr(
            *TRIP_TABLE_SCHEMA, "reason", rejected_fields_sql
        )

    def _merge(self, pending_df: DataFrame, _journal_df: DataFrame) -> None:
        valid_df = pending_df.filter("reason IS NULL").select(*TRIP_TABLE_SCHEMA)
        rejected_df = pending_df.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA)
        run_concurrently(
            self.spark,
            lambda: merge_insert_only(
                self.trips,
                valid_df,
                ["service", "unique_row_id"],
                TIME_COLUMNS,
                delivery="filename",
            ),
            lambda: merge_insert_only(self.quarantine, rejected_df, ["filename"]),
        )
