"""Insert-only merges that keep the earliest version of each trip, with rollback of a bad source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from cabstand.functions.clock import on_days
from cabstand.functions.keys import row_hash_hex
from cabstand.operators.joins import with_keys_of
from cabstand.operators.merge import get_rows_to_insert
from cabstand.periods import Month
from cabstand.plans.loading.monthly import COLUMN_DESCRIPTIONS, get_key_columns
from cabstand.scratch import materialize
from cabstand.services import Service
from cabstand.sinks.incremental import merge_insert_only
from cabstand.sinks.table import Table
from cabstand.sources.trips import delivered_since

_ROW_ID_COLUMN = "unique_row_id"
_WITHDRAWN_PREFIX = "withdrawn."


def merge_source_files(table: Table, service: Service, source_df: DataFrame) -> None:
    """For each five-column hash not yet in the table, insert all its raw rows from the earliest file containing it.

    The merge is atomic and idempotent. Withdrawn files are excluded.
    """
    candidates = _select_merge_candidates(table, service, source_df, restored=False)
    table.ensure(dict(candidates.dtypes), COLUMN_DESCRIPTIONS)
    merge_insert_only(
        table,
        candidates,
        [_ROW_ID_COLUMN],
        [service.pickup, service.dropoff],
        delivery="file_month",
        hex_keys=True,
    )


def withdraw_source_file(
    table: Table, service: Service, source_df: DataFrame, month: Month
) -> None:
    """Roll back one month's file, leaving the table as if ``source_df`` had been merged without it.

    A single commit deletes the file's rows and inserts their previously skipped duplicates from later files,
    flagged as ``restored``. Only partitions with deletions are rewritten. A duplicate with non-null pickup and
    dropoff times shares them with the deleted row, so the search for such rows is pruned to those partitions.
    """
    is_withdrawn = on_days("file_month", [month.first_day])
    deleted_keys = materialize(
        table.scan()
        .filter(is_withdrawn)
        .select(_ROW_ID_COLUMN, table.partitioning.column)
        .distinct()
    )
    affected_partitions = table.sizes_of(deleted_keys).keys()
    candidates = _select_merge_candidates(
        table, service, delivered_since(source_df, month.plus(1)), restored=True
    )
    if table.is_partitioned_on(service.pickup, service.dropoff):
        partitioning = table.partitioning
        has_null_time = isnull(service.pickup) | isnull(service.dropoff)
        candidates = (
            partitioning.with_period(candidates)
            .filter(partitioning.among(affected_partitions) | has_null_time)
            .drop(partitioning.column)
        )
    duplicates = materialize(with_keys_of(candidates, deleted_keys, [_ROW_ID_COLUMN]))
    restored = get_rows_to_insert(
        duplicates.filter("false"), duplicates, [_ROW_ID_COLUMN], delivery="file_month"
    )
    retained = table.read_periods(affected_partitions).filter(~is_withdrawn)
    partition_sizes = table.sizes_of(retained.unionByName(duplicates))
    table.write(
        retained.unionByName(restored),
        affected_partitions,
        partition_sizes,
        notes={f"{_WITHDRAWN_PREFIX}{month}": str(month)},
    )


def _select_merge_candidates(
    table: Table, service: Service, source_df: DataFrame, restored: bool
) -> DataFrame:
    withdrawn_months = [
        Month.parse(month).first_day
        for key, month in table.notes().items()
        if key.startswith(_WITHDRAWN_PREFIX)
    ]
    row_id = row_hash_hex(get_key_columns(service)).alias(_ROW_ID_COLUMN)
    return source_df.filter(~on_days("file_month", withdrawn_months)).select(
        row_id, "file_month", *service.columns, lit(restored).alias("restored")
    )
