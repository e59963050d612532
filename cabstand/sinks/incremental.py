"""Incremental load strategies for catalog tables.

Parquet tables do not support ``MERGE`` or ``DELETE``, so loads rewrite partitions. If the merge key
includes the partition column, only the batch's partitions are read and written.
Otherwise the whole table is rewritten. All loads are atomic, and all except
:func:`append_with_schema_evolution` are idempotent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lower, unhex

from cabstand.functions.clock import in_time_window
from cabstand.operators import merge
from cabstand.operators.dedupe import repeated_keys
from cabstand.operators.joins import join_on_keys
from cabstand.operators.projection import conform_schema, union_all
from cabstand.operators.sizing import is_small
from cabstand.periods import TimeWindow
from cabstand.scratch import materialize
from cabstand.sinks.partitioning import Period
from cabstand.sinks.table import TableProperties, PartitionSizes, Table

# Probe a partition for matching keys before rewriting it if it meets both thresholds:
# its row count, and its ratio of existing rows to batch rows.
SPARE_MIN_ROWS = 100_000
KEY_PROBE_MIN_RATIO = 10


def merge_insert_only(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    key_times: Sequence[str] = (),
    delivery: str | None = None,
    hex_keys: bool = False,
) -> None:
    """Append batch rows whose key is not already in the table. Existing rows are never updated.

    For a hash key, pass the timestamp columns included in the hash as ``key_times``. A matching key can then
    only be in the partitions for those timestamps or the null partition, so all others are pruned.
    ``delivery`` orders the source deliveries when a batch spans several; see :func:`merge.get_rows_to_insert`.
    Set ``hex_keys`` if the keys are lowercase hex digests, to shuffle them as binary at half the size.
    """
    if not _may_have_rows(table):
        existing = batch.filter("false")
    else:
        existing = read_merge_candidates(table, batch, keys, key_times)
    binary_keys = {key: unhex(key) for key in keys if hex_keys}
    inserts = merge.get_rows_to_insert(
        existing.withColumns(binary_keys),
        batch.withColumns(binary_keys),
        keys,
        delivery,
    )
    repartitioned, target = table.deal_out(inserts, table.sizes_of(batch))
    target.append(
        repartitioned.withColumns({key: lower(F.hex(key)) for key in binary_keys})
    )


def merge_by_key(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    sizes: PartitionSizes | None = None,
    notes: TableProperties | None = None,
    search_all: bool = False,
) -> None:
    """Replace the existing rows that may share a key with the batch with ``merge_fn(existing, batch)``.

    The table must exist, and ``merge_fn`` must handle each key independently. Late-arriving and misdated rows touch
    many old partitions, so large partitions (or all, if ``search_all`` is set) are first probed for matching keys.
    If a partition has no matches, the batch rows are appended, which avoids rewriting it for a few rows. If a large
    partition has matches, only the matching rows are merged and the rest are copied without a shuffle.
    """
    if not table.is_partitioned_on(*keys):
        table.replace(
            merge_fn(table.read(), batch), notes={**table.notes(), **(notes or {})}
        )
        return
    batch_sizes = Counter(table.sizes_of(batch) if sizes is None else sizes)
    existing_sizes = table.stored_sizes(batch_sizes)
    large_periods = _find_sparsely_updated_partitions(existing_sizes, batch_sizes)
    matched_dfs = []
    passthrough_dfs = {}
    if probe_periods := set(existing_sizes) if search_all else large_periods:
        probe_keys = _get_batch_keys_for_partitions(table, batch, keys, probe_periods)
        matched_periods = table.partitioning.periods_of(
            join_on_keys(
                table.read_periods(probe_periods), probe_keys, keys, "left_semi"
            )
        )
        existing_sizes = Counter(
            {
                period: existing_sizes[period]
                for period in existing_sizes.keys()
                - (probe_periods - matched_periods)
                - large_periods
            }
        )
        for periods, group_keys in _group_keys_for_broadcast(
            table, probe_keys, keys, matched_periods & large_periods
        ):
            matched_dfs.append(
                join_on_keys(table.read_periods(periods), group_keys, keys, "left_semi")
            )
            passthrough_dfs |= {
                period: join_on_keys(
                    table.read_periods([period]), group_keys, keys, "left_anti"
                )
                for period in periods
            }
    existing = union_all([table.read_periods(existing_sizes), *matched_dfs])
    table.write(
        merge_fn(existing, batch),
        [*existing_sizes, *passthrough_dfs],
        existing_sizes + batch_sizes,
        notes,
        passthrough_dfs,
    )


def delete_insert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    sizes: PartitionSizes | None = None,
) -> None:
    """Delete every existing row whose key occurs in the batch, then insert the whole batch."""
    if _may_have_rows(table):
        merge_by_key(
            table,
            batch,
            keys,
            lambda existing, updates: merge.upsert_by_key(existing, updates, keys),
            sizes,
        )
    else:
        table.append(batch, sizes)


def merge_upsert(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Upsert the batch by key, replacing matched rows and inserting unmatched ones.

    If multiple batch rows match the same existing key, the batch is rejected before anything is written.
    """
    if _may_have_rows(table) and not repeated_keys(batch, keys).isEmpty():
        merge.require_single_matches(
            read_merge_candidates(table, batch, keys), batch, keys
        )
    delete_insert(table, batch, keys)


def replace_time_interval(
    table: Table, batch: DataFrame, column: str, window: TimeWindow
) -> None:
    """Overwrite all rows in the time window with the batch, also clearing periods that have no batch rows.

    The table must be partitioned on ``column``. A batch with rows outside the window is rejected, since
    rerunning the load would duplicate them.
    """
    if not table.is_partitioned_on(column):
        raise ValueError(
            f"{table.name} must be partitioned on {column} to replace a range of it"
        )
    partitioning = table.partitioning
    count_in_window = count_if(in_time_window(column, window))
    period_counts = (
        batch.groupBy(partitioning.period()).agg(count("*"), count_in_window).collect()
    )
    if any(
        row_count != window_row_count
        for _, row_count, window_row_count in period_counts
    ):
        raise ValueError(f"the batch has rows whose {column} is not in {window}")
    batch_sizes = Counter({period: row_count for period, row_count, _ in period_counts})

    first_period, last_period = partitioning.bounds(window)
    affected_periods = {
        period
        for period in table.periods()
        if period and first_period <= period <= last_period
    }
    if not affected_periods:
        table.append(batch, batch_sizes)
        return
    retained_rows = merge.filter_outside_window(
        table.read_periods({min(affected_periods), max(affected_periods)}),
        column,
        window,
    )
    table.write(
        retained_rows.unionByName(batch),
        affected_periods,
        batch_sizes + partitioning.sizes_of(retained_rows),
    )


def append_with_schema_evolution(
    table: Table, batch: DataFrame, sizes: PartitionSizes | None = None
) -> None:
    """Append a batch whose schema may differ from the table's, without rewriting existing rows.

    New batch columns are added to the table and are null in existing rows. Columns missing from the batch
    are kept and are null in the appended rows.
    """
    if table.exists():
        existing_columns = {name.lower() for name in table.scan().columns}
        table.add_columns(
            {
                name: dtype
                for name, dtype in batch.dtypes
                if name.lower() not in existing_columns
            }
        )
        batch = conform_schema(batch, dict(table.read().dtypes))
    table.append(batch, sizes)


def get_high_water_mark(table: Table, column: str) -> datetime | None:
    """Return the latest timestamp in ``column``, or None if the table is missing or empty.

    If the table is partitioned on ``column``, the scan stops at the latest non-empty partition.
    """
    if not table.exists():
        return None
    if not table.is_partitioned_on(column):
        return merge.max_timestamp(table.read(), column)
    periods_desc = sorted(table.periods() - {None}, reverse=True)
    max_timestamps = (
        merge.max_timestamp(table.read_periods({period}), column)
        for period in periods_desc
    )
    return next((ts for ts in max_timestamps if ts is not None), None)


def read_merge_candidates(
    table: Table, batch: DataFrame, keys: Sequence[str], key_times: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the existing rows matching a batch key; see :func:`merge_insert_only` for ``key_times``.

    Large partitions with only a few late-arriving rows are prefiltered, so only their matching rows are shuffled.
    """
    if not table.is_partitioned_on(*keys, *key_times):
        return table.read()
    batch_sizes = table.partitioning.sizes_by(batch, *key_times)
    periods = batch_sizes.keys() | {None}
    if is_small(candidates := table.read_periods(periods)):
        return candidates
    probe_periods = _find_sparsely_updated_partitions(
        table.stored_sizes(batch_sizes), batch_sizes
    ) - {None}
    if not probe_periods:
        return candidates
    probe_keys = _get_batch_keys_for_partitions(
        table, batch, keys, probe_periods, key_times
    )
    matched_rows = join_on_keys(
        table.read_periods(probe_periods), probe_keys, keys, "left_semi"
    )
    return table.read_periods(periods - probe_periods).unionByName(matched_rows)


def _may_have_rows(table: Table) -> bool:
    return bool(table.periods()) if table.partitioning else table.exists()


def _find_sparsely_updated_partitions(
    existing_sizes: PartitionSizes, batch_sizes: PartitionSizes
) -> set[Period]:
    return {
        period
        for period, row_count in existing_sizes.items()
        if row_count >= max(SPARE_MIN_ROWS, KEY_PROBE_MIN_RATIO * batch_sizes[period])
    }


def _get_batch_keys_for_partitions(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    periods: Collection[Period],
    key_times: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct batch keys that may exist in the given partitions.

    The result is materialized so that broadcast decisions use its actual size.
    """
    partitioning = table.partitioning
    candidate_keys = batch.select(*keys, partitioning.each_period(*key_times)).filter(
        partitioning.among(periods)
    )
    return materialize(candidate_keys.select(*keys).distinct())


def _group_keys_for_broadcast(
    table: Table,
    probe_keys: DataFrame,
    keys: Sequence[str],
    periods: Collection[Period],
) -> list[tuple[Collection[Period], DataFrame]]:
    """Pair partitions with their probe keys: one group if the keys can be broadcast, otherwise one per partition."""
    if periods and is_small(probe_keys):
        return [(periods, probe_keys)]
    return [
        ([period], _get_batch_keys_for_partitions(table, probe_keys, keys, [period]))
        for period in periods
    ]
