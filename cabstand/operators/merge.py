"""Merge logic for each incremental load strategy.

These functions do not modify tables. ``cabstand.sinks.incremental`` applies them to the affected
partitions of the target table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnotnull, isnull, when

from cabstand.functions.clock import timestamp_ntz_lit, in_time_window
from cabstand.operators.dedupe import repeated_keys
from cabstand.operators.joins import join_on_keys, with_keys_of, anti_join_on_keys
from cabstand.periods import TimeWindow
from cabstand.scratch import materialize


class AmbiguousMergeError(ValueError):
    """Raised when multiple batch rows match the same target key, making the update ambiguous."""


def get_rows_to_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    delivery: str | None = None,
) -> DataFrame:
    """Return the rows an insert-only merge adds: batch rows whose key is not in ``target``, including duplicates.

    If the batch spans multiple deliveries, set ``delivery`` to the non-null column that orders them. Each key then
    keeps only the rows from its first delivery, as if the deliveries were merged sequentially. This is resolved
    eagerly with one shuffle of the keys. Full rows are joined only to the conflicting keys, and that join is
    skipped if there is nothing to insert.
    """
    if delivery is None:
        return anti_join_on_keys(batch, target, keys)
    all_keys = batch.select(*keys, delivery).unionByName(
        target.select(*keys), allowMissingColumns=True
    )
    key_stats = all_keys.groupBy(*keys).agg(
        when(every(isnotnull(delivery)), F.min(delivery)).alias("_admitted"),
        F.max(delivery).alias("_last"),
        count(delivery).alias("_offered"),
    )
    conflicts = materialize(key_stats.filter("NOT (_admitted <=> _last)").drop("_last"))
    if (
        conflicts.filter("_admitted IS NULL").agg(F.sum("_offered")).first()[0]
        == batch.count()
    ):
        return batch.filter("false")
    should_insert = isnull("_offered") | col(delivery).eqNullSafe(col("_admitted"))
    return (
        join_on_keys(batch, conflicts, keys, "left")
        .filter(should_insert)
        .drop("_admitted", "_offered")
    )


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all batch rows plus the target rows whose key is not in the batch. Keys need not be unique."""
    return anti_join_on_keys(target, batch, keys).unionByName(batch)


def filter_outside_window(
    target: DataFrame, column: str, window: TimeWindow
) -> DataFrame:
    """Return the target rows that a window overwrite preserves: those with a null or out-of-window timestamp."""
    return target.filter(isnull(column) | ~in_time_window(column, window))


def require_single_matches(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> None:
    """Raise :class:`AmbiguousMergeError` if a target key occurs more than once in the batch."""
    conflict = with_keys_of(repeated_keys(batch, keys), target, keys).first()
    if conflict is not None:
        raise AmbiguousMergeError(
            f"several batch rows match one stored key: {conflict.asDict()}"
        )


def max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def high_water_filter(
    source: DataFrame,
    column: str,
    watermark: datetime | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Keep rows strictly after ``watermark - lookback``, or all rows if there is no watermark yet."""
    if watermark is None:
        return source
    return source.filter(col(column) > timestamp_ntz_lit(watermark - lookback))
