"""Duplicate detection and deduplication by key. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in the ``place`` column.

    Spark also applies the limit within each task before the shuffle, so a hot key shuffles at most ``k``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def dedupe_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, which should break any ties that matter."""
    return top_per_key(rows, keys, order_by, 1).drop("place")


def desc_nulls_last_order(*columns: str) -> list[Column]:
    """Return a descending, nulls-last sort expression for each column."""
    return [desc_nulls_last(column) for column in columns]


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``n_records``."""
    return (
        rows.groupBy(*keys).agg(count("*").alias("n_records")).filter("n_records > 1")
    )
