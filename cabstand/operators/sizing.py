"""Size-based heuristics for broadcasting, partitioning and task sizing."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cabstand.session import clone_session

Key = TypeVar("Key")

SMALL_TABLE_BYTES = 8 * 1024 * 1024
MIN_TASK_ROWS = 25_000
# A task sorts all its rows before a partitioned write, using a few hundred bytes of memory per row.
MAX_TASK_ROWS = 500_000
# Compressed data expands about 10x in memory when sorted or grouped.
MAX_TASK_BYTES = 16 * 1024 * 1024
# The optimizer estimates exabytes for a partitioned table without statistics.
_UNKNOWN_BYTES = 2**50


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= SMALL_TABLE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise leave it to an adaptive shuffle join."""
    return broadcast(rows) if is_small(rows) else rows


def with_small_tasks(*tables: DataFrame) -> SparkSession:
    """Return a :func:`small_task_session` sized for ``tables``, ignoring any whose size is unknown."""
    known_sizes = (
        size for size in map(estimated_bytes, tables) if size < _UNKNOWN_BYTES
    )
    return small_task_session(tables[0].sparkSession, sum(known_sizes))


def small_task_session(spark: SparkSession, size: int = 0) -> SparkSession:
    """Clone the session for a job whose tasks buffer all their input for a sort, aggregation or wide shuffle.

    Each task reads about ``MAX_TASK_BYTES`` from files, or one row group if that is larger. If the job's input
    ``size`` is given, shuffle partitions are sized to the same limit.
    """
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_TASK_BYTES,
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // MAX_TASK_BYTES
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return clone_session(spark, settings)


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per write task, avoiding small files while keeping every core busy."""
    return min(
        max(total_rows // (2 * spark.sparkContext.defaultParallelism), MIN_TASK_ROWS),
        MAX_TASK_ROWS,
    )


def slices_needed(spark: SparkSession, sizes: Mapping[Key, int]) -> dict[Key, int]:
    """Return the number of write tasks each group needs, given the row count per group."""
    row_limit = rows_per_task(spark, sum(sizes.values()))
    return {key: math.ceil(size / row_limit) for key, size in sizes.items()}


def fits_in_one_task(sizes: Mapping[Key, int]) -> bool:
    """Return whether the rows of all groups fit in a single task."""
    return sum(sizes.values()) <= MAX_TASK_ROWS


def assign_tasks(
    spark: SparkSession, slice_counts: Mapping[Key, int], sizes: Mapping[Key, int]
) -> dict[Key, range]:
    """Assign write tasks to groups. Split groups get one per slice; unsplit groups are packed into shared tasks."""
    row_limit = rows_per_task(spark, sum(sizes.values()))
    assignments = {}
    task_ids = range(0)
    remaining_capacity = -1
    for key in sorted(
        slice_counts, key=lambda key: (-sizes.get(key, row_limit), str(key))
    ):
        size = sizes.get(key, row_limit)
        if slice_counts[key] > 1 or size > remaining_capacity:
            task_ids = range(task_ids.stop, task_ids.stop + max(slice_counts[key], 1))
            remaining_capacity = row_limit if len(task_ids) == 1 else -1
        assignments[key] = task_ids
        remaining_capacity -= size
    return assignments
