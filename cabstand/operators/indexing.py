"""Consecutive row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize

# monotonically_increasing_id() stores the position within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "index"
) -> DataFrame:
    """Add a 0-based row index, ordered by ``order_by``, as the first column.

    Rows are range-partitioned, then sorted and numbered within each partition. The result is materialized
    because the sampled range bounds would change on recomputation; the partition row counts then give the
    offsets. ``order_by`` should be unique, since tied rows all land in the same partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    index = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _position"
    )
    return partitioned.select(index.alias(output_col), "*").drop("_range", "_position")


def add_group_index(
    df: DataFrame, group_by: Sequence[str], output_col: str, index_col: str = "index"
) -> DataFrame:
    """Add a 0-based index within each group, given a row index whose sort order starts with ``group_by``.

    Subtracting the group's minimum index avoids a window function, so a large group stays spread across tasks.
    """
    group_offsets = materialize(
        df.groupBy(*group_by).agg(F.min(index_col).alias("_start"))
    )
    joined = join_on_keys(df, group_offsets, group_by, "inner")
    return joined.withColumn(output_col, col(index_col) - col("_start")).drop("_start")
