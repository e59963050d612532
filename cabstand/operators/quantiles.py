"""Exact quantiles for groups of any size, suited to low-cardinality values such as whole seconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute the non-null ``count`` and one column per named quantile for each group.

    Quantile p is at position p * (count - 1) in the sorted values. Fractional positions are interpolated
    linearly, or use the lower value if ``interpolate`` is False. Only a histogram is shuffled and sorted,
    so that cost scales with a group's distinct values rather than its row count.
    """
    window = Window.partitionBy(*group_by).orderBy(column)
    histogram = (
        df.filter(isnotnull(column))
        .groupBy(*group_by, column)
        .agg(count("*").alias("_rows"))
    )
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_total": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(column)))

    def compute_quantile(p: float) -> Column:
        position = (col("_total") - 1) * p
        lower = value_at(floor(position))
        if not interpolate:
            return lower
        return lower + (value_at(ceil(position)) - lower) * F.max(
            position - floor(position)
        )

    return cumulative.groupBy(*group_by).agg(
        F.sum("_rows").alias("count"),
        *(compute_quantile(p).alias(name) for name, p in quantiles.items()),
    )
