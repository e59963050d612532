"""Exact null and distinct counts for many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from cabstand.sqltext import quote_name


def profile_columns(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and an exact ``distinct_count`` per group and ``column_name``.

    A single scan unpivots the columns and pre-aggregates value counts before the shuffle, so low-cardinality
    columns are very cheap. Each data type gets its own value column, so nothing is cast to string.
    """
    dtypes = dict(df.dtypes)
    value_types = list(dict.fromkeys(dtypes[column] for column in columns))
    value_cols = [f"slot_{index}" for index in range(len(value_types))]

    def format_stack_row(index: int, column: str) -> str:
        values = (
            quote_name(column) if dtype == dtypes[column] else f"CAST(NULL AS {dtype})"
            for dtype in value_types
        )
        return f"{index}, {', '.join(values)}"

    stack_args = ", ".join(
        format_stack_row(index, column) for index, column in enumerate(columns)
    )
    unpivoted = df.selectExpr(
        *group_by,
        f"stack({len(columns)}, {stack_args}) AS (number, {', '.join(value_cols)})",
    )
    value_counts = unpivoted.groupBy(*group_by, "number", *value_cols).count()
    is_null = expr(" AND ".join(f"{value_col} IS NULL" for value_col in value_cols))
    return value_counts.groupBy(
        *group_by, lit(list(columns))[col("number")].alias("column_name")
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
    )
