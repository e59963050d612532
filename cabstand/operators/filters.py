"""Row filters that support predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.functions.clock import in_time_window
from cabstand.periods import TimeWindow
from cabstand.sqltext import quote_name


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this can use Parquet statistics."""
    return df.filter(
        " AND ".join(f"{quote_name(column)} IS NOT NULL" for column in columns)
    )


def filter_time_window(df: DataFrame, column: str, window: TimeWindow) -> DataFrame:
    """Keep rows whose timestamp is in the window. Use ``TimeWindow.days`` for a range of whole days."""
    return df.filter(in_time_window(column, window))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    return df.filter(col(column) == value)
