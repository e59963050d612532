"""Table partitioning by the day or month of a time column."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from cabstand.functions.clock import month_start, on_days, to_day
from cabstand.functions.keys import fingerprint
from cabstand.operators.filters import filter_time_window
from cabstand.operators.joins import join_on_keys
from cabstand.operators.sizing import assign_tasks, fits_in_one_task
from cabstand.periods import TimeWindow
from cabstand.sources.inline import inline_table
from cabstand.sqltext import date_literal

# The first day of a partition's period, or None for the null partition.
Period = date | None
Grain = Literal["day", "month"]

# A partition is hot if it needs more than this fraction of the tasks assigned to large partitions.
_HOT_PARTITION_FRACTION = 0.2


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme in which ``column`` holds the day or month of the ``source`` column.

    Spark prunes partitions only on the partition column itself, so this class also builds the partition
    filters that correspond to a filter on ``source``.
    """

    column: str
    source: str
    grain: Grain

    def period(self, time_col: str | None = None) -> Column:
        """Truncate ``time_col`` (default: ``source``) to the partition grain."""
        truncate = to_day if self.grain == "day" else month_start
        return truncate(time_col or self.source)

    def with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.period())

    def each_period(self, *time_cols: str) -> Column:
        """Return the partition column, exploded to one row per time column (default: ``source``)."""
        return explode(
            array(*(self.period(name) for name in time_cols or (self.source,)))
        ).alias(self.column)

    def sizes_by(self, df: DataFrame, *time_cols: str) -> Counter[Period]:
        """Count the values of ``time_cols`` (default: ``source``) per period.

        The collected result is bounded by the number of calendar periods.
        """
        return self.sizes_of(df.select(self.each_period(*time_cols)))

    def periods_of(self, df: DataFrame) -> set[Period]:
        return set(self.sizes_by(df))

    def sizes_of(self, df: DataFrame) -> Counter[Period]:
        """Count rows per period. Reads only the time column, or no data columns for a stored table."""
        period = col(self.column) if self.column in df.columns else self.period()
        return Counter(dict(df.groupBy(period).count().collect()))

    def gather(
        self,
        df: DataFrame,
        task_counts: Mapping[Period, int],
        sizes: Mapping[Period, int] | None = None,
    ) -> DataFrame:
        """Add the partition column and repartition each period into its ``task_counts`` tasks (default: one).

        Periods are packed into tasks by ``sizes``, so a larger write gets more tasks rather than larger ones.
        Hash partitioning can send several periods to one task, so only small writes and unlisted periods use it.
        """
        spark, sizes = df.sparkSession, sizes or {}
        df = self.with_period(df)
        cores = spark.sparkContext.defaultParallelism
        split_counts = [count for count in task_counts.values() if count > 1]
        if not split_counts and fits_in_one_task(sizes):
            return df.repartition(
                max(cores, min(len(task_counts), 2 * cores)), self.column
            )
        task_ranges = assign_tasks(spark, task_counts, sizes)
        num_tasks = max(task_range.stop for task_range in task_ranges.values())
        routing_rows = [
            (period, task_range.start, len(task_range))
            for period, task_range in task_ranges.items()
        ]
        routing_df = inline_table(
            spark,
            routing_rows,
            {self.column: "date", "_first": "int", "_slices": "int"},
        )
        round_robin = fits_in_one_task(sizes) and max(
            split_counts
        ) > _HOT_PARTITION_FRACTION * sum(split_counts)
        salted_df = (
            self._salted(df, round_robin)
            if split_counts
            else df.withColumn("_salt", lit(0))
        )
        task_id = coalesce(
            col("_first") + pmod("_salt", "_slices"),
            pmod(F.hash(self.column), num_tasks),
        )
        routed_df = join_on_keys(
            salted_df, routing_df, [self.column], "left"
        ).withColumn("_task", task_id.cast("int"))
        return (
            routed_df.drop("_salt", "_first", "_slices")
            .repartitionById(num_tasks, "_task")
            .drop("_task")
        )

    def among(self, periods: Collection[Period]) -> Column:
        """Build a predicate that matches exactly the given partitions."""
        predicate = on_days(self.column, [day for day in periods if day])
        return predicate | isnull(self.column) if None in periods else predicate

    def bounds(self, window: TimeWindow) -> tuple[date, date]:
        """Return inclusive bounds on the start date of any period that overlaps the window."""
        first_day = (
            window.first_day if self.grain == "day" else window.first_day.replace(day=1)
        )
        return first_day, window.last_day

    def restrict(self, df: DataFrame, window: TimeWindow) -> DataFrame:
        """Filter to rows whose ``source`` is in the window, pruning partitions if ``df`` has the partition column."""
        if self.column in df.columns:
            first_day, last_day = self.bounds(window)
            df = df.filter(
                f"{self.column} BETWEEN {date_literal(first_day)} AND {date_literal(last_day)}"
            )
        return filter_time_window(df, self.source, window)

    def _salted(self, df: DataFrame, round_robin: bool) -> DataFrame:
        """Add a deterministic ``_salt`` column that, unlike a random salt, is stable across task retries.

        Hashing the row values and Spark partition ID distributes everything except duplicates within one task.
        ``round_robin`` distributes those too, but needs a sort to make the row order deterministic. In a large
        write, that sort would buffer at least as many rows in one task as it offloads from another.
        """
        if not round_robin:
            return df.withColumn(
                "_salt", F.hash(fingerprint(df.columns), spark_partition_id())
            )
        sorted_df = df.sortWithinPartitions(fingerprint(df.columns))
        return sorted_df.withColumn("_salt", monotonically_increasing_id())


def by_pickup_date(pickup_col: str = "pickup_datetime") -> Partitioning:
    return Partitioning("pickup_date", pickup_col, "day")


def by_pickup_month(pickup_col: str = "pickup_datetime") -> Partitioning:
    return Partitioning("pickup_month", pickup_col, "month")
