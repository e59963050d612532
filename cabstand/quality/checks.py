"""Data quality checks. Each check can list its violations, and failures can be counted for many checks at once."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cabstand.functions.clock import in_time_window
from cabstand.operators.dedupe import repeated_keys
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import anti_join_on_keys
from cabstand.operators.projection import project_rename, union_all
from cabstand.periods import TimeWindow

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails when ``fails`` is true and passes when it is false or null."""

    name: str
    column: str
    fails: Column

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails)

    def only_where(self, condition: Column) -> RowCheck:
        """Return this check restricted to rows matching ``condition``; all other rows pass."""
        return RowCheck(self.name, self.column, condition & self.fails)


@dataclass(frozen=True)
class ValueCheck:
    """A value-level check. ``violations`` returns each failing value with its row count as ``n_records``.

    The failure count is the number of failing values, or their total row count if ``counts_rows`` is set.
    """

    name: str
    column: str
    violations: Callable[[DataFrame], DataFrame]
    counts_rows: bool = False


Check = RowCheck | ValueCheck
# Maps each table name to its DataFrame and checks.
Suites = Mapping[str, tuple[DataFrame, Sequence[Check]]]


class CheckFailedError(RuntimeError):
    """Raised when a table fails required checks."""


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, isnull(column))


def non_negative(column: str) -> RowCheck:
    return RowCheck("non_negative", column, col(column) < 0)


def positive(column: str) -> RowCheck:
    return RowCheck("positive", column, col(column) <= 0)


def date_range(column: str, window: TimeWindow) -> RowCheck:
    return RowCheck("date_range", column, ~in_time_window(column, window))


def time_order(start: str, end: str) -> RowCheck:
    """Check that ``end`` is not before ``start``."""
    return RowCheck("time_order", end, col(end) < col(start))


def holds(name: str, column: str, condition: Column | str) -> RowCheck:
    """Build a custom check that fails where ``condition`` (a Column or SQL expression) is false."""
    return RowCheck(
        name, column, ~(expr(condition) if isinstance(condition, str) else condition)
    )


def unique(column: str) -> ValueCheck:
    """Check uniqueness, counting one failure per duplicated non-null value."""
    return ValueCheck(
        "unique",
        column,
        lambda df: repeated_keys(filter_not_null(df, column), [column]),
    )


def unique_combination(*columns: str) -> ValueCheck:
    """Check composite key uniqueness, counting one failure per duplicated key. Nulls compare as equal."""
    return ValueCheck(
        "unique_combination", ", ".join(columns), lambda df: repeated_keys(df, columns)
    )


def accepted_values(column: str, values: Collection[object]) -> ValueCheck:
    """Check for non-null values not in ``values``, counting each once. Strings must match exactly."""

    def find_violations(df: DataFrame) -> DataFrame:
        return _count_values(df.filter(~col(column).isin(*values)), column)

    return ValueCheck("accepted_values", column, find_violations)


def relationship_check(column: str, parent: DataFrame, key: str) -> ValueCheck:
    """Check referential integrity: a row fails if its non-null value has no matching ``key`` in ``parent``.

    Row counts are aggregated before the join.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        value_counts = _count_values(filter_not_null(df, column), column)
        return anti_join_on_keys(
            value_counts, project_rename(parent, {key: column}), [column]
        )

    return ValueCheck("relationships", column, find_violations, counts_rows=True)


def get_failing_rows(
    df: DataFrame, checks: Sequence[RowCheck], value_type: str = "string"
) -> DataFrame:
    """Return each row once per failed check, in a single pass.

    Adds ``check_name``, ``column_name`` and ``bad_value`` (the checked column cast to ``value_type``).
    """
    failure_structs = [
        when(
            check.fails,
            struct(
                *_check_label_columns(check),
                col(check.column).cast(value_type).alias("bad_value"),
            ),
        )
        for check in checks
    ]
    any_failed = reduce(operator.or_, (check.fails for check in checks))
    return (
        df.filter(any_failed)
        .select("*", inline(array(*failure_structs)))
        .filter("check_name IS NOT NULL")
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``column_name``, ``failures`` and ``passed``.

    All row checks share one scan; each value check reads only its own columns.
    """
    results = [
        _count_violations(df, check)
        for check in checks
        if isinstance(check, ValueCheck)
    ]
    counts = [
        struct(*_check_label_columns(check), count_if(check.fails).alias("failures"))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    if counts:
        results.insert(
            0, df.agg(array(*counts).alias("counts")).select(inline("counts"))
        )
    return union_all(results).withColumn("passed", col("failures") == 0)


def run_suites(suites: Suites) -> DataFrame:
    """Union the :func:`run_checks` results for several tables, adding a ``table_name`` column."""
    return union_all(
        run_checks(df, checks).select(lit(name).alias("table_name"), "*")
        for name, (df, checks) in suites.items()
    )


def report_checks(suites: Suites, required: bool = False) -> list[Row]:
    """Run the suites in one job, then log and return the results.

    Failing rows are never dropped. Failures raise :class:`CheckFailedError` only if ``required`` is set.
    """
    results = run_suites(suites).collect()
    failures = [
        f"{row.table_name}: {row.check_name}({row.column_name}) has {row.failures} failures"
        for row in results
        if not row.passed
    ]
    log.info(
        "%d of %d checks passed on %s",
        len(results) - len(failures),
        len(results),
        ", ".join(suites),
    )
    if failures and required:
        raise CheckFailedError("; ".join(failures))
    for failure in failures:
        log.warning(failure)
    return results


def _check_label_columns(check: Check) -> list[Column]:
    return [lit(check.name).alias("check_name"), lit(check.column).alias("column_name")]


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))


def _count_violations(df: DataFrame, check: ValueCheck) -> DataFrame:
    failure_count = expr(
        "coalesce(sum(n_records), 0)" if check.counts_rows else "count(*)"
    )
    return check.violations(df).agg(
        *_check_label_columns(check), failure_count.alias("failures")
    )
