"""Exact fixed-point aggregation of amounts and distances.

Summing doubles gives a result that depends on row order, and summing high-precision decimals is several
times slower than summing integers. Values are therefore summed as integer thousandths in a ``bigint``,
which holds totals up to nine quadrillion, and only the total is cast to decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from cabstand.functions import ColumnOrName, as_column
from cabstand.functions.casts import require_cast_sql
from cabstand.sqltext import quote_name

AMOUNT_TYPE = "decimal(18,3)"
TOTAL_TYPE = "decimal(38,3)"


def to_thousandths(column: str) -> Column:
    """Convert a numeric column to integer thousandths."""
    return expr(_to_thousandths_sql(column))


def to_amount(column: str) -> Column:
    """Convert to ``AMOUNT_TYPE``, rounding as the totals do. A plain cast goes via a string and is twice as slow."""
    return expr(to_amount_sql(column))


def to_amount_sql(column: str) -> str:
    cast_expr = f"try_cast(try_cast({_to_thousandths_sql(column)} AS decimal(18,0)) * 0.001BD AS {AMOUNT_TYPE})"
    return require_cast_sql(cast_expr, column, AMOUNT_TYPE)


def from_thousandths(thousandths: ColumnOrName) -> Column:
    """Convert integer thousandths to a decimal total."""
    return (as_column(thousandths) * expr("0.001BD")).cast(TOTAL_TYPE)


def exact_sum(column: str) -> Column:
    """Sum the non-null values to three decimal places, returning null if there are none."""
    return expr(f"CAST(sum({_to_thousandths_sql(column)}) * 0.001BD AS {TOTAL_TYPE})")


def exact_sum_or_zero(column: str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``, returning 0 if there are none."""
    thousandths = (
        to_thousandths(column) if where is None else when(where, to_thousandths(column))
    )
    return from_thousandths(coalesce(F.sum(thousandths), lit(0)))


def exact_mean(column: str) -> Column:
    """Return the exact sum divided by the non-null count as a double, or null if that count is zero."""
    return expr(
        f"try_divide(sum({_to_thousandths_sql(column)}) / 1000D, count({quote_name(column)}))"
    )


def _to_thousandths_sql(column: str) -> str:
    return f"CAST(rint(CAST({quote_name(column)} AS double) * 1000) AS bigint)"
