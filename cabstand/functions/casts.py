"""Type casts with explicit rules that behave the same with or without ANSI mode.

They take column names and are written as SQL because they are applied to every column of wide tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cabstand.sqltext import quote_name, quote_text

# Valid value formats in source files. Spark's built-in casts also accept padding, exponents,
# "NaN" and dates without a time, all of which indicate malformed data in a trip file.
INTEGER_PATTERN = r"-?[0-9]+(?:\.0)?"
NUMBER_PATTERN = r"-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Error message fragment that identifies a failed strict cast.
CAST_ERROR_MESSAGE = "does not fit"

# Casting a number with more than 308 digits to double overflows to infinity instead of failing.
_FINITE_LOOKAHEAD = r"(?!-?0*+[0-9]{309})"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_field(column: str, dtype: str) -> Column:
    """Parse a string column as ``dtype``, returning null for malformed or out-of-range values."""
    return F.expr(parse_field_sql(quote_name(column), dtype))


def parse_field_sql(expr: str, dtype: str) -> str:
    """Build the SQL equivalent of :func:`parse_field` for a SQL expression."""
    cast_expr = cast_valid_field_sql(expr, dtype)
    if dtype == "string":
        return cast_expr
    if dtype in _INTEGER_TYPES:
        return _when_matches_sql(expr, INTEGER_PATTERN, cast_expr)
    if dtype == "timestamp_ntz":
        return _when_matches_sql(expr, TIMESTAMP_PATTERN, cast_expr)
    if dtype == "double":
        return _when_matches_sql(expr, _FINITE_LOOKAHEAD + NUMBER_PATTERN, cast_expr)
    if dtype.startswith("decimal"):
        return _when_matches_sql(expr, NUMBER_PATTERN, cast_expr)
    raise ValueError(f"no text form is defined for {dtype}")


def cast_valid_field_sql(expr: str, dtype: str) -> str:
    """Build SQL that casts an already validated field to ``dtype``."""
    input_expr = f"substring_index({expr}, '.', 1)" if dtype in _INTEGER_TYPES else expr
    return f"try_cast({input_expr} AS {dtype})"


def lenient_cast(column: str, source: str, target: str) -> Column:
    """Cast a column from type ``source`` to ``target``, returning null for values that cannot be cast.

    Casts to integer types round rather than truncate: half away from zero for strings and decimals, half
    to even for floating-point values. Strings may be padded with spaces.
    """
    return F.expr(lenient_cast_sql(quote_name(column), source, target))


def strict_cast(column: str, source: str, target: str) -> Column:
    """Cast like :func:`lenient_cast`, but fail the job on a value that cannot be cast."""
    return F.expr(strict_cast_sql(column, source, target))


def strict_cast_sql(column: str, source: str, target: str) -> str:
    expr = quote_name(column)
    return (
        expr
        if source == target
        else require_cast_sql(lenient_cast_sql(expr, source, target), column, target)
    )


def require_cast(cast_expr: Column, column: str, target: str) -> Column:
    """Return ``cast_expr``, raising an error with the original value if a non-null ``column`` was cast to null."""
    return coalesce(cast_expr, F.expr(_cast_error_sql(column, target)))


def require_cast_sql(cast_expr: str, column: str, target: str) -> str:
    return f"coalesce({cast_expr}, {_cast_error_sql(column, target)})"


def _cast_error_sql(column: str, target: str) -> str:
    expr = quote_name(column)
    message = f"concat({quote_text(f'{column} {CAST_ERROR_MESSAGE} {target}: ')}, CAST({expr} AS string))"
    return f"IF({expr} IS NULL, NULL, raise_error({message}))"


def lenient_cast_sql(expr: str, source: str, target: str) -> str:
    if source == target:
        return expr
    if target in _INTEGER_TYPES:
        if source == "string":
            expr = _when_matches_sql(
                f"trim({expr})",
                NUMBER_PATTERN,
                f"try_cast(trim({expr}) AS decimal(38,0))",
            )
        elif source in ("float", "double"):
            expr = f"rint({expr})"
        elif source.startswith("decimal"):
            expr = f"round({expr})"
    return f"try_cast({expr} AS {target})"


def _when_matches_sql(expr: str, pattern: str, then_expr: str) -> str:
    return rf"CASE WHEN {expr} RLIKE r'^{pattern}\z' THEN {then_expr} END"
