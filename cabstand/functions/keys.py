"""Surrogate keys and row hashes. Trips have no primary key, so each load hashes their identifying columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    md5,
    rtrim,
    unhex,
    when,
)

from cabstand.functions import ColumnOrName, as_column
from cabstand.sqltext import quote_name


def surrogate_key(
    columns: Sequence[ColumnOrName], null_placeholder: str | None = None
) -> Column:
    """Return the hex MD5 of the values joined by ``|``.

    By default, a null in any column gives the MD5 of the empty string, so all such rows collide on one
    non-null key. Pass ``null_placeholder`` to distinguish them, which is required for upsert keys.
    """
    parts = _cast_to_strings(columns)
    if null_placeholder is not None:
        parts = [coalesce(part, lit(null_placeholder)) for part in parts]
    separator = lit("|")
    delimited_parts = [expr for part in parts for expr in (separator, part)][1:]
    return md5(coalesce(concat(*delimited_parts), lit("")))


def row_hash_hex(columns: Sequence[ColumnOrName], separator: str = "") -> Column:
    """Return the hex MD5 of the values, treating nulls as empty strings.

    Without a ``separator``, different rows can collide: zones 1 and 23 hash the same as 12 and 3.
    """
    empty = lit("")
    return md5(
        concat_ws(
            separator, *(coalesce(part, empty) for part in _cast_to_strings(columns))
        )
    )


def row_hash_binary(columns: Sequence[ColumnOrName], separator: str = "") -> Column:
    """Return the :func:`row_hash_hex` digest as 16 bytes, which halves its storage and shuffle size."""
    return unhex(row_hash_hex(columns, separator))


def normalize_number(column: ColumnOrName) -> Column:
    """Strip redundant zeros and signs from a numeric string, without rounding, so ``70.00`` and ``70`` hash alike."""
    text = as_column(column)
    trimmed = when(
        text.contains("."), rtrim(rtrim(text, lit("0")), lit("."))
    ).otherwise(text)
    digits = ltrim(trimmed, lit("-0"))
    sign = when(text.startswith("-"), "-").otherwise("")
    leading_zero = when(digits.startswith("."), "0").otherwise("")
    return when(digits == "", "0").otherwise(concat(sign, leading_zero, digits))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it is sensitive to the position of nulls."""
    parts = (f"{name}, {name} IS NULL" for name in map(quote_name, columns))
    return F.expr(f"xxhash64({', '.join(parts)})")


def _cast_to_strings(columns: Sequence[ColumnOrName]) -> list[Column]:
    return [as_column(column).cast("string") for column in columns]
