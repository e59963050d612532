"""Safe SQL spellings of names and values, for DDL and for wide projections written as SQL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date


def quote_name(name: str) -> str:
    """A column or table name as an identifier; delivered headers may hold any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(day: date | None) -> str:
    return "NULL" if day is None else f"DATE'{day.isoformat()}'"


def schema_to_ddl(
    schema: Mapping[str, str], comments: Mapping[str, str] | None = None
) -> str:
    """Column definitions, as readers and ``CREATE TABLE`` take them."""
    notes = {
        name: f" COMMENT {quote_text(text)}" for name, text in (comments or {}).items()
    }
    return ", ".join(
        f"{quote_name(name)} {dtype}{notes.get(name, '')}"
        for name, dtype in schema.items()
    )


def properties(values: Mapping[str, str]) -> str:
    """The body of an ``OPTIONS`` or ``TBLPROPERTIES`` clause."""
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in values.items()
    )
