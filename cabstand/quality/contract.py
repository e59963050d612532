"""Schema contracts: validate a table's column names and types before it is written."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabstand.operators.projection import conform_schema


class SchemaDifference(NamedTuple):
    """A schema mismatch for one column: ``missing``, ``unexpected`` or ``wrong_type``."""

    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None


class ContractError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""

    def __init__(self, differences: list[SchemaDifference]) -> None:
        super().__init__(
            "; ".join(f"{diff.column_name}: {diff.problem}" for diff in differences)
        )
        self.differences = differences


def check_contract(
    df: DataFrame, expected_schema: Mapping[str, str]
) -> list[SchemaDifference]:
    """Return the differences between the actual and expected schemas, without reading any data.

    Column order, case and nullability are ignored; precision and scale must match. A duplicate column name
    is reported as unexpected.
    """
    remaining = {name.lower(): dtype for name, dtype in expected_schema.items()}
    differences = []
    for column, actual in df.dtypes:
        name = column.lower()
        expected = remaining.pop(name, None)
        if expected != actual:
            differences.append(
                SchemaDifference(
                    name, "wrong_type" if expected else "unexpected", expected, actual
                )
            )
    return differences + [
        SchemaDifference(name, "missing", dtype, None)
        for name, dtype in remaining.items()
    ]


def enforce_contract(df: DataFrame, expected_schema: Mapping[str, str]) -> DataFrame:
    """Return ``df`` with the expected column order and case, or raise :class:`ContractError` on a mismatch."""
    differences = check_contract(df, expected_schema)
    if differences:
        raise ContractError(differences)
    return conform_schema(df, expected_schema)
