"""Projection, schema alignment and union helpers. None of these cause a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cabstand.functions.casts import (
    lenient_cast,
    require_cast,
    parse_field,
    strict_cast,
)
from cabstand.sqltext import quote_name


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in the order given."""
    return df.selectExpr(
        *(
            f"{quote_name(old)} AS {quote_name(new)}"
            for old, new in column_mapping.items()
        )
    )


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or replace columns with literal values."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def add_extracted_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the load timestamp as ``extracted_at``. It is a literal, so it stays the same across evaluations."""
    return add_constants(df, {"extracted_at": now or datetime.now(timezone.utc)})


def conform_schema(
    df: DataFrame, schema: Mapping[str, str], lenient: Collection[str] = ()
) -> DataFrame:
    """Conform ``df`` to exactly the columns in ``schema``, matching names case-insensitively.

    Missing columns are null. A value that cannot be cast fails the job, or becomes null in a ``lenient`` column.
    """
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def conform_column(name: str, target_type: str) -> Column:
        if name.lower() not in source_columns:
            return expr(f"CAST(NULL AS {target_type}) AS {quote_name(name)}")
        column, source_type = source_columns[name.lower()]
        if source_type == target_type:
            return expr(f"{quote_name(column)} AS {quote_name(name)}")
        cast = lenient_cast if name in lenient else strict_cast
        return cast(column, source_type, target_type).alias(name)

    return df.select(
        *(conform_column(name, target_type) for name, target_type in schema.items())
    )


def parse_fields(
    df: DataFrame, schema: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Parse string columns into the types in ``schema``, adding missing columns as nulls.

    A value that cannot be parsed becomes null, or fails the job if ``strict`` is set.
    """
    existing_columns = set(df.columns)

    def parse_column(name: str, dtype: str) -> Column:
        if name not in existing_columns:
            return expr(f"CAST(NULL AS {dtype})")
        value = parse_field(name, dtype)
        return require_cast(value, name, dtype) if strict else value

    return df.withColumns(
        {name: parse_column(name, dtype) for name, dtype in schema.items()}
    )


def parse_and_flag(
    df: DataFrame, schema: Mapping[str, str], flag_col: str
) -> DataFrame:
    """Parse string columns with :func:`parse_fields`, setting ``flag_col`` where any field failed to parse."""
    non_null_count_sql = " + ".join(
        f"int({quote_name(name)} IS NOT NULL)" for name in schema
    )
    parsed = parse_fields(df.withColumn("_fields", expr(non_null_count_sql)), schema)
    return parsed.withColumn(flag_col, expr(f"{non_null_count_sql} < _fields")).drop(
        "_fields"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
