"""Small DataFrames built from literal rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from cabstand.sqltext import schema_to_ddl


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from literals embedded in the query plan, so reading it starts no Python workers."""
    records_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(
        lit(records_json),
        f"array<struct<{schema_to_ddl(schema)}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
