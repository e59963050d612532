"""Primary key validation: reject lookup tables with null or duplicate keys before a join can fan out trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cabstand.quality.checks import CheckFailedError

MAX_EXAMPLE_KEYS = 100


class PrimaryKeyError(CheckFailedError):
    """Raised when a primary key has null or duplicate values.

    ``null_keys`` counts rows with a null key, ``repeated_keys`` counts distinct duplicated keys, and
    ``examples`` lists the first duplicated keys in sort order.
    """

    def __init__(
        self, key: str, null_keys: int, repeated_keys: int, examples: list
    ) -> None:
        super().__init__(
            f"{key} is null in {null_keys} rows, and {repeated_keys} of its values repeat: {examples}"
        )
        self.null_keys = null_keys
        self.repeated_keys = repeated_keys
        self.examples = examples


def require_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Validate that ``key`` is unique and non-null, and return ``df``. Identical rows also count as duplicates."""
    violations = (
        df.groupBy(col(key).alias("key")).count().filter("key IS NULL OR count > 1")
    )
    null_count, duplicate_count = violations.agg(
        expr("coalesce(sum(IF(key IS NULL, count, 0)), 0)"), count("key")
    ).first()
    if null_count or duplicate_count:
        examples = [
            row.key for row in violations.dropna().orderBy("key").take(MAX_EXAMPLE_KEYS)
        ]
        raise PrimaryKeyError(key, null_count, duplicate_count, examples)
    return df
