"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabstand.functions.codes import fill_default
from cabstand.operators.projection import project_rename
from cabstand.operators.sizing import broadcast_if_small
from cabstand.sqltext import quote_name


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join a lookup table that has one row per key. Its columns are null for unmatched rows."""
    return df.join(broadcast_if_small(lookup), on, "left")


def lookup_join_default(
    df: DataFrame, lookup: DataFrame, on: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join a lookup table and fall back to ``defaults``, which must include a default for the join key.

    A null key is looked up as the default key. An unmatched key is replaced with the default key and
    gets the default attributes.
    """
    keyed = df.withColumn("_code", fill_default(on, defaults[on])).drop(on)
    joined = keyed.join(
        broadcast_if_small(lookup), col("_code") == col(on), "left"
    ).drop("_code")
    return joined.withColumns(
        {name: fill_default(name, value) for name, value in defaults.items()}
    )


def role_playing_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    roles: Sequence[str],
) -> DataFrame:
    """Left join a dimension once per role on ``<role>_<key>``, adding ``<role>_<attribute>`` columns."""
    for role in roles:
        role_dimension = project_rename(
            dimension, {name: f"{role}_{name}" for name in (key, *attributes)}
        )
        df = lookup_join(df, role_dimension, f"{role}_{key}")
    return df


def filter_by_lookup(
    df: DataFrame, columns: Sequence[str], lookup: DataFrame, key: str
) -> DataFrame:
    """Keep rows where each of ``columns`` matches a key in the lookup table."""
    for column in columns:
        df = df.join(
            broadcast_if_small(project_rename(lookup, {key: column})),
            column,
            "left_semi",
        )
    return df


def join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a table that has one row per key, using null-safe equality.

    The null-safe join keys differ from the columns ``other`` was grouped by, so both sides feed the join
    directly from a shuffle. Adaptive query execution needs that plan shape to split a skewed key in ``df``
    across tasks.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_name(key)} <=> {quote_name(alias)}" for key, alias in aliases.items()
    )
    right = broadcast_if_small(other.withColumnsRenamed(aliases))
    return df.join(right, expr(condition), how).drop(*aliases.values())


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is not in ``other``, anti-joining only its distinct keys to limit data movement."""
    return join_on_keys(df, other.select(*keys).distinct(), keys, "left_anti")


def with_keys_of(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``other``, semi-joining only its distinct keys to limit data movement."""
    return join_on_keys(df, other.select(*keys).distinct(), keys, "left_semi")
