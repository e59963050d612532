"""Map codes to labels and normalize manually entered codes."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim, when

from cabstand.functions import ColumnOrName, as_column


def map_codes(
    code: ColumnOrName, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map each code to its label, using ``default`` for null or unmapped codes."""
    column = as_column(code)
    cases = [when(column == key, label) for key, label in labels.items()]
    return coalesce(*cases, lit(default).cast("string"))


def fill_default(column: ColumnOrName, default: object) -> Column:
    return coalesce(column, lit(default))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim spaces and uppercase ASCII letters, returning null if the result is empty.

    ``upper`` would also convert non-ASCII letters, which could merge distinct codes.
    """
    uppercased = translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)
    return nullif(uppercased, lit(""))
