"""Overwrite a published table from CSV files, leaving it unchanged on failure."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cabstand.functions.casts import CAST_ERROR_MESSAGE
from cabstand.operators.projection import parse_fields
from cabstand.quality.primary_key import require_primary_key
from cabstand.services import STANDARD_TYPES
from cabstand.sinks.table import Table
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.csv_files import read_headers, scan_by_name
from cabstand.sources.dataset import seed_lookup
from cabstand.sources.monthly_files import MonthlyFile

log = logging.getLogger(__name__)


def rebuild_from_files(table: Table, files: Sequence[MonthlyFile]) -> bool:
    """Overwrite a table with all rows from one service's files and return whether the rebuild succeeded.

    Standard columns are matched by header name, and rate codes remain strings. A cast error is
    logged and fails the rebuild, leaving the existing table unchanged.
    """
    lines = scan_by_name(table.spark, read_headers(table.spark, files))
    schema = dict(STANDARD_TYPES.schema(files[0].service.columns))
    if "ratecodeid" in schema:
        schema["ratecodeid"] = "string"
    try:
        table.replace(parse_fields(lines, schema, strict=True).select(*schema))
    except (PySparkException, Py4JJavaError) as error:
        if not (
            cast_error_match := re.search(
                rf"\w+ {CAST_ERROR_MESSAGE} .{{0,200}}", str(error)
            )
        ):
            raise
        log.error("kept the previous %s: %s", table.name, cast_error_match[0])
        return False
    return True


def load_lookup(
    warehouse: Warehouse,
    path: str,
    table_name: str,
    key: str,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a lookup table from a CSV file, failing if ``key`` has null or duplicate values."""
    lookup_df = seed_lookup(warehouse.spark, path, table_name, null_markers)
    return warehouse.table(table_name).replace(require_primary_key(lookup_df, key))
