"""Parquet readers that handle schema drift between sources."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.operators.projection import conform_schema, union_all
from cabstand.services import Schema
from cabstand.session import map_concurrently
from cabstand.sources.monthly_files import (
    MonthlyFile,
    NoReadableFilesError,
    source_period,
)
from cabstand.sources.trips import standardize_trips

log = logging.getLogger(__name__)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")
# Spark error classes for an empty or non-Parquet source. Other errors do not indicate an unreadable file.
_UNREADABLE_FILE_ERRORS = ("UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER")
_SCHEMA_DRIFT_ERRORS = ("CANNOT_MERGE_SCHEMAS", "COLUMN_ALREADY_EXISTS")


def common_type(dtypes: Collection[str]) -> str:
    """Return a common type, widening mixed types to the widest integer, else double, else string."""
    if len(set(dtypes)) == 1:
        return next(iter(dtypes))
    if all(dtype in _INTEGER_TYPES for dtype in dtypes):
        return max(dtypes, key=_INTEGER_TYPES.index)
    return (
        "double"
        if all(dtype.partition("(")[0] in _NUMERIC_TYPES for dtype in dtypes)
        else "string"
    )


def common_schema(schemas: Collection[StructType]) -> Schema:
    """Merge the schemas, lowercasing column names and widening each column to its common type."""
    dtypes_by_column = defaultdict(set)
    for schema in schemas:
        for field in schema:
            dtypes_by_column[field.name.lower()].add(field.dataType.simpleString())
    return {name: common_type(dtypes) for name, dtypes in dtypes_by_column.items()}


def parquet_union_by_name(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Union Parquet files or directories by name, allowing missing columns and differing order, case and type.

    Spark's ``mergeSchema`` fails on conflicting types such as integer and double, so it is only used within
    a source. Sources with identical schemas share a scan, which is then cast to the common schema.
    """
    paths_by_schema = defaultdict(list)
    schemas = map_concurrently(
        spark,
        lambda source: spark.read.parquet(source, mergeSchema=True).schema,
        sources,
    )
    for source, schema in zip(sources, schemas):
        paths_by_schema[schema].append(source)
    target_schema = common_schema(paths_by_schema)
    return union_all(
        conform_schema(spark.read.schema(source_schema).parquet(*paths), target_schema)
        for source_schema, paths in paths_by_schema.items()
    )


def read_monthly_trips(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read monthly Parquet files into the standard trip schema.

    Unreadable files are logged and skipped. Raises ``NoReadableFilesError`` if none can be read.
    """
    files_by_service = defaultdict(list)
    scan_groups = defaultdict(list)
    for file in files:
        files_by_service[file.service].append(file)
    for schemas in map_concurrently(
        spark, lambda group: _read_file_schemas(spark, group), files_by_service.values()
    ):
        for file, schema in schemas.items():
            scan_groups[file.service, schema].append(file.path)
    if not scan_groups:
        raise NoReadableFilesError("none of the requested monthly files could be read")
    file_month = source_period().cast("date")
    return union_all(
        standardize_trips(
            spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("file_month", file_month),
            service,
        )
        for (service, schema), paths in scan_groups.items()
    )


def _read_file_schemas(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[MonthlyFile, StructType]:
    """Return a schema per readable file. Reads all footers in one job, bisecting on schema conflicts or corruption."""
    try:
        return dict.fromkeys(
            files,
            spark.read.parquet(*(file.path for file in files), mergeSchema=True).schema,
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(
            error_class in str(error)
            for error_class in _UNREADABLE_FILE_ERRORS
            + (_SCHEMA_DRIFT_ERRORS if len(files) > 1 else ())
        ):
            raise
    if len(files) == 1:
        log.warning("skipping unreadable file: %s", files[0].name)
        return {}
    midpoint = len(files) // 2
    return _read_file_schemas(spark, files[:midpoint]) | _read_file_schemas(
        spark, files[midpoint:]
    )
