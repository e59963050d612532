"""Infer each CSV file's column types from all of its values to detect schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bit_and, col, expr, lit, posexplode, when

from cabstand.functions.casts import parse_field
from cabstand.operators.projection import union_all
from cabstand.services import ALL_SERVICES
from cabstand.sources.csv_files import scan_typed_csv, read_headers, scan_by_position
from cabstand.sources.inline import inline_table
from cabstand.sources.monthly_files import MonthlyFile

# Bit flags for the types a value can be parsed as. A column's mask is the bitwise AND of its values' masks.
_BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4


def infer_column_types(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Return one row per file and header column: ``file_name``, ``ordinal``, ``column_name``, ``inferred_type``.

    The type is the first of bigint, double and timestamp that all non-null values parse as, otherwise string.
    All files are processed in one pass, whereas Spark's schema inference would need one pass per file.
    """
    headers = read_headers(spark, files)
    header_columns = inline_table(
        spark,
        [
            (file.name, ordinal, name)
            for file, header in headers.items()
            for ordinal, name in enumerate(header, 1)
        ],
        {"file_name": "string", "ordinal": "int", "column_name": "string"},
    )
    if not any(headers.values()):
        return header_columns.withColumn("inferred_type", lit("string"))

    def explode_fields(service_files: list[MonthlyFile]) -> DataFrame:
        columns = (
            max((headers[file] for file in service_files), key=len)
            or service_files[0].service.columns
        )
        lines = scan_by_position(spark, service_files, columns)
        return lines.select(
            "file_name", posexplode(array(*(lines[i] for i in range(len(columns)))))
        )

    files_by_service = (
        [file for file in files if file.service == service] for service in ALL_SERVICES
    )
    fields = union_all(
        explode_fields(group) for group in files_by_service if group
    ).filter("col IS NOT NULL")
    type_mask = (
        when(
            ~col("col").contains(".") & parse_field("col", "bigint").isNotNull(),
            _BIGINT | _DOUBLE,
        )
        .when(parse_field("col", "double").isNotNull(), _DOUBLE)
        .when(parse_field("col", "timestamp_ntz").isNotNull(), _TIMESTAMP)
        .otherwise(0)
    )
    column_masks = fields.groupBy("file_name", expr("pos + 1 AS ordinal")).agg(
        bit_and(type_mask).alias("fits")
    )
    inferred_type = expr(
        f"CASE WHEN fits & {_BIGINT} > 0 THEN 'bigint' WHEN fits & {_DOUBLE} > 0 THEN 'double' "
        f"WHEN fits & {_TIMESTAMP} > 0 THEN 'timestamp' ELSE 'string' END"
    )
    return (
        header_columns.join(column_masks, ["file_name", "ordinal"], "left")
        .withColumn("inferred_type", inferred_type)
        .drop("fits")
    )


def csv_inferred_scan(spark: SparkSession, file: MonthlyFile) -> DataFrame:
    """Read a CSV file with an inferred schema, using ``timestamp_ntz`` for timestamps."""
    columns = infer_column_types(spark, [file]).orderBy("ordinal").collect()
    schema = {
        row.column_name.lower(): row.inferred_type.replace("timestamp", "timestamp_ntz")
        for row in columns
    }
    return scan_typed_csv(spark, [file], schema)
