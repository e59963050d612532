"""Validate each CSV line, loading valid lines and quarantining invalid ones with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv

from cabstand.functions.casts import cast_valid_field_sql, parse_field_sql
from cabstand.operators.projection import union_all
from cabstand.operators.sizing import broadcast_if_small
from cabstand.services import STANDARD_TYPES, Schema
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.csv_files import CSV_DIALECT, Header, count_fields, parse_header
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.inline import inline_table
from cabstand.sqltext import schema_to_ddl, quote_name

_LINE_KEY: Schema = {"line_id": "bigint", "file_name": "string"}
QUARANTINE_SCHEMA: Schema = {
    **_LINE_KEY,
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}


class LineCountMismatchError(RuntimeError):
    """Raised when a file's loaded and quarantined line counts do not add up to its source line count."""


@dataclass(frozen=True)
class QuarantineLoadResult:
    """The persisted output: parsed valid rows by service name, and quarantined lines from all services."""

    loaded: dict[str, DataFrame]
    quarantined: DataFrame


def validate_lines(lines: DataFrame, headers: dict[str, Header]) -> DataFrame:
    """Parse each line using its file's header and record any validation error.

    The result has the columns of all headers, a ``reason`` that is null for valid lines, and, for a
    ``bad_value``, the first ``column_name`` that failed to parse. Lines from files not in ``headers`` are
    dropped. All layouts are handled in one scan, without a shuffle.
    """
    schema = STANDARD_TYPES.schema(
        [name for header in headers.values() for name in header]
    )
    positional_schema = {
        f"f{position}": "string" for position in range(max(map(len, headers.values())))
    }
    dtypes = sorted(set(schema.values()))
    type_checks = " ".join(
        f"WHEN '{dtype}' THEN {parse_field_sql('field', dtype)} IS NOT NULL"
        for dtype in dtypes
    )
    invalid_flags = f"zip_with(_fields, _types, (field, dtype) -> field IS NOT NULL AND NOT CASE dtype {type_checks} END)"
    reason = (
        "CASE WHEN _count < size(_header) THEN 'too_few_fields' WHEN _count > size(_header) THEN 'too_many_fields' "
        "WHEN _first_unfit > 0 THEN 'bad_value' END"
    )
    cast_exprs = (
        f"{cast_valid_field_sql(f'get(_fields, _positions[{index}])', dtype)} AS {quote_name(name)}"
        for index, (name, dtype) in enumerate(schema.items())
    )
    return (
        lines.join(
            broadcast_if_small(
                _build_file_layouts(lines.sparkSession, headers, schema)
            ),
            "file_name",
        )
        .withColumns(
            {
                "_fields": from_csv(
                    "line_text", schema_to_ddl(positional_schema), CSV_DIALECT
                ),
                "_count": count_fields("line_text"),
            }
        )
        .withColumn("_fields", array("_fields.*"))
        .withColumn("_first_unfit", expr(f"int(array_position({invalid_flags}, true))"))
        .withColumn("reason", expr(reason))
        .withColumn(
            "column_name",
            expr("IF(reason = 'bad_value', element_at(_header, _first_unfit), NULL)"),
        )
        .selectExpr(*lines.columns, "reason", "column_name", *cast_exprs)
    )


def _build_file_layouts(
    spark: SparkSession, headers: dict[str, Header], schema: Schema
) -> DataFrame:
    """Return one row per file with its header, field types and the header position of each ``schema`` column."""
    rows = (
        (
            file_name,
            header,
            [schema[name] for name in header],
            [header.index(c) if c in header else None for c in schema],
        )
        for file_name, header in headers.items()
    )
    layout_schema = {
        "file_name": "string",
        "_header": "array<string>",
        "_types": "array<string>",
        "_positions": "array<int>",
    }
    return inline_table(spark, rows, layout_schema)


def load_with_quarantine(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame, output_dir: str
) -> QuarantineLoadResult:
    """Write valid lines to ``<service>_tripdata`` and invalid lines to ``quarantine``, then reconcile line counts.

    ``files`` lists each ``file_name`` with its ``service`` and ``header_line``. A single write partitions the lines
    by destination under ``output_dir``, which must not exist yet. Each partition is registered as an external table.
    """
    manifest = files.select("file_name", "service", "header_line").collect()
    headers = {
        file.file_name: parse_header(file.header_line.lower()) for file in manifest
    }
    schemas = {"quarantine": QUARANTINE_SCHEMA}
    for file in manifest:
        schemas.setdefault(file.service, dict(_LINE_KEY)).update(
            STANDARD_TYPES.schema(headers[file.file_name])
        )

    validated = validate_lines(lines, headers).join(
        broadcast_if_small(files.select("file_name", "service")), "file_name"
    )
    routed = validated.withColumns(
        {
            "destination": expr("IF(reason IS NULL, service, 'quarantine')"),
            "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
        }
    )
    routed.write.partitionBy("destination").parquet(output_dir)

    def register_table(destination: str, table_name: str) -> DataFrame:
        location = f"{output_dir}/destination={destination}"
        FileSystem(warehouse.spark).make_folder(location)
        return warehouse.external_parquet_table(
            table_name, schemas[destination], location
        )

    loaded = {
        service: register_table(service, f"{service}_tripdata")
        for service in schemas
        if service != "quarantine"
    }
    result = QuarantineLoadResult(loaded, register_table("quarantine", "quarantine"))
    reconcile_line_counts(
        lines.join(broadcast_if_small(files), "file_name", "left_semi"), result
    )
    return result


def reconcile_line_counts(lines: DataFrame, result: QuarantineLoadResult) -> None:
    """Raise :class:`LineCountMismatchError` if any file's stored line count differs from its source line count."""
    stored = (
        df.selectExpr("file_name", "-1 AS n")
        for df in (*result.loaded.values(), result.quarantined)
    )
    count_diffs = (
        union_all([lines.selectExpr("file_name", "1 AS n"), *stored])
        .groupBy("file_name")
        .sum("n")
    )
    if mismatches := dict(count_diffs.filter("`sum(n)` != 0").collect()):
        raise LineCountMismatchError(
            f"lines neither loaded nor quarantined, per file: {mismatches}"
        )
