"""Readers for monthly CSV files.

Fields are always read as strings and cast afterwards. Spark's reader can only fail on a malformed value or
suppress it, whereas each load has its own policy: reject the file, quarantine the line, or keep it with a null.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    contains,
    expr,
    lit,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cabstand.functions import ColumnOrName
from cabstand.functions.casts import parse_field_sql
from cabstand.operators.projection import parse_fields, union_all
from cabstand.services import Service
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.monthly_files import (
    MonthlyFile,
    NoReadableFilesError,
    source_file_name,
    source_period,
)
from cabstand.sqltext import schema_to_ddl, quote_name, quote_text

Header = tuple[str, ...]

# Quotes inside a quoted field are escaped by doubling; a backslash is a literal character. The parser fails the
# whole job on a line with more than maxColumns fields, so the limit is set high to tolerate malformed lines.
CSV_DIALECT = {"quote": '"', "escape": '"', "maxColumns": "100000"}
# Read each line after a part file's header as a single field; the separator and quote are code points that
# never occur in text. Multi-line mode is required for the reader to keep lines that contain only spaces.
LINE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "sep": "\ufdd0",
    "quote": "\ufdd1",
    "recursiveFileLookup": "true",
}
LINE_SQL = r"trim(TRAILING '\r' FROM line)"

# Lineage columns that a scan adds to identify each line's source file.
SOURCE_METADATA_COLUMNS = ("service", "file_name", "file_month")

# Files up to this size are read by a single task. Larger uncompressed files are read in splits. Gzip is not
# splittable, so the lines of larger gzipped files are rebalanced before further processing.
LARGE_FILE_BYTES = 256 * 1024 * 1024


def parse_header(line: str) -> Header:
    """Parse a header line into column names, preserving their spelling and case."""
    return tuple(next(csv.reader([line.removeprefix("\ufeff")])))


def read_headers(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[MonthlyFile, Header]:
    """Return each file's header, reading only its first line."""
    fs = FileSystem(spark)
    return {file: parse_header(fs.first_line(file.path)) for file in files}


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in a line: the number of commas outside quoted fields, plus one."""
    without_quoted_fields = regexp_replace(line, r'(?<![^,])"(?:[^"]++|"")*+"', "")
    stripped_line = when(contains(line, lit('"')), without_quoted_fields)
    return size(split(coalesce(stripped_line, line), ","))


def fields_sql(line_expr: str, columns: Sequence[str]) -> str:
    """Build SQL that parses a line into a struct of string fields, mapped to ``columns`` by position."""
    options = ", ".join(
        quote_text(text) for option in CSV_DIALECT.items() for text in option
    )
    return f"from_csv({line_expr}, {quote_text(schema_to_ddl(dict.fromkeys(columns, 'string')))}, map({options}))"


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read non-empty lines into a ``line`` column, skipping the leading header of each file or part."""
    return (
        reader.options(**LINE_OPTIONS)
        .schema("line string")
        .csv(paths)
        .selectExpr(f"{LINE_SQL} AS line")
    )


def scan_line_ranges(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of :func:`scan_lines` as two splittable scans: non-blank lines and blank lines.

    The CSV reader handles the header correctly across splits but skips blank lines, which the text reader keeps.
    """
    non_blank_df = spark.read.options(**LINE_OPTIONS).csv(
        paths, "line string", multiLine=False
    )
    all_lines_df = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "value AS line"
    )
    return non_blank_df, all_lines_df.filter(r"line RLIKE r'^[\x00-\x20]+\z'")


def split_lines(
    lines: DataFrame, columns: Sequence[str], counted: bool = False
) -> DataFrame:
    """Replace ``line`` with its string fields, mapped to ``columns`` by position.

    Extra fields are dropped; missing and empty ones are null. If ``counted`` is set, add a
    ``field_count`` column with the number of fields in the original line.
    """
    if counted:
        lines = lines.withColumn("field_count", count_fields("line"))
    passthrough_cols = (quote_name(name) for name in lines.columns if name != "line")
    return lines.withColumn("line", expr(fields_sql("line", columns))).select(
        "line.*", *passthrough_cols
    )


def scan_fields(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    columns: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    return split_lines(scan_lines(reader, paths), columns, counted)


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    return [name.lower() for name in parse_header(FileSystem(spark).first_line(path))]


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file as string columns, using its lowercased header names."""
    return scan_fields(spark.read, path, read_header_names(spark, path))


def add_source_file(lines: DataFrame, service: Service) -> DataFrame:
    """Add ``SOURCE_METADATA_COLUMNS`` to a scan of one service's source files."""
    metadata_exprs = (
        lit(service.name),
        source_file_name(service),
        source_period().cast("date"),
    )
    return lines.withColumns(dict(zip(SOURCE_METADATA_COLUMNS, metadata_exprs)))


def scan_by_position(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    columns: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Read one service's files by column position, ignoring their headers, and add ``SOURCE_METADATA_COLUMNS``."""
    large_files = [file for file in files if file.size > LARGE_FILE_BYTES]
    add_metadata = partial(add_source_file, service=files[0].service)
    scans = []
    if paths := [file.path for file in files if file not in large_files]:
        scans.append(add_metadata(scan_lines(spark.read, paths)))
    if paths := [file.path for file in large_files if file.path.endswith(".gz")]:
        scans.append(add_metadata(scan_lines(spark.read, paths)).hint("rebalance"))
    if paths := [file.path for file in large_files if not file.path.endswith(".gz")]:
        scans += map(add_metadata, scan_line_ranges(spark, paths))
    return split_lines(union_all(scans), columns, counted)


def scan_by_name(
    spark: SparkSession, headers: Mapping[MonthlyFile, Header], counted: bool = False
) -> DataFrame:
    """Read files with different headers as string columns and union them by lowercased header name.

    Files with the same header share a scan, so the query plan grows with the number of layouts, not months.
    """
    if not headers:
        raise NoReadableFilesError("there are no CSV files to read")
    files_by_layout = defaultdict(list)
    for file, header in headers.items():
        columns = tuple(name.lower() for name in header) or file.service.columns
        files_by_layout[file.service, columns].append(file)
    scans = (
        scan_by_position(spark, files, columns, counted)
        for (_, columns), files in files_by_layout.items()
    )
    return union_all(scans, fill_missing=True)


def scan_typed_csv(
    spark: SparkSession, files: Sequence[MonthlyFile], schema: Mapping[str, str]
) -> DataFrame:
    """Read the ``schema`` columns by header name, plus ``SOURCE_METADATA_COLUMNS``. Invalid values become null."""
    lines = scan_by_name(spark, read_headers(spark, files))
    return parse_fields(lines, schema).selectExpr(
        *map(quote_name, schema), *SOURCE_METADATA_COLUMNS
    )


def lines_by_header_sql(lines: str, text: str, schema: Mapping[str, str]) -> str:
    """Build a query for each line's ``file_path`` and ``schema`` columns, resolved from its file's header.

    ``lines`` is a table read with ``LINE_OPTIONS``, and ``text`` is a text table over the same files that supplies
    the headers. Names match case-insensitively, and missing or invalid values are null. One row per file is broadcast.
    """
    names_sql = ", ".join(quote_text(name.lower()) for name in schema)
    aliases = [f"f{index}" for index in range(len(schema))]
    field_exprs = (
        f"get(fields, places[{index}]) AS {alias}"
        for index, alias in enumerate(aliases)
    )
    unquote_exprs = (
        f"""nullif(IF({alias} LIKE '"%"', replace(substr({alias}, 2, length({alias}) - 2), '""', '"'), {alias}), '')"""
        f" AS {alias}"
        for alias in aliases
    )
    cast_exprs = (
        f"{parse_field_sql(alias, schema[name])} AS {quote_name(name)}"
        for alias, name in zip(aliases, schema)
    )
    return rf"""
    WITH worded AS (
        SELECT _metadata.file_path, value, (_metadata.file_block_start, monotonically_increasing_id()) AS place
        FROM {text} WHERE value RLIKE '[A-Za-z][A-Za-z]'
    ), headers AS (
        SELECT file_path, split(lower(translate(min_by(value, place), '"\ufeff', '')), ',') AS header
        FROM worded GROUP BY file_path
    ), layouts AS (
        SELECT file_path, transform(array({names_sql}), name -> int(array_position(header, name)) - 1) AS places
        FROM headers
    ), split_lines AS (
        SELECT file_path, IF(
            contains(line, '"'), regexp_extract_all(line || ',', r'("(?:[^"]++|"")*+"|[^,]*+),'), split(line, ',')
        ) AS fields
        FROM (SELECT _metadata.file_path, {LINE_SQL} AS line FROM {lines})
    ), picked AS (
        SELECT /*+ BROADCAST(layouts) */ file_path, {", ".join(field_exprs)}
        FROM split_lines LEFT JOIN layouts USING (file_path)
    )
    SELECT {", ".join(cast_exprs)}, file_path FROM (SELECT file_path, {", ".join(unquote_exprs)} FROM picked)"""
