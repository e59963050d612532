"""Restore monthly source files from a dataset's archive tables.

A dataset stores its source files as rows: CSV lines in ``trip_csv_lines`` and typed trips in one table per
service. Load jobs read files, so replaying a period starts by exporting those files again. No rows are
modified or added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, expr, lit

from cabstand.operators.indexing import add_row_index
from cabstand.operators.joins import lookup_join
from cabstand.operators.sizing import rows_per_task, with_small_tasks
from cabstand.periods import Month
from cabstand.scratch import scratch_path
from cabstand.services import Service
from cabstand.session import map_concurrently
from cabstand.sources.dataset import Dataset
from cabstand.sources.filesystem import FileSystem
from cabstand.sources.inline import inline_table
from cabstand.sqltext import date_literal, quote_text

ZONE_FILE = "taxi_zone_lookup.csv"


def restore_csv_files(
    dataset: Dataset,
    services: Sequence[Service],
    months: Sequence[Month] | None = None,
    gzipped: bool = True,
) -> str:
    """Write the services' CSV files for ``months`` (default: all) to a new directory and return its path."""
    files_df = dataset.table("trip_files").filter(
        col("service").isin([service.name for service in services])
    )
    headers = dict(
        _filter_by_months(files_df, months).select("file_name", "header_line").collect()
    )
    output_dir = scratch_path(dataset.spark, "csv")
    write_csv_files(
        dataset.table("trip_csv_lines"), headers, output_dir, gzipped=gzipped
    )
    return output_dir


def list_archived_months(dataset: Dataset) -> list[Month]:
    """List the months for which any service has a CSV file."""
    return sorted(
        {
            Month.of(row[0])
            for row in dataset.table("trip_files").select("file_month").collect()
        }
    )


def restore_zone_file(dataset: Dataset) -> str:
    """Write the zone CSV file, uncompressed and with CRLF line endings, and return its path."""
    lines_df = dataset.table("zone_csv_lines").withColumn("file_name", lit(ZONE_FILE))
    header = lines_df.orderBy("line_id").first()
    output_dir = scratch_path(dataset.spark, "zones")
    body_df = lines_df.filter(col("line_id") > header.line_id)
    write_csv_files(
        body_df,
        {ZONE_FILE: header.line_text},
        output_dir,
        line_end="\r\n",
        gzipped=False,
    )
    return f"{output_dir}/{ZONE_FILE}"


def restore_parquet_files(
    dataset: Dataset, services: Sequence[Service], months: Sequence[Month] | None = None
) -> str:
    """Write the services' Parquet files for ``months`` (default: all) to a new directory and return its path."""
    spark = dataset.spark
    output_dir = scratch_path(spark, "parquet")
    fs = FileSystem(spark)

    def restore_service(service: Service) -> None:
        staging_dir = f"{output_dir}/_{service.name}"
        tuned_dataset = replace(
            dataset, spark=with_small_tasks(dataset.table(service.table))
        )
        _filter_by_months(tuned_dataset.table(service.table), months).write.partitionBy(
            "file_month"
        ).parquet(staging_dir)
        for entry in list(fs.entries(staging_dir)):
            month = Month.parse(entry.name.removeprefix("file_month=")[:7])
            fs.move(entry.path, f"{output_dir}/{service.file_name(month, 'parquet')}")

    map_concurrently(spark, restore_service, services)
    return output_dir


def write_csv_files(
    lines_df: DataFrame,
    headers: Mapping[str, str],
    output_dir: str,
    line_end: str = "\n",
    gzipped: bool = True,
    part_lines: int | None = None,
) -> None:
    """Write one file per entry of ``headers``: the header, then the file's lines in ``line_id`` order.

    A file with more than ``part_lines`` lines becomes a directory of part files, so a large month can be
    written and read in parallel. Each file is moved to its final path only once it is complete.
    """
    if not headers:
        return
    spark = lines_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    line_counts = dict(
        _filter_by_files(lines_df, headers).groupBy("file_name").count().collect()
    )
    total_lines = sum(line_counts.values())
    part_lines = part_lines or rows_per_task(spark, total_lines)
    large_files = {name for name, count in line_counts.items() if count > part_lines}

    staging_dir = f"{output_dir}/_parts"
    (
        _split_into_parts(lines_df, headers, large_files, part_lines)
        .repartition(max(cores, 2 * total_lines // part_lines), "file_name", "part")
        .sortWithinPartitions("file_name", "part", asc_nulls_first("line_id"))
        .drop("line_id")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression="gzip" if gzipped else "none", lineSep=line_end)
    )
    fs = FileSystem(spark)
    for name in headers:
        staged_path = f"{staging_dir}/file_name={name}"
        destination = f"{output_dir}/{name}.gz" if gzipped else f"{output_dir}/{name}"
        fs.move(
            staged_path if name in large_files else fs.first_file(staged_path),
            destination,
        )


def _split_into_parts(
    lines_df: DataFrame,
    headers: Mapping[str, str],
    large_files: set[str],
    part_lines: int,
) -> DataFrame:
    """Assign each line to a ``part``, and add one header line per part with a null ``line_id``."""
    headers_df = inline_table(
        lines_df.sparkSession,
        headers.items(),
        {"file_name": "string", "line_text": "string"},
    )
    small_files = headers.keys() - large_files
    parts_df = _filter_by_files(
        lines_df.unionByName(headers_df, allowMissingColumns=True), small_files
    ).withColumn("part", lit("0"))
    if large_files:
        part_id = expr(f"format_string('%09d', index div {part_lines})")
        split_df = (
            add_row_index(
                _filter_by_files(lines_df, large_files), ["file_name", "line_id"]
            )
            .withColumn("part", part_id)
            .drop("index")
        )
        part_headers_df = lookup_join(
            split_df.select("file_name", "part").distinct(), headers_df, "file_name"
        )
        parts_df = parts_df.unionByName(split_df).unionByName(
            part_headers_df, allowMissingColumns=True
        )
    return parts_df


def _filter_by_files(
    df: DataFrame, file_names: Mapping[str, str] | set[str]
) -> DataFrame:
    return df.filter(
        f"file_name IN ({', '.join(map(quote_text, sorted(file_names)))})"
        if file_names
        else "false"
    )


def _filter_by_months(df: DataFrame, months: Sequence[Month] | None) -> DataFrame:
    if months is None:
        return df
    return df.filter(
        f"file_month IN ({', '.join(date_literal(month.first_day) for month in months)})"
    )
