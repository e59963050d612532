"""Compaction of the small files that repeated loads and late-arriving rows leave in a partitioned table."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabstand.sinks.partitioning import Period
from cabstand.sinks.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per non-empty partition. Reads only file footers."""
    first_rows = table.scan().filter("_metadata.row_index = 0")
    files = first_rows.select(table.partitioning.column, "_metadata.file_size")
    return files.groupBy(table.partitioning.column).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> list[Period]:
    """Compact partitions with more files than the target file size requires, and return their periods.

    Each partition is replaced atomically, so an interrupted job never leaves one partially written. Old files are
    retained for in-flight queries.
    """
    target_file_counts = {
        period: target_count
        for period, file_count, total_bytes in get_partition_file_stats(table).collect()
        if file_count > (target_count := math.ceil(total_bytes / target_file_bytes))
    }
    if target_file_counts:
        table.rewrite(target_file_counts)
        log.info("compacted %d partitions of %s", len(target_file_counts), table.name)
    return list(target_file_counts)
